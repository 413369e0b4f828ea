-- Distinct SY runs of the current records.
SELECT plant, run_ts, run_stamp, carriers FROM sy_run_list
