-- Latest earlier SY, B2 and B3 run per SY run.
SELECT plant, run_ts, previous_sy_ts, b2_ts, b3_ts FROM comparison_links
