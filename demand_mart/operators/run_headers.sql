-- The 27 run-header columns of every typed record.
SELECT carrier_id, carrier_run_id, run_type, run_stamp, run_ts, plant, start_date, run_flag, week_index,
    lead_inspection, lead_operation, lead_safety, lead_ra, min_days, min_qty, max_days, qty_flag, smm, sve, sva,
    me, be, tol, cum_ra, cum_ep, cum_zp8, cum_we
FROM records
