-- Items with more than one parameter set in one SY run.
SELECT plant, run_ts, item_id,
    count(DISTINCT (start_date, run_flag, week_index, lead_inspection, lead_operation, lead_safety, lead_ra,
        min_days, min_qty, max_days, qty_flag, smm, sve, sva, me, be, tol)) AS parameter_sets,
    count(DISTINCT carrier_id) AS carriers
FROM opening WHERE run_type = 'SY' GROUP BY plant, run_ts, item_id HAVING parameter_sets > 1
