-- First and last run per carrier of the current records.
SELECT r.carrier_id, min(r.run_ts) AS first_seen, max(r.run_ts) AS last_seen,
    count(DISTINCT CASE WHEN r.run_type = 'SY' THEN (r.plant, r.run_ts) END) AS sy_runs,
    count(DISTINCT CASE WHEN r.run_type = 'B2' THEN (r.plant, r.run_ts) END) AS b2_runs,
    count(DISTINCT CASE WHEN r.run_type = 'B3' THEN (r.plant, r.run_ts) END) AS b3_runs,
    bool_or(k.carrier_id IS NOT NULL) AS known
FROM current_rows r LEFT JOIN (SELECT DISTINCT carrier_id FROM known_carriers) k USING (carrier_id)
WHERE r.run_ts IS NOT NULL
GROUP BY r.carrier_id
