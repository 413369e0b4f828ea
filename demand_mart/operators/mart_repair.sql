-- Mart rows of runs at or below their plant's mark that were never loaded, or loaded before their input last changed.
, loads AS (
    SELECT CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END AS plant, run_ts, loaded_at
    FROM mart_loads
),
delivered AS (
    SELECT run_type, plant, run_ts,
        max(try_strptime(strftime(load_date, '%Y%m%d') || lpad(trim(etl_time), 6, '0'), '%Y%m%d%H%M%S')) AS load_ts
    FROM current_rows GROUP BY ALL
),
stale AS (
    SELECT s.plant, s.run_ts
    FROM sy_run_list s JOIN comparison_links l USING (plant, run_ts)
    WHERE s.run_ts <= (SELECT max(k.run_ts) FROM loads k WHERE k.plant = s.plant)
      AND (NOT EXISTS (SELECT 1 FROM loads k WHERE k.plant = s.plant AND k.run_ts = s.run_ts)
        OR (SELECT max(d.load_ts) FROM delivered d WHERE d.plant = s.plant AND (
                (d.run_type = 'SY' AND d.run_ts IN (s.run_ts, l.previous_sy_ts))
                OR (d.run_type = 'B2' AND d.run_ts = l.b2_ts) OR (d.run_type = 'B3' AND d.run_ts = l.b3_ts)))
           > (SELECT max(k.loaded_at) FROM loads k WHERE k.plant = s.plant AND k.run_ts = s.run_ts))
)
SELECT m.* FROM mart m SEMI JOIN stale USING (plant, run_ts)
