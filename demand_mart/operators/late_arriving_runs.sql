-- Runs first delivered after a later run of the same plant and type.
, loads AS (
    SELECT *, make_date(etl_year, etl_month, etl_day)
        + to_seconds(CAST(substring(lpad(trim(etl_time), 6, '0'), 1, 2) AS INTEGER) * 3600
                   + CAST(substring(lpad(trim(etl_time), 6, '0'), 3, 2) AS INTEGER) * 60
                   + CAST(substring(lpad(trim(etl_time), 6, '0'), 5, 2) AS INTEGER)) AS load_ts
    FROM records WHERE run_ts IS NOT NULL
),
run_list AS (
    SELECT run_type, plant, run_ts, min(load_ts) AS first_load FROM loads GROUP BY run_type, plant, run_ts
),
marks AS (
    SELECT CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END AS plant,
        max(run_ts) AS mark
    FROM mart_loads GROUP BY 1
),
late AS (
    SELECT r.run_type, r.plant, r.run_ts, r.first_load, max(o.run_ts) AS later_run_ts
    FROM run_list r JOIN run_list o
      ON o.run_type = r.run_type AND o.plant = r.plant AND o.run_ts > r.run_ts AND o.first_load < r.first_load
    GROUP BY r.run_type, r.plant, r.run_ts, r.first_load
)
SELECT l.run_type, l.plant, l.run_ts, l.first_load, l.later_run_ts,
    coalesce(l.run_type = 'SY' AND l.run_ts <= m.mark, false) AS skipped
FROM late l LEFT JOIN marks m USING (plant)
