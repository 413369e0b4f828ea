-- The third oldest pending SY run per plant.
, marks AS (
    SELECT CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END AS plant,
        max(run_ts) AS mark
    FROM mart_loads GROUP BY 1
),
pending AS (
    SELECT s.plant, s.run_ts, s.run_stamp,
        row_number() OVER (PARTITION BY s.plant ORDER BY s.run_ts) AS pos
    FROM sy_run_list s LEFT JOIN marks m USING (plant)
    WHERE s.run_ts > coalesce(m.mark, TIMESTAMP '1900-01-01 00:00:00')
)
SELECT plant, run_ts, run_stamp FROM pending WHERE pos = 3
