-- SY runs strictly after their plant's mark.
, marks AS (
    SELECT CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END AS plant,
        max(run_ts) AS mark
    FROM mart_loads GROUP BY 1
)
SELECT s.plant, s.run_ts, s.run_stamp, s.carriers
FROM sy_run_list s LEFT JOIN marks m USING (plant)
WHERE s.run_ts > coalesce(m.mark, TIMESTAMP '1900-01-01 00:00:00')
