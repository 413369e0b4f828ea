-- Mart rows of the pending SY runs only.
, marks AS (
    SELECT CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END AS plant,
        max(run_ts) AS mark
    FROM mart_loads GROUP BY 1
)
SELECT m.* FROM mart m LEFT JOIN marks k USING (plant)
WHERE m.run_ts > coalesce(k.mark, TIMESTAMP '1900-01-01 00:00:00')
