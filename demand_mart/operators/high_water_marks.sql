-- Latest loaded run per padded plant.
SELECT CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END AS plant,
    max(run_ts) AS mark
FROM mart_loads GROUP BY 1
