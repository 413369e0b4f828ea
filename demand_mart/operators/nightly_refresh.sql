-- shared: current_records, factory_calendar_rows
-- Working days of the rows built now: the runs pending against the load log.
, marks AS (
    SELECT CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END AS plant,
        max(run_ts) AS mark
    FROM mart_loads GROUP BY 1
),
built AS (
    SELECT m.* FROM mart m LEFT JOIN marks k USING (plant)
    WHERE m.run_ts > coalesce(k.mark, TIMESTAMP '1900-01-01 00:00:00')
),
cands AS (
    SELECT plant, week, workdays, 1 AS p FROM wbw
    UNION ALL SELECT plant, week, workdays, 2 FROM wbuw
    UNION ALL SELECT plant, week, workdays, 3 FROM wsi
    UNION ALL SELECT plant, week, workdays, 4 FROM wsiu
),
best AS (
    SELECT c.plant, c.week, c.workdays FROM cands c
    WHERE c.p = (SELECT min(c2.p) FROM cands c2 WHERE c2.plant = c.plant AND c2.week = c.week)
)
SELECT DISTINCT m.plant, m.week, b.workdays, m.item_id
FROM built m LEFT JOIN best b ON b.plant = m.plant AND b.week = m.week
