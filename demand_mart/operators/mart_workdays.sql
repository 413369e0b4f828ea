-- shared: current_records, factory_calendar_rows
-- Every count of the first source that has one for the mart row's plant and week.
, cands AS (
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
FROM mart m LEFT JOIN best b ON b.plant = m.plant AND b.week = m.week
