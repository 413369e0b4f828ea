-- shared: current_records, factory_calendar_rows
-- Every mart row once with its working days.
, s1 AS (SELECT plant, week, CAST(sum(workdays) AS BIGINT) AS w FROM wbw GROUP BY plant, week),
s2 AS (SELECT plant, usage, week, CAST(sum(workdays) AS BIGINT) AS w FROM wbuw GROUP BY plant, usage, week),
s3 AS (SELECT plant, CAST(sum(workdays) AS BIGINT) AS w FROM wsi GROUP BY plant),
s4 AS (SELECT plant, usage, CAST(sum(workdays) AS BIGINT) AS w FROM wsiu GROUP BY plant, usage)
SELECT m.*, CASE WHEN m.week = '1900-01' THEN coalesce(s3.w, s4.w) ELSE coalesce(s1.w, s2.w) END AS workdays
FROM mart m
LEFT JOIN s1 ON s1.plant = m.plant AND s1.week = m.week
LEFT JOIN s2 ON s2.plant = m.plant AND s2.usage = m.usage AND s2.week = m.week
LEFT JOIN s3 ON s3.plant = m.plant
LEFT JOIN s4 ON s4.plant = m.plant AND s4.usage = m.usage
