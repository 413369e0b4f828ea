-- shared: current_records, factory_calendar_rows
-- Weekly RA per item over the plant's working days of the week.
, items AS (
    SELECT plant, run_ts, item_id, week, CAST(sum(total_ra) AS BIGINT) AS total_ra
    FROM mart WHERE week <> '1900-01' GROUP BY plant, run_ts, item_id, week
),
week_days AS (SELECT plant, week, CAST(sum(workdays) AS BIGINT) AS workdays FROM wbw GROUP BY plant, week)
SELECT i.plant, i.run_ts, i.item_id, i.week, i.total_ra, d.workdays,
    CASE WHEN d.workdays <> 0 THEN i.total_ra / d.workdays END AS ra_per_workday
FROM items i LEFT JOIN week_days d USING (plant, week)
