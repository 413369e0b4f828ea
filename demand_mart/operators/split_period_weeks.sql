-- shared: factory_calendar_rows
-- Plant weeks spanning more than one period.
SELECT plant, week, count(*) AS periods, CAST(sum(workdays) AS BIGINT) AS workdays,
    min(period_year || period) AS first_period, max(period_year || period) AS last_period
FROM wbw WHERE week <> '' GROUP BY plant, week HAVING count(*) > 1
