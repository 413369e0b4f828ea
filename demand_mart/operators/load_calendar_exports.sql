-- shared: factory_calendar_rows
-- One row per plant and day; any of its plain lines makes it a working or a delivery day.
SELECT plant, day AS date, strftime(day, '%G-%V') AS week,
    max(CASE WHEN regexp_full_match(trim(shifts), '-?[0-9]+') AND TRY_CAST(trim(shifts) AS INTEGER) > 0 THEN 1 ELSE 0 END) AS workday,
    bool_or(delivery_day = 'J') AS delivery_day,
    coalesce((SELECT list(DISTINCT u.usage ORDER BY u.usage) FROM by_usage u WHERE u.plant = f.plant), []) AS usages
FROM (SELECT *, CAST(try_strptime(date, '%d.%m.%Y') AS DATE) AS day FROM fields WHERE trim(tma) = '') f
WHERE day IS NOT NULL
GROUP BY plant, day
