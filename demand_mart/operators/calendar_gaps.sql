-- shared: factory_calendar_rows
-- Dates missing between each plant's first and last calendar day.
, spans AS (SELECT plant, min(date) AS lo, max(date) AS hi FROM cal WHERE date IS NOT NULL GROUP BY plant),
every_day AS (
    SELECT s.plant, CAST(d AS DATE) AS date FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d)
)
SELECT e.plant, e.date FROM every_day e
WHERE NOT EXISTS (SELECT 1 FROM cal c WHERE c.plant = e.plant AND c.date = e.date)
