-- shared: factory_calendar_rows
-- The same per usage.
SELECT * FROM wsiu
