-- shared: factory_calendar_rows
-- Calendar rows per demand usage.
SELECT * FROM by_usage
