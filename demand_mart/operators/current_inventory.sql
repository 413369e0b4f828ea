-- shared: factory_calendar_rows
-- Current stock-take dates.
SELECT * FROM current_inv
