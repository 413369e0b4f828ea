-- shared: factory_calendar_rows
-- Working days per plant, usage, period and week.
SELECT * FROM wbuw
