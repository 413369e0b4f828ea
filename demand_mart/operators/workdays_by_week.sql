-- shared: factory_calendar_rows
-- Working days per plant, period and week.
SELECT * FROM wbw
