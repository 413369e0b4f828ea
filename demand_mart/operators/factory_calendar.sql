-- shared: factory_calendar_rows
-- Plain calendar lines, normalised.
SELECT * FROM cal
