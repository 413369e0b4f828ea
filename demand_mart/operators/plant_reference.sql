-- shared: factory_calendar_rows
-- The 12 fields of every plant reference line.
SELECT * FROM ref
