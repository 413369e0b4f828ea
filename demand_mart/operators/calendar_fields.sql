-- shared: factory_calendar_rows
-- The 16 raw fields of every calendar line.
SELECT * EXCLUDE (line) FROM fields
