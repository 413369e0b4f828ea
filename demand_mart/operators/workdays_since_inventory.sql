-- shared: factory_calendar_rows
-- Working days since the current stock-take, up to the latest landing day.
SELECT * FROM wsi
