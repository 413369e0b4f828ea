-- Weekly ZP8 per class group.
SELECT * FROM weekly_class_rows
