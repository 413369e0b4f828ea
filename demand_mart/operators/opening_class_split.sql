-- Opening ZP8 per class group.
SELECT * FROM opening_class_rows
