-- Opening ZP8 of the previous SY run.
SELECT * FROM previous_opening_rows
