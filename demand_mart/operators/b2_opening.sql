-- Opening ZP8 of the latest earlier B2 run.
SELECT * FROM b2_opening_rows
