-- Opening RA of the latest earlier B3 run.
SELECT * FROM b3_opening_rows
