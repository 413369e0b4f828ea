-- Opening totals per item, SY run and parameter set.
SELECT * FROM opening_totals_rows
