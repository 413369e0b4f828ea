-- Cumulatives once per carrier and run.
SELECT * FROM opening
