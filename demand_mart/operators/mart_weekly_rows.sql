-- The mart's weekly rows.
SELECT * FROM mart_weekly
