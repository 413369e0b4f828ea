-- The mart's opening rows.
SELECT * FROM mart_opening
