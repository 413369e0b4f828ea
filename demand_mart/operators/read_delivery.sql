-- All landing rows of the latest load day.
SELECT * FROM plan_records
WHERE (etl_year, etl_month, etl_day) = (SELECT max((etl_year, etl_month, etl_day)) FROM plan_records)
