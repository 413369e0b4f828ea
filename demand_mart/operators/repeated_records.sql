-- Rows delivered more than once, equal in every column.
, repeats AS (
    SELECT *, count(*) AS copies FROM plan_records GROUP BY ALL HAVING count(*) > 1
)
SELECT
    CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END
        || '|' || coalesce(trim(usage), '') || '|' || coalesce(trim(rtrim(part_no)), '') || '|'
        || coalesce(trim(zp8_plant), '') || '|' || coalesce(trim(customer_plant), '') || '|'
        || coalesce(trim(customer), '') || '|' || coalesce(trim(demand_class), '')
        || '|' || coalesce(trim(run_type), '') || '|' || coalesce(run_stamp, '') AS carrier_run_id,
    CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END AS plant,
    run_stamp, make_date(etl_year, etl_month, etl_day) AS load_date, copies
FROM repeats
