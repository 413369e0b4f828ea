-- Shared definitions for the reference SQL of the calendar queries (DuckDB dialect).
fields AS (
    SELECT line,
        substring(line, 1, 2) AS plant, substring(line, 4, 10) AS date, substring(line, 15, 3) AS day_of_year,
        substring(line, 19, 2) AS week_of_year, substring(line, 22, 2) AS day_of_week,
        substring(line, 25, 2) AS period, substring(line, 28, 2) AS workday_of_period,
        substring(line, 31, 2) AS week_of_period, substring(line, 34, 1) AS workday_of_week,
        substring(line, 38, 3) AS tma, substring(line, 45, 2) AS shifts, substring(line, 48, 2) AS early_shift,
        substring(line, 51, 2) AS late_shift, substring(line, 54, 2) AS night_shift,
        substring(line, 57, 1) AS delivery_day, substring(line, 61, 2) AS period_year
    FROM calendar_lines
),
cal AS (
    SELECT plant, CAST(try_strptime(date, '%d.%m.%Y') AS DATE) AS date, period,
        CASE WHEN trim(period_year) = '' THEN CAST(year(CAST(try_strptime(date, '%d.%m.%Y') AS DATE)) AS VARCHAR)
             ELSE '20' || period_year END AS period_year,
        CAST(dayofweek(CAST(try_strptime(date, '%d.%m.%Y') AS DATE)) + 1 AS INTEGER) AS dow,
        coalesce(strftime(CAST(try_strptime(date, '%d.%m.%Y') AS DATE), '%G-%V'), '') AS week,
        CASE WHEN regexp_full_match(trim(shifts), '-?[0-9]+') AND TRY_CAST(trim(shifts) AS INTEGER) > 0 THEN 1 ELSE 0 END AS workday
    FROM fields WHERE trim(tma) = ''
),
ref AS (
    SELECT substring(line, 1, 2) AS card_type, substring(line, 4, 30) AS description,
        substring(line, 35, 2) AS source_plant, substring(line, 38, 4) AS tma,
        substring(line, 43, 2) AS planning_plant, substring(line, 46, 15) AS pr_number,
        substring(line, 62, 2) AS order_type, substring(line, 65, 2) AS demand_plant,
        substring(line, 68, 1) AS usage, substring(line, 71, 3) AS calendar_plant,
        substring(line, 74, 2) AS segment, substring(line, 77, 2) AS group_code
    FROM plant_lines
),
by_usage AS (
    SELECT c.*, CASE WHEN length(trim(r.usage)) < 2 THEN lpad(trim(r.usage), 2, '0') ELSE trim(r.usage) END AS usage
    FROM cal c JOIN ref r ON c.plant = trim(r.calendar_plant) AND trim(r.demand_plant) = trim(r.source_plant)
),
wbw AS (
    SELECT plant, period, period_year, week, CAST(sum(workday) AS BIGINT) AS workdays
    FROM (SELECT DISTINCT plant, period, period_year, week, date, workday FROM cal)
    GROUP BY plant, period, period_year, week
),
wbuw AS (
    SELECT plant, usage, period, period_year, week, CAST(sum(workday) AS BIGINT) AS workdays
    FROM (SELECT DISTINCT plant, usage, period, period_year, week, date, workday FROM by_usage)
    GROUP BY plant, usage, period, period_year, week
),
current_inv AS (
    SELECT DISTINCT plant, inventory_date FROM inventory_years WHERE valid_to = DATE '9999-12-31'
),
as_of AS (
    SELECT max(make_date(etl_year, etl_month, etl_day)) AS d FROM plan_records
),
wsi AS (
    SELECT plant, '1900-01' AS week, CAST(sum(workday) AS BIGINT) AS workdays FROM (
        SELECT DISTINCT c.plant, c.period, c.period_year, c.week, c.date, c.workday
        FROM cal c JOIN current_inv i ON i.plant = c.plant, as_of a
        WHERE c.date >= i.inventory_date AND c.date <= a.d
    ) GROUP BY plant
),
wsiu AS (
    SELECT plant, usage, '1900-01' AS week, CAST(sum(workday) AS BIGINT) AS workdays FROM (
        SELECT DISTINCT c.plant, c.usage, c.period, c.period_year, c.week, c.date, c.workday
        FROM by_usage c JOIN current_inv i ON i.plant = c.plant, as_of a
        WHERE c.date >= i.inventory_date AND c.date <= a.d
    ) GROUP BY plant, usage
)
