-- shared: current_records, factory_calendar_rows
-- Weekly RA demand in equal parts on the delivery days of the week.
, totals AS (
    SELECT plant, run_ts, item_id, week, CAST(sum(total_ra) AS BIGINT) AS total_ra FROM mart_weekly GROUP BY ALL
),
delivery_days AS (
    SELECT DISTINCT plant, CAST(try_strptime(date, '%d.%m.%Y') AS DATE) AS delivery_date
    FROM fields WHERE trim(tma) = '' AND delivery_day = 'J' AND try_strptime(date, '%d.%m.%Y') IS NOT NULL
)
SELECT t.plant, t.run_ts, t.item_id, t.week, d.delivery_date,
    total_ra / CAST(count(*) OVER (PARTITION BY t.plant, t.run_ts, t.item_id, t.week) AS DOUBLE) AS qty_ra
FROM totals t LEFT JOIN delivery_days d ON d.plant = t.plant AND strftime(d.delivery_date, '%G-%V') = t.week
