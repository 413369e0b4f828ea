-- shared: current_records, factory_calendar_rows
-- Positive RA planned on days the plant's calendar marks closed.
, closed AS (SELECT plant, date FROM cal WHERE date IS NOT NULL GROUP BY plant, date HAVING max(workday) = 0),
all_days AS (
    SELECT r.carrier_run_id, r.run_type, r.plant, r.run_ts, r.start_date + CAST(g.i AS INTEGER) AS demand_date,
        CASE WHEN length(r.payload) >= 28 * g.i + 7 AND regexp_full_match(trim(substring(r.payload, 28 * g.i + 1, 7)), '-?[0-9]+')
             THEN TRY_CAST(trim(substring(r.payload, 28 * g.i + 1, 7)) AS INTEGER) END AS qty_ra
    FROM current_rows r, generate_series(0, 216) AS g(i)
)
SELECT d.run_type, d.plant, d.run_ts, d.demand_date, count(DISTINCT d.carrier_run_id) AS carriers,
    CAST(sum(d.qty_ra) AS BIGINT) AS qty_ra
FROM all_days d JOIN closed c ON c.plant = d.plant AND c.date = d.demand_date
WHERE d.qty_ra > 0
GROUP BY d.run_type, d.plant, d.run_ts, d.demand_date
