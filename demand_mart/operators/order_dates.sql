-- shared: current_records, factory_calendar_rows
-- Daily demand by the working day on which it must be ordered.
, open_days AS (
    SELECT plant, list(DISTINCT date ORDER BY date) AS open FROM cal WHERE workday = 1 AND date IS NOT NULL GROUP BY plant
),
reach AS (
    SELECT plant, min(date) AS first, max(date) AS last FROM cal GROUP BY plant
),
demand AS (
    SELECT d.plant, d.run_ts, c.item_id, d.demand_date, d.qty_zp8,
        CAST(round(10 * (c.lead_inspection + c.lead_operation + c.lead_safety + c.lead_ra)) AS BIGINT) AS tenths
    FROM daily d JOIN carrier_runs c USING (carrier_run_id, run_type, plant, run_ts)
    WHERE run_type = 'SY' AND d.qty_zp8 <> 0
),
by_lead AS (
    SELECT plant, run_ts, item_id, demand_date, tenths, sum(qty_zp8) AS qty_zp8 FROM demand GROUP BY ALL
),
leads AS (
    SELECT DISTINCT plant, demand_date, tenths FROM by_lead
),
found AS (
    SELECT l.*, CASE WHEN tenths < 0 OR demand_date NOT BETWEEN first AND last THEN NULL WHEN tenths = 0 THEN demand_date
        ELSE list_reverse(list_filter(open, lambda x: x < demand_date))[CAST(ceil(tenths / 10) AS BIGINT)] END AS order_date
    FROM leads l JOIN reach USING (plant) LEFT JOIN open_days USING (plant)
)
SELECT b.plant, b.run_ts, b.item_id, f.order_date, CAST(sum(b.qty_zp8) AS BIGINT) AS qty_zp8
FROM by_lead b LEFT JOIN found f ON f.plant = b.plant AND f.demand_date = b.demand_date AND f.tenths = b.tenths GROUP BY ALL
