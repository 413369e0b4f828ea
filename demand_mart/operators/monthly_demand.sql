-- Daily demand of SY runs per item and month.
SELECT d.plant, d.run_ts, c.item_id, strftime(d.demand_date, '%Y-%m') AS month,
    CAST(sum(d.qty_ra) AS BIGINT) AS qty_ra, CAST(sum(d.qty_ep) AS BIGINT) AS qty_ep,
    CAST(sum(d.qty_zp8) AS BIGINT) AS qty_zp8, CAST(sum(d.qty_we) AS BIGINT) AS qty_we
FROM daily d JOIN carrier_runs c USING (carrier_run_id, run_type, plant, run_ts)
WHERE d.run_type = 'SY' AND d.demand_date IS NOT NULL
GROUP BY d.plant, d.run_ts, c.item_id, month
