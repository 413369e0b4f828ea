-- Weekly ZP8 per customer of each SY run.
SELECT w.plant, w.run_ts, c.customer_plant, c.customer, w.week, CAST(sum(w.qty_zp8) AS BIGINT) AS qty_zp8,
    count(DISTINCT w.item_id) AS items
FROM weekly w JOIN carrier_runs c USING (carrier_run_id, run_type, plant, run_ts)
WHERE w.run_type = 'SY'
GROUP BY w.plant, w.run_ts, c.customer_plant, c.customer, w.week
