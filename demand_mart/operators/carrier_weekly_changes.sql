-- Each carrier's part in the weekly deviation of its item.
, now AS (
    SELECT l.plant, l.run_ts, w.item_id, w.carrier_id, w.week, CAST(sum(w.qty_zp8) AS BIGINT) AS qty_zp8
    FROM comparison_links l JOIN weekly w ON w.plant = l.plant AND w.run_type = 'SY' AND w.run_ts = l.run_ts
    WHERE l.previous_sy_ts IS NOT NULL GROUP BY ALL
),
before AS (
    SELECT l.plant, l.run_ts, w.item_id, w.carrier_id, w.week, CAST(sum(w.qty_zp8) AS BIGINT) AS zp8_previous_run
    FROM comparison_links l JOIN weekly w ON w.plant = l.plant AND w.run_type = 'SY' AND w.run_ts = l.previous_sy_ts
    GROUP BY ALL
),
deviations AS (
    SELECT plant, run_ts, item_id, week, CAST(sum(total_zp8) AS BIGINT) - max(zp8_previous_run) AS deviation
    FROM mart_weekly GROUP BY ALL
)
SELECT plant, run_ts, item_id, carrier_id, week, n.qty_zp8, b.zp8_previous_run,
    CASE WHEN d.deviation IS NOT NULL THEN coalesce(n.qty_zp8, 0) - coalesce(b.zp8_previous_run, 0) END AS change
FROM now n FULL JOIN before b USING (plant, run_ts, item_id, carrier_id, week)
JOIN deviations d USING (plant, run_ts, item_id, week)
