-- Differences between earlier plans and the final one, for weeks that both runs plan in full.
, totals AS (
    SELECT plant, run_ts, item_id, week, CAST(sum(total_zp8) AS BIGINT) AS zp8 FROM mart_weekly GROUP BY ALL
),
covered AS (
    SELECT plant, run_ts, CAST(date_trunc('week', demand_date) AS DATE) AS monday, strftime(demand_date, '%G-%V') AS week
    FROM daily WHERE run_type = 'SY' AND demand_date IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT demand_date) = 7
),
final AS (
    SELECT plant, week, max(run_ts) AS run_ts FROM covered GROUP BY plant, week
)
SELECT e.plant, CAST(floor((c.monday - CAST(e.run_ts AS DATE)) / 7) AS INTEGER) AS weeks_ahead, count(*) AS comparisons,
    CAST(sum(e.zp8) AS BIGINT) AS planned_zp8, CAST(sum(l.zp8) AS BIGINT) AS final_zp8,
    CAST(sum(abs(e.zp8 - l.zp8)) AS BIGINT) AS abs_error,
    CASE WHEN sum(l.zp8) <> 0 THEN sum(abs(e.zp8 - l.zp8)) / CAST(sum(l.zp8) AS DOUBLE) END AS error_rate
FROM covered c JOIN final f ON f.plant = c.plant AND f.week = c.week AND c.run_ts < f.run_ts
JOIN totals e ON e.plant = c.plant AND e.run_ts = c.run_ts AND e.week = c.week
JOIN totals l ON l.plant = f.plant AND l.run_ts = f.run_ts AND l.week = f.week AND l.item_id = e.item_id
WHERE e.zp8 IS NOT NULL AND l.zp8 IS NOT NULL
  AND c.monday < (SELECT CAST(max(s.run_ts) AS DATE) FROM sy_run_list s WHERE s.plant = c.plant)
GROUP BY 1, 2
