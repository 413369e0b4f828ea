-- Differences of balances between two runs, and the earlier run's plan for the days between.
, spans AS (
    SELECT * FROM (SELECT plant, run_ts, lead(run_ts) OVER (PARTITION BY plant ORDER BY run_ts) AS next_run_ts FROM sy_run_list) s
    WHERE next_run_ts IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM inventory_years i WHERE lpad(trim(i.plant), 2, '0') = s.plant
            AND i.inventory_date > CAST(s.run_ts AS DATE) AND i.inventory_date <= CAST(s.next_run_ts AS DATE))
),
plans AS (
    SELECT d.plant, d.run_ts, d.carrier_run_id, sum(d.qty_ra) AS ra, sum(d.qty_we) AS we
    FROM daily d JOIN spans s USING (plant, run_ts)
    WHERE d.run_type = 'SY' AND d.demand_date >= CAST(s.run_ts AS DATE) AND d.demand_date < CAST(s.next_run_ts AS DATE) GROUP BY ALL
)
SELECT r.plant, r.run_ts, r.item_id, s.next_run_ts, count(*) AS carriers,
    CAST(sum(CASE WHEN r.cum_ra IS NOT NULL AND n.cum_ra IS NOT NULL THEN p.ra END) AS BIGINT) AS planned_ra,
    CAST(sum(n.cum_ra - r.cum_ra) AS BIGINT) AS actual_ra,
    CAST(sum(CASE WHEN r.cum_we IS NOT NULL AND n.cum_we IS NOT NULL THEN p.we END) AS BIGINT) AS planned_we,
    CAST(sum(n.cum_we - r.cum_we) AS BIGINT) AS actual_we
FROM spans s JOIN carrier_runs r ON r.run_type = 'SY' AND r.plant = s.plant AND r.run_ts = s.run_ts
JOIN carrier_runs n ON n.run_type = 'SY' AND n.plant = s.plant AND n.run_ts = s.next_run_ts AND n.carrier_id = r.carrier_id
LEFT JOIN plans p ON p.plant = r.plant AND p.run_ts = r.run_ts AND p.carrier_run_id = r.carrier_run_id
GROUP BY ALL
