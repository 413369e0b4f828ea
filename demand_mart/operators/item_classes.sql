-- Items by share of demand and by steadiness of weekly demand.
, weeks AS (
    SELECT plant, run_ts, item_id, week, CAST(sum(total_zp8) AS BIGINT) AS zp8
    FROM mart_weekly WHERE week <> '' GROUP BY ALL HAVING sum(total_zp8) IS NOT NULL
),
items AS (
    SELECT plant, run_ts, item_id, CAST(sum(zp8) AS BIGINT) AS demand, stddev_pop(zp8) / avg(zp8) AS variation
    FROM weeks GROUP BY ALL HAVING sum(zp8) > 0
),
shares AS (
    SELECT i.*, (SELECT coalesce(sum(o.demand), 0) FROM items o WHERE o.plant = i.plant AND o.run_ts = i.run_ts AND o.demand > i.demand)
        / CAST(sum(demand) OVER (PARTITION BY plant, run_ts) AS DOUBLE) AS above
    FROM items i
)
SELECT plant, run_ts, item_id, demand, CASE WHEN above < 0.8 THEN 'A' WHEN above < 0.95 THEN 'B' ELSE 'C' END AS abc, variation,
    CASE WHEN variation < 0.5 THEN 'X' WHEN variation < 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM shares
