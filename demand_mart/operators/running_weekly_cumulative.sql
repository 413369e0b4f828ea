-- Running ZP8 per item from the opening balance.
, t AS (
    SELECT plant, run_ts, item_id, week, CAST(sum(total_zp8) AS BIGINT) AS week_zp8
    FROM mart WHERE week <> '' GROUP BY plant, run_ts, item_id, week
)
SELECT plant, run_ts, item_id, week, week_zp8, cumulative_zp8 FROM (
    SELECT *, CAST(sum(week_zp8) OVER (PARTITION BY plant, run_ts, item_id ORDER BY week
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_zp8 FROM t
) WHERE week <> '1900-01'
