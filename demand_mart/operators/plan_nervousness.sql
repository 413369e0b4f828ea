-- Weeks compared and changed per item and SY run.
, dev AS (
    SELECT plant, run_ts, item_id, week, sum(total_zp8) - max(zp8_previous_run) AS deviation
    FROM mart_weekly GROUP BY plant, run_ts, item_id, week
)
SELECT plant, run_ts, item_id, count(*) AS weeks_compared, count(*) FILTER (WHERE deviation <> 0) AS weeks_changed,
    CAST(sum(abs(deviation)) AS BIGINT) AS abs_change,
    count(*) FILTER (WHERE deviation <> 0) / count(*) AS changed_share
FROM dev WHERE deviation IS NOT NULL GROUP BY plant, run_ts, item_id
