-- Twenty items per plant and SY run with the largest change.
, dev AS (
    SELECT plant, run_ts, item_id, week, sum(total_zp8) - max(zp8_previous_run) AS deviation
    FROM mart_weekly GROUP BY plant, run_ts, item_id, week
),
changes AS (
    SELECT plant, run_ts, item_id, CAST(sum(deviation) AS BIGINT) AS change
    FROM dev WHERE deviation IS NOT NULL GROUP BY plant, run_ts, item_id
)
SELECT plant, run_ts, CAST(rank AS INTEGER) AS rank, item_id, change FROM (
    SELECT *, row_number() OVER (PARTITION BY plant, run_ts ORDER BY abs(change) DESC, item_id) AS rank FROM changes
) WHERE rank <= 20
