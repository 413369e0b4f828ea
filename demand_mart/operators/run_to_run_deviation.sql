-- Weekly ZP8 against the previous SY run.
SELECT plant, run_ts, item_id, week, CAST(sum(total_zp8) AS BIGINT) AS total_zp8,
    max(zp8_previous_run) AS zp8_previous_run,
    CAST(sum(total_zp8) AS BIGINT) - max(zp8_previous_run) AS deviation
FROM mart_weekly GROUP BY plant, run_ts, item_id, week
