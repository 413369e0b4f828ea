-- Plant totals per SY run and week.
SELECT plant, run_ts, week, count(DISTINCT item_id) AS items,
    CAST(sum(total_ra) AS BIGINT) AS total_ra, CAST(sum(total_ep) AS BIGINT) AS total_ep,
    CAST(sum(total_zp8) AS BIGINT) AS total_zp8, CAST(sum(total_we) AS BIGINT) AS total_we
FROM mart GROUP BY plant, run_ts, week
