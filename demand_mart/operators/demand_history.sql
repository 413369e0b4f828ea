-- Longest stretches of consecutive runs with the same totals per item and week.
, totals AS (
    SELECT plant, run_ts, item_id, week, CAST(sum(total_ra) AS BIGINT) AS total_ra, CAST(sum(total_ep) AS BIGINT) AS total_ep,
        CAST(sum(total_zp8) AS BIGINT) AS total_zp8, CAST(sum(total_we) AS BIGINT) AS total_we
    FROM mart_weekly GROUP BY ALL
),
numbered AS (
    SELECT plant, run_ts, row_number() OVER (PARTITION BY plant ORDER BY run_ts) AS run,
        lead(run_ts) OVER (PARTITION BY plant ORDER BY run_ts) AS next_ts
    FROM sy_run_list
),
stretches AS (
    -- Within equal totals, the run number grows as fast as the row number while runs are consecutive.
    SELECT *, run - row_number() OVER (PARTITION BY plant, item_id, week, total_ra, total_ep, total_zp8, total_we ORDER BY run) AS stretch
    FROM totals JOIN numbered USING (plant, run_ts)
)
SELECT plant, item_id, week, min(run_ts) AS valid_from, arg_max(struct_pack(t := next_ts), run).t AS valid_to,
    count(*) AS runs, total_ra, total_ep, total_zp8, total_we
FROM stretches
GROUP BY plant, item_id, week, total_ra, total_ep, total_zp8, total_we, stretch
