-- Delivery lag per run partition.
, loads AS (
    SELECT *, make_date(etl_year, etl_month, etl_day)
        + to_seconds(CAST(substring(lpad(trim(etl_time), 6, '0'), 1, 2) AS INTEGER) * 3600
                   + CAST(substring(lpad(trim(etl_time), 6, '0'), 3, 2) AS INTEGER) * 60
                   + CAST(substring(lpad(trim(etl_time), 6, '0'), 5, 2) AS INTEGER)) AS load_ts
    FROM records WHERE run_ts IS NOT NULL
)
SELECT run_type, run_stamp, plant, max(run_ts) AS run_ts, min(load_ts) AS first_load, max(load_ts) AS last_load,
    CAST(floor(epoch(min(load_ts) - max(run_ts)) / 60) AS BIGINT) AS lag_minutes,
    count(DISTINCT load_date) AS load_days, count(*) AS rows
FROM loads GROUP BY run_type, run_stamp, plant
