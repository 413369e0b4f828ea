-- 217 days per record with the four fields cut from the whole payload.
, all_days AS (
    SELECT r.carrier_run_id, r.run_type, r.run_stamp, r.run_ts, r.plant, r.start_date, r.payload, g.i
    FROM records r, generate_series(0, 216) AS g(i)
)
SELECT carrier_run_id,
    carrier_run_id || coalesce('|' || strftime(start_date + CAST(i AS INTEGER), '%Y-%m-%d'), '') AS daily_id,
    run_type, run_stamp, run_ts, plant, start_date + CAST(i AS INTEGER) AS demand_date,
    CASE WHEN length(payload) >= 28 * i + 7 AND regexp_full_match(trim(substring(payload, 28 * i + 1, 7)), '-?[0-9]+')
         THEN TRY_CAST(trim(substring(payload, 28 * i + 1, 7)) AS INTEGER) END AS qty_ra,
    CASE WHEN length(payload) >= 28 * i + 14 AND regexp_full_match(trim(substring(payload, 28 * i + 8, 7)), '-?[0-9]+')
         THEN TRY_CAST(trim(substring(payload, 28 * i + 8, 7)) AS INTEGER) END AS qty_ep,
    CASE WHEN length(payload) >= 28 * i + 21 AND regexp_full_match(trim(substring(payload, 28 * i + 15, 7)), '-?[0-9]+')
         THEN TRY_CAST(trim(substring(payload, 28 * i + 15, 7)) AS INTEGER) END AS qty_zp8,
    CASE WHEN length(payload) >= 28 * i + 28 AND regexp_full_match(trim(substring(payload, 28 * i + 22, 7)), '-?[0-9]+')
         THEN TRY_CAST(trim(substring(payload, 28 * i + 22, 7)) AS INTEGER) END AS qty_we
FROM all_days
