-- Final stored state per run partition: the rows of its latest load day.
, per_partition AS (
    SELECT run_type, run_stamp, plant, max(run_ts) AS run_ts, max(load_date) AS load_date,
        count(*) AS records, count(DISTINCT carrier_id) AS carriers
    FROM current_rows GROUP BY run_type, run_stamp, plant
),
all_days AS (
    SELECT r.run_type, r.run_stamp, r.plant,
        CASE WHEN length(r.payload) >= 28 * g.i + 7 AND regexp_full_match(trim(substring(r.payload, 28 * g.i + 1, 7)), '-?[0-9]+')
             THEN TRY_CAST(trim(substring(r.payload, 28 * g.i + 1, 7)) AS INTEGER) END AS qty_ra,
        CASE WHEN length(r.payload) >= 28 * g.i + 14 AND regexp_full_match(trim(substring(r.payload, 28 * g.i + 8, 7)), '-?[0-9]+')
             THEN TRY_CAST(trim(substring(r.payload, 28 * g.i + 8, 7)) AS INTEGER) END AS qty_ep,
        CASE WHEN length(r.payload) >= 28 * g.i + 21 AND regexp_full_match(trim(substring(r.payload, 28 * g.i + 15, 7)), '-?[0-9]+')
             THEN TRY_CAST(trim(substring(r.payload, 28 * g.i + 15, 7)) AS INTEGER) END AS qty_zp8,
        CASE WHEN length(r.payload) >= 28 * g.i + 28 AND regexp_full_match(trim(substring(r.payload, 28 * g.i + 22, 7)), '-?[0-9]+')
             THEN TRY_CAST(trim(substring(r.payload, 28 * g.i + 22, 7)) AS INTEGER) END AS qty_we
    FROM current_rows r, generate_series(0, 216) AS g(i)
),
sums AS (
    SELECT run_type, run_stamp, plant, count(*) AS daily_rows,
        CAST(sum(qty_ra) AS BIGINT) AS qty_ra, CAST(sum(qty_ep) AS BIGINT) AS qty_ep,
        CAST(sum(qty_zp8) AS BIGINT) AS qty_zp8, CAST(sum(qty_we) AS BIGINT) AS qty_we
    FROM all_days GROUP BY run_type, run_stamp, plant
)
SELECT p.run_type, p.run_stamp, p.plant, p.run_ts, p.load_date, p.records, p.carriers, s.daily_rows,
    s.qty_ra, s.qty_ep, s.qty_zp8, s.qty_we
FROM per_partition p JOIN sums s USING (run_type, run_stamp, plant)
