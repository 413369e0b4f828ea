-- The stream ends with exactly the control totals per landing day and run type.
, day_sums AS (
    SELECT r.load_date, r.run_type,
        sum(CASE WHEN length(r.payload) >= 28 * g.i + 7 AND regexp_full_match(trim(substring(r.payload, 28 * g.i + 1, 7)), '-?[0-9]+')
                 THEN TRY_CAST(trim(substring(r.payload, 28 * g.i + 1, 7)) AS INTEGER) END) AS qty_ra,
        sum(CASE WHEN length(r.payload) >= 28 * g.i + 14 AND regexp_full_match(trim(substring(r.payload, 28 * g.i + 8, 7)), '-?[0-9]+')
                 THEN TRY_CAST(trim(substring(r.payload, 28 * g.i + 8, 7)) AS INTEGER) END) AS qty_ep,
        sum(CASE WHEN length(r.payload) >= 28 * g.i + 21 AND regexp_full_match(trim(substring(r.payload, 28 * g.i + 15, 7)), '-?[0-9]+')
                 THEN TRY_CAST(trim(substring(r.payload, 28 * g.i + 15, 7)) AS INTEGER) END) AS qty_zp8,
        sum(CASE WHEN length(r.payload) >= 28 * g.i + 28 AND regexp_full_match(trim(substring(r.payload, 28 * g.i + 22, 7)), '-?[0-9]+')
                 THEN TRY_CAST(trim(substring(r.payload, 28 * g.i + 22, 7)) AS INTEGER) END) AS qty_we
    FROM records r, generate_series(0, 216) AS g(i)
    GROUP BY r.load_date, r.run_type
),
counts AS (
    SELECT load_date, run_type, count(*) AS records, count(DISTINCT carrier_id) AS carriers,
        count(DISTINCT (run_stamp, plant)) AS partitions, CAST(sum(cum_ra) AS BIGINT) AS cum_ra_total
    FROM records GROUP BY load_date, run_type
)
SELECT c.load_date, c.run_type, c.records, c.carriers, c.partitions,
    CAST(s.qty_ra AS BIGINT) AS qty_ra, CAST(s.qty_ep AS BIGINT) AS qty_ep,
    CAST(s.qty_zp8 AS BIGINT) AS qty_zp8, CAST(s.qty_we AS BIGINT) AS qty_we, c.cum_ra_total
FROM counts c JOIN day_sums s USING (load_date, run_type)
