-- SY demand against the B2 and B3 scenarios.
SELECT plant, run_ts, item_id, week, CAST(sum(total_zp8) AS BIGINT) AS total_zp8, CAST(sum(total_ra) AS BIGINT) AS total_ra,
    max(qty_b2) AS qty_b2, max(qty_b3) AS qty_b3,
    CAST(sum(total_zp8) AS BIGINT) - max(qty_b2) AS gap_b2, CAST(sum(total_ra) AS BIGINT) - max(qty_b3) AS gap_b3
FROM mart_weekly GROUP BY plant, run_ts, item_id, week
