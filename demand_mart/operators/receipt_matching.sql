-- Overlaps of the numbered units of demand and of receipts.
, totals AS (
    SELECT plant, run_ts, item_id, week, greatest(coalesce(sum(total_ra), 0), 0) AS ra, greatest(coalesce(sum(total_we), 0), 0) AS we
    FROM mart WHERE week <> '' GROUP BY ALL
),
spans AS (
    SELECT *, sum(ra) OVER w AS ra_end, sum(we) OVER w AS we_end, sum(ra) OVER i AS ra_all, sum(we) OVER i AS we_all
    FROM totals WINDOW w AS (PARTITION BY plant, run_ts, item_id ORDER BY week), i AS (PARTITION BY plant, run_ts, item_id)
),
matched AS (
    SELECT d.plant, d.run_ts, d.item_id, d.week AS demand_week, r.week AS receipt_week,
        least(d.ra_end, r.we_end) - greatest(d.ra_end - d.ra, r.we_end - r.we) AS quantity
    FROM spans d JOIN spans r USING (plant, run_ts, item_id)
    UNION ALL
    SELECT plant, run_ts, item_id, week, NULL, ra_end - greatest(ra_end - ra, we_all) FROM spans
    UNION ALL
    SELECT plant, run_ts, item_id, NULL, week, we_end - greatest(we_end - we, ra_all) FROM spans
)
SELECT plant, run_ts, item_id, demand_week, receipt_week, CAST(quantity AS BIGINT) AS quantity FROM matched WHERE quantity > 0
