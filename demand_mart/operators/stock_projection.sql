-- Opening balance plus receipts less demand, week by week.
, totals AS (
    SELECT plant, run_ts, item_id, week, CAST(sum(total_ra) AS BIGINT) AS ra, CAST(sum(total_we) AS BIGINT) AS we
    FROM mart WHERE week <> '' GROUP BY ALL
),
opening_rows AS (
    SELECT plant, run_ts, item_id, CASE WHEN ra IS NOT NULL OR we IS NOT NULL THEN coalesce(we, 0) - coalesce(ra, 0) END AS opening_balance
    FROM totals WHERE week = '1900-01'
),
change AS (
    SELECT *, CASE WHEN ra IS NOT NULL OR we IS NOT NULL THEN coalesce(we, 0) - coalesce(ra, 0) END AS gain FROM totals WHERE week <> '1900-01'
),
summed AS (
    SELECT *, sum(gain) OVER (PARTITION BY plant, run_ts, item_id ORDER BY week) AS gains FROM change
)
SELECT plant, run_ts, item_id, week, opening_balance, we AS week_we, ra AS week_ra,
    CAST(CASE WHEN opening_balance IS NOT NULL OR gains IS NOT NULL THEN coalesce(opening_balance, 0) + coalesce(gains, 0) END AS BIGINT) AS projected_stock
FROM summed LEFT JOIN opening_rows USING (plant, run_ts, item_id)
