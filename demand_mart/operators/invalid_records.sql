-- One row per record and defect.
, numbered AS (SELECT row_number() OVER () AS rid, * FROM records),
fields AS (
    SELECT r.rid, bool_or(NOT regexp_full_match(trim(substring(r.payload, 7 * g.k + 1, 7)), '-?[0-9]+')) AS bad
    FROM numbered r, generate_series(0, 867) AS g(k)
    WHERE r.payload IS NOT NULL AND length(r.payload) >= 7 * g.k + 7
    GROUP BY r.rid
),
checks AS (
    SELECT n.carrier_run_id, n.plant, n.run_stamp, n.load_date,
        [CASE WHEN n.run_ts IS NULL THEN 'run_ts' END,
         CASE WHEN n.start_date IS NULL THEN 'start_date' END,
         CASE WHEN n.run_type IS NULL OR n.run_type NOT IN ('SY', 'B2', 'B3') THEN 'run_type' END,
         CASE WHEN n.lead_inspection IS NULL OR n.lead_operation IS NULL OR n.lead_safety IS NULL OR n.lead_ra IS NULL
                OR n.min_days IS NULL OR n.min_qty IS NULL OR n.max_days IS NULL OR n.cum_ra IS NULL
                OR n.cum_ep IS NULL OR n.cum_zp8 IS NULL OR n.cum_we IS NULL THEN 'number' END,
         CASE WHEN n.payload IS NULL THEN 'payload_null' END,
         CASE WHEN n.payload IS NOT NULL AND length(n.payload) <> 6076 THEN 'payload_length' END,
         CASE WHEN coalesce(f.bad, false) THEN 'payload_field' END] AS reasons
    FROM numbered n LEFT JOIN fields f ON f.rid = n.rid
)
SELECT carrier_run_id, plant, run_stamp, load_date, reason
FROM (SELECT *, unnest(reasons) AS reason FROM checks)
WHERE reason IS NOT NULL
