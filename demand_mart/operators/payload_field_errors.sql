-- Bad and missing payload fields per record, and the first day affected.
, numbered AS (SELECT row_number() OVER () AS rid, * FROM records WHERE payload IS NOT NULL),
per_field AS (
    SELECT n.rid, g.k,
        length(n.payload) < 7 * g.k + 7 AS missing,
        length(n.payload) >= 7 * g.k + 7 AND NOT regexp_full_match(trim(substring(n.payload, 7 * g.k + 1, 7)), '-?[0-9]+') AS bad
    FROM numbered n, generate_series(0, 867) AS g(k)
),
stats AS (
    SELECT rid, CAST(count(*) FILTER (WHERE bad) AS INTEGER) AS bad_fields,
        CAST(count(*) FILTER (WHERE missing) AS INTEGER) AS missing_fields,
        CAST(min(k // 4) FILTER (WHERE bad OR missing) AS INTEGER) AS first_day
    FROM per_field GROUP BY rid
)
SELECT n.carrier_run_id, n.plant, n.load_date, s.bad_fields, s.missing_fields, s.first_day
FROM numbered n JOIN stats s USING (rid)
WHERE s.bad_fields > 0 OR s.missing_fields > 0
