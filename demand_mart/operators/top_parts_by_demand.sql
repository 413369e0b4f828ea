-- Ten parts with most ZP8 in each plant's latest SY run.
, latest AS (SELECT plant, max(run_ts) AS run_ts FROM sy_run_list GROUP BY plant),
parts AS (
    SELECT w.plant, w.run_ts, trim(w.part_no) AS part_no, CAST(sum(w.qty_zp8) AS BIGINT) AS zp8
    FROM weekly w JOIN latest l USING (plant, run_ts) WHERE w.run_type = 'SY'
    GROUP BY ALL HAVING sum(w.qty_zp8) IS NOT NULL
)
SELECT plant, run_ts, CAST(rank AS INTEGER) AS rank, part_no, zp8 FROM (
    SELECT *, row_number() OVER (PARTITION BY plant ORDER BY zp8 DESC, part_no) AS rank FROM parts
) WHERE rank <= 10
