-- ZP8 share per class group of each SY run and plant.
, g AS (
    SELECT plant, run_ts,
        CASE WHEN demand_class IS NULL THEN 'unknown' WHEN demand_class = 'VS' THEN 'preseries'
             WHEN demand_class = 'OT' THEN 'ot' WHEN demand_class = 'CKD' THEN 'ckd'
             WHEN demand_class IN ('ZM52', 'ZM72') THEN 'scrap' WHEN demand_class IN ('ZM54', 'ZM74') THEN 'replacement'
             ELSE 'other' END AS class_group,
        CAST(sum(qty_zp8) AS BIGINT) AS qty_zp8
    FROM weekly WHERE run_type = 'SY' GROUP BY ALL
)
SELECT *, CASE WHEN sum(qty_zp8) OVER (PARTITION BY plant, run_ts) <> 0
    THEN qty_zp8 / sum(qty_zp8) OVER (PARTITION BY plant, run_ts) END AS share
FROM g
