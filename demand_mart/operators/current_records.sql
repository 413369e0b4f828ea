-- Shared definitions for the reference SQL of the record and mart queries (DuckDB dialect).
-- Each query's .sql file appends its own definitions and final SELECT to these.
-- They restate the rules plainly: whole-string substrings, window picks and left joins.
typed AS (
    SELECT
        CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END AS plant,
        usage,
        rtrim(part_no) AS part_no,
        zp8_plant, customer_plant, customer,
        trim(demand_class) AS demand_class,
        run_type, run_stamp,
        try_strptime(run_stamp, '%d%m%Y%H%M%S') AS run_ts,
        CAST(try_strptime(start_date, '%d%m%Y') AS DATE) AS start_date,
        run_flag, week_index,
        CASE WHEN regexp_full_match(trim(lead_inspection), '-?[0-9]+') THEN TRY_CAST(trim(lead_inspection) AS INTEGER) / 10 END AS lead_inspection,
        CASE WHEN regexp_full_match(trim(lead_operation), '-?[0-9]+') THEN TRY_CAST(trim(lead_operation) AS INTEGER) / 10 END AS lead_operation,
        CASE WHEN regexp_full_match(trim(lead_safety), '-?[0-9]+') THEN TRY_CAST(trim(lead_safety) AS INTEGER) / 10 END AS lead_safety,
        CASE WHEN regexp_full_match(trim(lead_ra), '-?[0-9]+') THEN TRY_CAST(trim(lead_ra) AS INTEGER) / 10 END AS lead_ra,
        CASE WHEN regexp_full_match(trim(min_days), '-?[0-9]+') THEN TRY_CAST(trim(min_days) AS INTEGER) END AS min_days,
        CASE WHEN regexp_full_match(trim(min_qty), '-?[0-9]+') THEN TRY_CAST(trim(min_qty) AS INTEGER) END AS min_qty,
        CASE WHEN regexp_full_match(trim(max_days), '-?[0-9]+') THEN TRY_CAST(trim(max_days) AS INTEGER) END AS max_days,
        qty_flag, smm, sve, sva, me, be, tol,
        CASE WHEN regexp_full_match(trim(cum_ra), '-?[0-9]+') THEN TRY_CAST(trim(cum_ra) AS INTEGER) END AS cum_ra,
        CASE WHEN regexp_full_match(trim(cum_ep), '-?[0-9]+') THEN TRY_CAST(trim(cum_ep) AS INTEGER) END AS cum_ep,
        CASE WHEN regexp_full_match(trim(cum_zp8), '-?[0-9]+') THEN TRY_CAST(trim(cum_zp8) AS INTEGER) END AS cum_zp8,
        CASE WHEN regexp_full_match(trim(cum_we), '-?[0-9]+') THEN TRY_CAST(trim(cum_we) AS INTEGER) END AS cum_we,
        payload, etl_year, etl_month, etl_day, etl_time,
        make_date(etl_year, etl_month, etl_day) AS load_date
    FROM plan_records
),
keyed AS (
    SELECT *,
        coalesce(trim(plant), '') || '|' || coalesce(trim(usage), '') || '|' || coalesce(trim(part_no), '') || '|'
            || coalesce(trim(zp8_plant), '') || '|' || coalesce(trim(customer_plant), '') || '|'
            || coalesce(trim(customer), '') || '|' || coalesce(trim(demand_class), '') AS carrier_id,
        plant || '|' || coalesce(trim(usage), '') || '|' || coalesce(trim(part_no), '') AS item_id
    FROM typed
),
records AS (
    SELECT *, carrier_id || '|' || coalesce(trim(run_type), '') || '|' || coalesce(run_stamp, '') AS carrier_run_id
    FROM keyed
),
current_rows AS (
    SELECT * FROM (
        SELECT *, max(load_date) OVER (PARTITION BY run_type, run_stamp, plant) AS latest_load
        FROM records
    ) WHERE load_date = latest_load
),
found_carriers AS (
    SELECT plant, usage, part_no, zp8_plant, customer_plant, customer, demand_class, carrier_id, run_ts FROM records
    UNION ALL
    SELECT plant, usage, part_no, zp8_plant, customer_plant, customer, demand_class, carrier_id,
           CAST(run_ts AS TIMESTAMP) FROM known_carriers
),
carriers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY carrier_id ORDER BY
            run_ts DESC NULLS LAST, plant DESC NULLS LAST, usage DESC NULLS LAST, part_no DESC NULLS LAST,
            zp8_plant DESC NULLS LAST, customer_plant DESC NULLS LAST, customer DESC NULLS LAST,
            demand_class DESC NULLS LAST) AS rn
        FROM found_carriers
    ) WHERE rn = 1
),
carrier_attrs AS (
    SELECT carrier_id,
        CASE WHEN length(trim(plant)) < 2 THEN lpad(trim(plant), 2, '0') ELSE trim(plant) END
            || '|' || coalesce(trim(usage), '') || '|' || coalesce(trim(part_no), '') AS item_id,
        usage, part_no, demand_class, zp8_plant, customer_plant, customer
    FROM carriers
),
chosen AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT carrier_id, carrier_run_id, run_type, run_stamp, run_ts, plant, start_date, run_flag, week_index,
            lead_inspection, lead_operation, lead_safety, lead_ra, min_days, min_qty, max_days,
            qty_flag, smm, sve, sva, me, be, tol, cum_ra, cum_ep, cum_zp8, cum_we,
            row_number() OVER (PARTITION BY run_type, plant, run_ts, carrier_id ORDER BY
                carrier_run_id DESC NULLS LAST, run_stamp DESC NULLS LAST, start_date DESC NULLS LAST,
                run_flag DESC NULLS LAST, week_index DESC NULLS LAST, lead_inspection DESC NULLS LAST,
                lead_operation DESC NULLS LAST, lead_safety DESC NULLS LAST, lead_ra DESC NULLS LAST,
                min_days DESC NULLS LAST, min_qty DESC NULLS LAST, max_days DESC NULLS LAST,
                qty_flag DESC NULLS LAST, smm DESC NULLS LAST, sve DESC NULLS LAST, sva DESC NULLS LAST,
                me DESC NULLS LAST, be DESC NULLS LAST, tol DESC NULLS LAST, cum_ra DESC NULLS LAST,
                cum_ep DESC NULLS LAST, cum_zp8 DESC NULLS LAST, cum_we DESC NULLS LAST) AS rn
        FROM current_rows WHERE run_ts IS NOT NULL
    ) WHERE rn = 1
),
carrier_runs AS (
    SELECT c.*, a.item_id, a.usage, a.part_no, a.demand_class, a.zp8_plant, a.customer_plant, a.customer
    FROM chosen c JOIN carrier_attrs a USING (carrier_id)
),
days AS (
    SELECT r.carrier_run_id, r.run_type, r.run_stamp, r.run_ts, r.plant, r.start_date, r.payload, g.i
    FROM current_rows r, generate_series(0, 216) AS g(i)
    WHERE r.run_ts IS NOT NULL
),
daily AS (
    SELECT carrier_run_id, run_type, run_stamp, run_ts, plant,
        start_date + CAST(i AS INTEGER) AS demand_date,
        CASE WHEN length(payload) >= 28 * i + 7 AND regexp_full_match(trim(substring(payload, 28 * i + 1, 7)), '-?[0-9]+')
             THEN TRY_CAST(trim(substring(payload, 28 * i + 1, 7)) AS INTEGER) END AS qty_ra,
        CASE WHEN length(payload) >= 28 * i + 14 AND regexp_full_match(trim(substring(payload, 28 * i + 8, 7)), '-?[0-9]+')
             THEN TRY_CAST(trim(substring(payload, 28 * i + 8, 7)) AS INTEGER) END AS qty_ep,
        CASE WHEN length(payload) >= 28 * i + 21 AND regexp_full_match(trim(substring(payload, 28 * i + 15, 7)), '-?[0-9]+')
             THEN TRY_CAST(trim(substring(payload, 28 * i + 15, 7)) AS INTEGER) END AS qty_zp8,
        CASE WHEN length(payload) >= 28 * i + 28 AND regexp_full_match(trim(substring(payload, 28 * i + 22, 7)), '-?[0-9]+')
             THEN TRY_CAST(trim(substring(payload, 28 * i + 22, 7)) AS INTEGER) END AS qty_we
    FROM days
),
weekly AS (
    SELECT d.plant, d.run_type, d.run_stamp, d.run_ts, c.item_id, c.carrier_id, d.carrier_run_id,
        c.usage, c.part_no, c.demand_class, d.week,
        d.qty_ra, d.qty_ep, d.qty_zp8, d.qty_we,
        c.start_date, c.run_flag, c.week_index, c.lead_inspection, c.lead_operation, c.lead_safety, c.lead_ra,
        c.min_days, c.min_qty, c.max_days, c.qty_flag, c.smm, c.sve, c.sva, c.me, c.be, c.tol
    FROM (
        SELECT carrier_run_id, run_type, run_stamp, run_ts, plant,
            coalesce(strftime(demand_date, '%G-%V'), '') AS week,
            CAST(sum(qty_ra) AS BIGINT) AS qty_ra, CAST(sum(qty_ep) AS BIGINT) AS qty_ep,
            CAST(sum(qty_zp8) AS BIGINT) AS qty_zp8, CAST(sum(qty_we) AS BIGINT) AS qty_we
        FROM daily
        GROUP BY ALL
    ) d
    JOIN carrier_runs c USING (carrier_run_id, run_type, plant, run_ts)
),
opening AS (
    SELECT plant, run_type, run_stamp, run_ts, item_id, carrier_id, usage, part_no, demand_class,
        start_date, run_flag, week_index, lead_inspection, lead_operation, lead_safety, lead_ra,
        min_days, min_qty, max_days, qty_flag, smm, sve, sva, me, be, tol,
        '1900-01' AS week, cum_ra AS qty_ra, cum_ep AS qty_ep, cum_zp8 AS qty_zp8, cum_we AS qty_we
    FROM carrier_runs
),
sy_run_list AS (
    SELECT plant, run_ts, max(run_stamp) AS run_stamp, count(DISTINCT carrier_id) AS carriers
    FROM current_rows WHERE run_type = 'SY' AND run_ts IS NOT NULL
    GROUP BY plant, run_ts
),
all_runs AS (
    SELECT DISTINCT run_type, plant, run_ts FROM current_rows WHERE run_ts IS NOT NULL
),
comparison_links AS (
    SELECT s.plant, s.run_ts,
        (SELECT max(r.run_ts) FROM all_runs r WHERE r.plant = s.plant AND r.run_type = 'SY' AND r.run_ts < s.run_ts) AS previous_sy_ts,
        (SELECT max(r.run_ts) FROM all_runs r WHERE r.plant = s.plant AND r.run_type = 'B2' AND r.run_ts < s.run_ts) AS b2_ts,
        (SELECT max(r.run_ts) FROM all_runs r WHERE r.plant = s.plant AND r.run_type = 'B3' AND r.run_ts < s.run_ts) AS b3_ts
    FROM sy_run_list s
),
weekly_totals_rows AS (
    SELECT item_id, run_stamp, run_ts, plant, usage, part_no, start_date, run_flag, week_index,
        lead_inspection, lead_operation, lead_safety, lead_ra, min_days, min_qty, max_days,
        qty_flag, smm, sve, sva, me, be, tol, week,
        CAST(sum(qty_ra) AS BIGINT) AS total_ra, CAST(sum(qty_ep) AS BIGINT) AS total_ep,
        CAST(sum(qty_zp8) AS BIGINT) AS total_zp8, CAST(sum(qty_we) AS BIGINT) AS total_we
    FROM weekly WHERE run_type = 'SY'
    GROUP BY ALL
),
opening_totals_rows AS (
    SELECT item_id, run_stamp, run_ts, plant, usage, part_no, start_date, run_flag, week_index,
        lead_inspection, lead_operation, lead_safety, lead_ra, min_days, min_qty, max_days,
        qty_flag, smm, sve, sva, me, be, tol, week,
        CAST(sum(qty_ra) AS BIGINT) AS total_ra, CAST(sum(qty_ep) AS BIGINT) AS total_ep,
        CAST(sum(qty_zp8) AS BIGINT) AS total_zp8, CAST(sum(qty_we) AS BIGINT) AS total_we
    FROM opening WHERE run_type = 'SY'
    GROUP BY ALL
),
weekly_class_rows AS (
    SELECT plant, run_ts, item_id, week,
        CAST(sum(CASE WHEN demand_class IN ('VS') THEN qty_zp8 END) AS BIGINT) AS zp8_preseries,
        CAST(sum(CASE WHEN demand_class IN ('OT') THEN qty_zp8 END) AS BIGINT) AS zp8_ot,
        CAST(sum(CASE WHEN demand_class IN ('CKD') THEN qty_zp8 END) AS BIGINT) AS zp8_ckd,
        CAST(sum(CASE WHEN demand_class IN ('ZM52', 'ZM72') THEN qty_zp8 END) AS BIGINT) AS zp8_scrap,
        CAST(sum(CASE WHEN demand_class IN ('ZM54', 'ZM74') THEN qty_zp8 END) AS BIGINT) AS zp8_replacement
    FROM weekly WHERE run_type = 'SY'
    GROUP BY plant, run_ts, item_id, week
),
opening_class_rows AS (
    SELECT plant, run_ts, item_id,
        CAST(sum(CASE WHEN demand_class IN ('VS') THEN qty_zp8 END) AS BIGINT) AS zp8_preseries,
        CAST(sum(CASE WHEN demand_class IN ('OT') THEN qty_zp8 END) AS BIGINT) AS zp8_ot,
        CAST(sum(CASE WHEN demand_class IN ('CKD') THEN qty_zp8 END) AS BIGINT) AS zp8_ckd,
        CAST(sum(CASE WHEN demand_class IN ('ZM52', 'ZM72') THEN qty_zp8 END) AS BIGINT) AS zp8_scrap,
        CAST(sum(CASE WHEN demand_class IN ('ZM54', 'ZM74') THEN qty_zp8 END) AS BIGINT) AS zp8_replacement
    FROM opening WHERE run_type = 'SY'
    GROUP BY plant, run_ts, item_id
),
previous_weekly_rows AS (
    SELECT l.plant, l.run_ts, w.item_id, w.week, CAST(sum(w.qty_zp8) AS BIGINT) AS zp8_previous_run
    FROM comparison_links l JOIN weekly w
      ON w.plant = l.plant AND w.run_type = 'SY' AND w.run_ts = l.previous_sy_ts
    GROUP BY l.plant, l.run_ts, w.item_id, w.week
),
previous_opening_rows AS (
    SELECT l.plant, l.run_ts, o.item_id, CAST(sum(o.qty_zp8) AS BIGINT) AS zp8_previous_run
    FROM comparison_links l JOIN opening o
      ON o.plant = l.plant AND o.run_type = 'SY' AND o.run_ts = l.previous_sy_ts
    GROUP BY l.plant, l.run_ts, o.item_id
),
b3_weekly_rows AS (
    SELECT l.plant, l.run_ts, w.item_id, w.week, CAST(sum(w.qty_ra) AS BIGINT) AS qty_b3
    FROM comparison_links l JOIN weekly w
      ON w.plant = l.plant AND w.run_type = 'B3' AND w.run_ts = l.b3_ts
    WHERE w.demand_class IS NOT NULL AND w.demand_class NOT IN ('VS', 'OT', 'CKD', 'ZM52', 'ZM72', 'ZM54', 'ZM74')
    GROUP BY l.plant, l.run_ts, w.item_id, w.week
),
b3_opening_rows AS (
    SELECT l.plant, l.run_ts, o.item_id, CAST(sum(o.qty_ra) AS BIGINT) AS qty_b3
    FROM comparison_links l JOIN opening o
      ON o.plant = l.plant AND o.run_type = 'B3' AND o.run_ts = l.b3_ts
    WHERE o.demand_class IS NOT NULL AND o.demand_class NOT IN ('VS', 'OT', 'CKD', 'ZM52', 'ZM72', 'ZM54', 'ZM74')
    GROUP BY l.plant, l.run_ts, o.item_id
),
b2_weekly_rows AS (
    SELECT l.plant, l.run_ts, w.item_id, w.week, CAST(sum(w.qty_zp8) AS BIGINT) AS qty_b2
    FROM comparison_links l JOIN weekly w
      ON w.plant = l.plant AND w.run_type = 'B2' AND w.run_ts = l.b2_ts
    WHERE w.demand_class IS NOT NULL AND w.demand_class NOT IN ('VS', 'OT', 'CKD', 'ZM52', 'ZM72', 'ZM54', 'ZM74')
    GROUP BY l.plant, l.run_ts, w.item_id, w.week
),
b2_opening_rows AS (
    SELECT l.plant, l.run_ts, o.item_id, CAST(sum(o.qty_zp8) AS BIGINT) AS qty_b2
    FROM comparison_links l JOIN opening o
      ON o.plant = l.plant AND o.run_type = 'B2' AND o.run_ts = l.b2_ts
    WHERE o.demand_class IS NOT NULL AND o.demand_class NOT IN ('VS', 'OT', 'CKD', 'ZM52', 'ZM72', 'ZM54', 'ZM74')
    GROUP BY l.plant, l.run_ts, o.item_id
),
mart_weekly AS (
    SELECT t.*, c.zp8_preseries, c.zp8_ot, c.zp8_ckd, c.zp8_scrap, c.zp8_replacement,
        p.zp8_previous_run, b3.qty_b3, b2.qty_b2
    FROM weekly_totals_rows t
    LEFT JOIN weekly_class_rows c USING (plant, run_ts, item_id, week)
    LEFT JOIN previous_weekly_rows p USING (plant, run_ts, item_id, week)
    LEFT JOIN b3_weekly_rows b3 USING (plant, run_ts, item_id, week)
    LEFT JOIN b2_weekly_rows b2 USING (plant, run_ts, item_id, week)
),
mart_opening AS (
    SELECT t.*, c.zp8_preseries, c.zp8_ot, c.zp8_ckd, c.zp8_scrap, c.zp8_replacement,
        p.zp8_previous_run, b3.qty_b3, b2.qty_b2
    FROM opening_totals_rows t
    LEFT JOIN opening_class_rows c USING (plant, run_ts, item_id)
    LEFT JOIN previous_opening_rows p USING (plant, run_ts, item_id)
    LEFT JOIN b3_opening_rows b3 USING (plant, run_ts, item_id)
    LEFT JOIN b2_opening_rows b2 USING (plant, run_ts, item_id)
),
mart AS (
    SELECT * FROM mart_weekly
    UNION ALL BY NAME
    SELECT * FROM mart_opening
)
