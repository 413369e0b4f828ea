-- Partitions delivered on two or more landing days.
, spans AS (
    SELECT run_type, run_stamp, plant, min(load_date) AS first_day, max(load_date) AS last_day
    FROM records GROUP BY run_type, run_stamp, plant HAVING count(DISTINCT load_date) >= 2
),
firsts AS (SELECT DISTINCT s.run_type, s.run_stamp, s.plant, r.carrier_id FROM spans s JOIN records r
    ON r.run_type = s.run_type AND r.run_stamp = s.run_stamp AND r.plant = s.plant AND r.load_date = s.first_day),
lasts AS (SELECT DISTINCT s.run_type, s.run_stamp, s.plant, r.carrier_id FROM spans s JOIN records r
    ON r.run_type = s.run_type AND r.run_stamp = s.run_stamp AND r.plant = s.plant AND r.load_date = s.last_day),
zp8 AS (
    SELECT r.run_type, r.run_stamp, r.plant, r.load_date,
        CAST(sum(CASE WHEN length(r.payload) >= 28 * g.i + 21 AND regexp_full_match(trim(substring(r.payload, 28 * g.i + 15, 7)), '-?[0-9]+')
                 THEN TRY_CAST(trim(substring(r.payload, 28 * g.i + 15, 7)) AS INTEGER) END) AS BIGINT) AS zp8
    FROM records r JOIN spans s ON r.run_type = s.run_type AND r.run_stamp = s.run_stamp AND r.plant = s.plant
        AND r.load_date IN (s.first_day, s.last_day),
        generate_series(0, 216) AS g(i)
    GROUP BY r.run_type, r.run_stamp, r.plant, r.load_date
)
SELECT s.run_type, s.run_stamp, s.plant, s.first_day, s.last_day,
    (SELECT count(*) FROM firsts f WHERE f.run_type = s.run_type AND f.run_stamp = s.run_stamp AND f.plant = s.plant) AS carriers_first,
    (SELECT count(*) FROM lasts f WHERE f.run_type = s.run_type AND f.run_stamp = s.run_stamp AND f.plant = s.plant) AS carriers_last,
    (SELECT count(*) FROM firsts f WHERE f.run_type = s.run_type AND f.run_stamp = s.run_stamp AND f.plant = s.plant
        AND NOT EXISTS (SELECT 1 FROM lasts l WHERE l.run_type = f.run_type AND l.run_stamp = f.run_stamp AND l.plant = f.plant AND l.carrier_id = f.carrier_id)) AS dropped,
    (SELECT count(*) FROM lasts f WHERE f.run_type = s.run_type AND f.run_stamp = s.run_stamp AND f.plant = s.plant
        AND NOT EXISTS (SELECT 1 FROM firsts l WHERE l.run_type = f.run_type AND l.run_stamp = f.run_stamp AND l.plant = f.plant AND l.carrier_id = f.carrier_id)) AS added,
    (SELECT zp8 FROM zp8 z WHERE z.run_type = s.run_type AND z.run_stamp = s.run_stamp AND z.plant = s.plant AND z.load_date = s.first_day) AS zp8_first,
    (SELECT zp8 FROM zp8 z WHERE z.run_type = s.run_type AND z.run_stamp = s.run_stamp AND z.plant = s.plant AND z.load_date = s.last_day) AS zp8_last
FROM spans s
