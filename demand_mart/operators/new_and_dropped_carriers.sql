-- Carriers new in or dropped from each SY run against the previous one.
, members AS (SELECT DISTINCT plant, run_ts, carrier_id FROM current_rows WHERE run_type = 'SY' AND run_ts IS NOT NULL),
links AS (SELECT plant, run_ts, previous_sy_ts FROM comparison_links WHERE previous_sy_ts IS NOT NULL),
now AS (SELECT m.* FROM members m JOIN links l USING (plant, run_ts)),
before AS (SELECT l.plant, l.run_ts, m.carrier_id FROM links l JOIN members m ON m.plant = l.plant AND m.run_ts = l.previous_sy_ts),
changes AS (
    SELECT plant, run_ts, carrier_id, 'new' AS status FROM (SELECT * FROM now EXCEPT SELECT * FROM before)
    UNION ALL
    SELECT plant, run_ts, carrier_id, 'dropped' AS status FROM (SELECT * FROM before EXCEPT SELECT * FROM now)
)
SELECT c.plant, c.run_ts, c.carrier_id, a.item_id, c.status FROM changes c LEFT JOIN carrier_attrs a USING (carrier_id)
