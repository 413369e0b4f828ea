-- shared: factory_calendar_rows
-- Reference lines of the first self-sourced line's calendar plant, source plant and usage.
, pick AS (
    SELECT trim(calendar_plant) AS c, trim(source_plant) AS s, trim(usage) AS u FROM ref
    WHERE trim(demand_plant) = trim(source_plant) ORDER BY c, s, u LIMIT 1
)
SELECT r.* FROM ref r, pick p WHERE trim(r.calendar_plant) = p.c AND trim(r.source_plant) = p.s AND trim(r.usage) = p.u
