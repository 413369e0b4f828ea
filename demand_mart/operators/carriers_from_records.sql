-- One carrier per key: the latest run, then the greatest identity values.
SELECT plant, usage, part_no, zp8_plant, customer_plant, customer, demand_class, carrier_id, run_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY carrier_id ORDER BY
        run_ts DESC NULLS LAST, plant DESC NULLS LAST, usage DESC NULLS LAST, part_no DESC NULLS LAST,
        zp8_plant DESC NULLS LAST, customer_plant DESC NULLS LAST, customer DESC NULLS LAST,
        demand_class DESC NULLS LAST) AS rn
    FROM records
) WHERE rn = 1
