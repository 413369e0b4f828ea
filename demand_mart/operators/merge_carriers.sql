-- Known carriers upserted with the records' carriers.
SELECT plant, usage, part_no, zp8_plant, customer_plant, customer, demand_class, carrier_id, run_ts FROM carriers
