-- Weekly quantities per carrier run.
SELECT plant, run_type, run_stamp, run_ts, item_id, carrier_id, carrier_run_id, usage, part_no, demand_class,
    week, qty_ra, qty_ep, qty_zp8, qty_we
FROM weekly
