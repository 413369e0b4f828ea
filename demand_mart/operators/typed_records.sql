-- Every landing record typed and keyed, repeats kept.
SELECT plant, usage, part_no, zp8_plant, customer_plant, customer, demand_class, run_type, run_stamp, run_ts,
    start_date, run_flag, week_index, lead_inspection, lead_operation, lead_safety, lead_ra, min_days, min_qty,
    max_days, qty_flag, smm, sve, sva, me, be, tol, cum_ra, cum_ep, cum_zp8, cum_we, carrier_id, carrier_run_id,
    item_id, payload, etl_year, etl_month, etl_day, etl_time
FROM records
