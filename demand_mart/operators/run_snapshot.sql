-- Daily rows of every run with one header per carrier and the carrier's attributes.
SELECT d.carrier_run_id,
    d.carrier_run_id || coalesce('|' || strftime(d.demand_date, '%Y-%m-%d'), '') AS daily_id,
    d.run_type, d.run_stamp, d.run_ts, d.plant, d.demand_date, d.qty_ra, d.qty_ep, d.qty_zp8, d.qty_we,
    c.item_id, c.carrier_id, c.usage, c.part_no, c.zp8_plant, c.customer_plant, c.customer, c.demand_class,
    c.start_date, c.run_flag, c.week_index, c.lead_inspection, c.lead_operation, c.lead_safety, c.lead_ra,
    c.min_days, c.min_qty, c.max_days, c.qty_flag, c.smm, c.sve, c.sva, c.me, c.be, c.tol,
    c.cum_ra, c.cum_ep, c.cum_zp8, c.cum_we
FROM daily d JOIN carrier_runs c USING (carrier_run_id, run_type, plant, run_ts)
