-- Weekly demand per item from each plant's latest SY run at or before midnight of the latest landing day.
, as_of_time AS (SELECT CAST(max(make_date(etl_year, etl_month, etl_day)) AS TIMESTAMP) AS t FROM plan_records),
as_of_run AS (SELECT s.plant, max(s.run_ts) AS run_ts FROM sy_run_list s, as_of_time a WHERE s.run_ts <= a.t GROUP BY s.plant)
SELECT m.plant, m.run_ts, m.item_id, m.week,
    CAST(sum(m.total_ra) AS BIGINT) AS total_ra, CAST(sum(m.total_ep) AS BIGINT) AS total_ep,
    CAST(sum(m.total_zp8) AS BIGINT) AS total_zp8, CAST(sum(m.total_we) AS BIGINT) AS total_we
FROM mart m JOIN as_of_run c USING (plant, run_ts)
GROUP BY m.plant, m.run_ts, m.item_id, m.week
