"""Planning jobs, worked out by hand. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from builders import no_known_carriers, record, records_frame
from demand_mart.operators import mart as M
from demand_mart.operators import planning as P

RUN = dt.datetime(2021, 1, 2, 2)
SCHEMA = "plant string, run_ts timestamp_ntz, item_id string, week string, total_ra long, total_zp8 long, total_we long"


def weeks(spark, rows):
    """Item weeks from (item, week, RA, ZP8, WE)."""
    return spark.createDataFrame([("08", RUN, *r) for r in rows], SCHEMA)


def test_receipts_serve_the_oldest_demand_first(spark):
    rows = [("late", "1900-01", 10, 0, 4), ("late", "2021-01", 5, 0, 8), ("late", "2021-02", -3, 0, None), ("late", "2021-03", 2, 0, 1), ("late", "", 99, 0, 99),
            ("early", "2021-01", None, 0, 7), ("early", "2021-02", 7, 0, 2), ("idle", "2021-01", 0, 0, None)]
    found = {tuple(r)[2:] for r in P.receipt_matching(weeks(spark, rows)).collect()}
    assert found == {("late", "1900-01", "1900-01", 4), ("late", "1900-01", "2021-01", 6), ("late", "2021-01", "2021-01", 2), ("late", "2021-01", "2021-03", 1),
                     ("late", "2021-01", None, 2), ("late", "2021-03", None, 2), ("early", "2021-02", "2021-01", 7), ("early", None, "2021-02", 2)}


def test_items_of_equal_demand_share_a_class(spark):
    rows = [("big", "2021-01", 0, 40, 0), ("big", "2021-02", 0, 40, 0), ("one", "2021-01", 0, 0, 0), ("one", "2021-02", 0, 8, 0), ("two", "2021-01", 0, 2, 0), ("two", "2021-02", 0, 6, 0),
            ("small", "2021-01", 0, 4, 0), ("small", "2021-02", 0, None, 0), ("none", "2021-01", 0, -1, 0), ("none", "", 0, 50, 0)]
    found = {r["item_id"]: (r["demand"], r["abc"], r["variation"], r["xyz"]) for r in P.item_classes(weeks(spark, rows)).collect()}
    # 80 of 100 are held by the first item, so the next two start at exactly 80 %.
    assert found == {"big": (80, "A", 0.0, "X"), "one": (8, "B", 1.0, "Z"), "two": (8, "B", 0.5, "Y"), "small": (4, "C", 0.0, "X")}


def test_orders_go_back_by_working_days(spark):
    """Friday the 8th and Monday the 11th are open, the weekend is not."""
    tables = M.tables_from_records(records_frame(spark, [record("SY", RUN, dt.date(2021, 1, 11))]), no_known_carriers(spark))
    calendar = spark.createDataFrame([("08", dt.date(2021, 1, d), int(d not in (9, 10))) for d in range(7, 13)], "plant string, date date, workday int")
    runs = tables.daily.select("carrier_run_id", "run_type", "run_stamp", "run_ts", "plant").distinct()
    days = spark.createDataFrame([(dt.date(2021, 1, 11), 5), (dt.date(2021, 1, 12), 7), (dt.date(2021, 1, 7), 2), (dt.date(2021, 2, 1), 3), (None, 1)], "demand_date date, qty_zp8 int")
    daily = runs.crossJoin(days).selectExpr("*", "'' AS daily_id", "0 AS qty_ra", "0 AS qty_ep", "0 AS qty_we")

    def ordered(*leads):
        headers = tables.headers.withColumns({c: M.F.lit(v).cast("double") for c, v in zip(P.LEAD_TIMES, leads, strict=True)})
        return {(r["order_date"], r["qty_zp8"]) for r in P.order_dates(M.DemandTables(headers, daily, tables.carriers), calendar).collect()}

    def day(d):
        return dt.date(2021, 1, d)

    assert ordered(0.1, 0.2, 0.7, 0.0) == {(day(8), 5), (day(11), 7), (None, 6)}
    assert ordered(0, 0, 0, 0) == {(day(11), 5), (day(12), 7), (day(7), 2), (None, 4)}
    assert ordered(1, 1, 0.5, -0.5) == {(day(7), 5), (day(8), 7), (None, 6)}
    assert ordered(-1, 0, 0.5, 0) == ordered(None, 0, 0, 0) == {(None, 18)}
