"""Change history, plan accuracy, delivery days and stock, worked out by hand. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from builders import no_known_carriers, record, records_frame
from demand_mart.operators import history as H
from demand_mart.operators import mart as M
from demand_mart.operators import workdays as W

D = dt.datetime
RUNS = [D(2021, 1, 2, 2), D(2021, 1, 9, 2), D(2021, 1, 16, 2), D(2021, 1, 23, 2)]
TOTALS = "total_ra long, total_ep long, total_zp8 long, total_we long"


def headers(spark, starts):
    """Headers of one carrier per run; `starts` has the first planned day of each run."""
    rows = [record("SY", ts, start) for ts, start in zip(RUNS, starts, strict=False)]
    return M.tables_from_records(records_frame(spark, rows), no_known_carriers(spark)).headers


def plans(spark, rows):
    """Item weeks from (number of the run, week, ZP8 total)."""
    return spark.createDataFrame([("08", RUNS[i], "item", week, 0, None, n, 0) for i, week, n in rows],
                                 f"plant string, run_ts timestamp_ntz, item_id string, week string, {TOTALS}")


MONDAYS = [dt.date(2021, 1, 4), dt.date(2021, 1, 11), dt.date(2021, 1, 18), dt.date(2021, 1, 25)]


def test_versions_end_with_a_change_or_a_gap(spark):
    weeks = plans(spark, [(0, "2021-05", 7), (1, "2021-05", 7), (2, "2021-05", 8), (3, "2021-05", 7),
                          (0, "2021-06", None), (1, "2021-06", None), (3, "2021-06", None), (0, "2021-07", 1)])
    history = H.demand_history(weeks, headers(spark, MONDAYS))
    found = {(r["week"], RUNS.index(r["valid_from"]), r["valid_to"] and RUNS.index(r["valid_to"]), r["runs"], r["total_zp8"]) for r in history.collect()}
    assert found == {("2021-05", 0, 2, 2, 7), ("2021-05", 2, 3, 1, 8), ("2021-05", 3, None, 1, 7),
                     ("2021-06", 0, 2, 2, None), ("2021-06", 3, None, 1, None), ("2021-07", 0, 1, 1, 1)}
    for ts in RUNS:
        planned = H.planned_at(history, ts).select("week", "total_zp8").collect()
        assert sorted(map(tuple, planned), key=repr) == sorted(
            ((r["week"], r["total_zp8"]) for r in weeks.collect() if r["run_ts"] == ts), key=repr)


def test_only_weeks_planned_in_full_are_compared(spark):
    """The third run starts on Tuesday the 19th, so the second has the final plan for that week."""
    starts = [dt.date(2021, 1, 4), dt.date(2021, 1, 11), dt.date(2021, 1, 19), dt.date(2021, 1, 25)]
    weeks = plans(spark, [(0, "2021-03", 10), (1, "2021-03", 14), (2, "2021-03", 12),
                          (0, "2021-02", 5), (1, "2021-02", 8),
                          (0, "2021-04", 99), (3, "2021-04", 1)])  # begins after the last run, so it isn't over
    found = {tuple(r) for r in H.plan_accuracy(weeks, headers(spark, starts)).collect()}
    assert found == {("08", 2, 1, 10, 14, 4, 4 / 14), ("08", 1, 1, 5, 8, 3, 3 / 8)}


def test_delivery_days_share_the_whole_demand(spark):
    def line(day, delivery, tma=" "):
        return ("08 " + day + " " * 24).ljust(37) + tma.ljust(19) + delivery + "   21"

    lines = spark.createDataFrame([(line(d, f, t),) for d, f, t in (
        ("11.01.2021", "J", " "), ("11.01.2021", "J", " "), ("14.01.2021", "J", " "), ("15.01.2021", "N", " "), ("16.01.2021", "J", "X01"), ("xx.01.2021", "J", " "))], "line string")
    weeks = plans(spark, [(0, "2021-02", 1), (0, "2021-03", 1), (0, "", 1)]).withColumn("total_ra", M.F.expr("IF(week = '', NULL, 5L)"))
    found = {(r["week"], r["delivery_date"], r["qty_ra"]) for r in W.demand_by_delivery_day(weeks, lines).collect()}
    assert found == {("2021-02", dt.date(2021, 1, 11), 2.5), ("2021-02", dt.date(2021, 1, 14), 2.5), ("2021-03", None, 5.0), ("", None, None)}


def test_stock_follows_receipts_and_demand(spark):
    rows = [("1900-01", 100, 30), ("2021-01", 20, None), ("2021-02", None, None), ("2021-03", 60, 5), ("", 9, 9)]
    weeks = spark.createDataFrame([("08", RUNS[0], "item", w, ra, 0, 0, we) for w, ra, we in rows],
                                  f"plant string, run_ts timestamp_ntz, item_id string, week string, {TOTALS}")
    found = {(r["week"], r["opening_balance"], r["projected_stock"]) for r in H.stock_projection(weeks, "1900-01").collect()}
    assert found == {("2021-01", -70, -90), ("2021-02", -70, -90), ("2021-03", -70, -145)}
