"""Learned views: the forecast's error bound on held-out latest runs, and dropout labels by brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import no_known_carriers, record, records_frame
from demand_mart.operators import learning as L
from demand_mart.operators import mart as M
from demand_mart.plans import queries as Q


def test_forecast_is_no_worse_than_previous_run(spark, small_root):
    tables = Q.Inputs(spark, small_root).tables()
    weekly = M.mart_weekly_rows(tables)
    forecast = L.forecast_sy_demand(weekly)
    latest = weekly.groupBy("plant").agg(F.max("run_ts").alias("run_ts"))
    actual = (weekly.join(latest, ["plant", "run_ts"]).groupBy("plant", "item_id", "week")
                    .agg(F.sum("total_zp8").alias("actual"), F.max("zp8_previous_run").alias("prev")))
    joined = actual.join(forecast, ["plant", "item_id", "week"], "left")
    assert joined.where(F.col("predicted_zp8").isNull()).count() == 0
    scored = joined.where(F.col("actual").isNotNull() & F.col("prev").isNotNull())
    mae = scored.agg(F.avg(F.abs(F.col("predicted_zp8") - F.col("actual"))).alias("m"),
                     F.avg(F.abs(F.col("prev") - F.col("actual"))).alias("b")).first()
    assert mae["m"] is None or mae["m"] <= mae["b"] + 1e-9


def test_dropout_labels_by_brute_force(spark):
    d = dt.datetime
    runs = [d(2021, 1, 2, 2), d(2021, 1, 9, 2), d(2021, 1, 16, 2)]
    start = [dt.date(2021, 1, 4), dt.date(2021, 1, 11), dt.date(2021, 1, 18)]
    present = {"A1  ": (0, 1, 2), "VS  ": (0, 1), "OT  ": (1, 2)}
    rows = [record("SY", runs[i], start[i], cls, slots={0: (1, 1, 1, 1)})
            for cls, idx in present.items() for i in idx]
    tables = M.tables_from_records(records_frame(spark, rows), no_known_carriers(spark))
    hist = L.carrier_history(tables, M.weekly_demand(tables)).collect()
    got = {(r["carrier_id"].split("|")[-1], r["run_ts"]): r["dropped"] for r in hist}
    want = {}
    for cls, idx in present.items():
        for i in idx:
            want[(cls.strip(), runs[i])] = None if i == 2 else (0.0 if i + 1 in idx else 1.0)
    assert got == want
    seen = {(r["carrier_id"].split("|")[-1], r["run_ts"]): r["runs_seen"] for r in hist}
    assert seen[("A1", runs[2])] == 3 and seen[("OT", runs[2])] == 2


def test_forecast_computes_the_mart_once(spark):
    """The forecast reads stored item-weeks; building it again for each step would show in its plan."""
    rows = [("08", run, "i", f"2021-{w:02d}", 5 * w, previous, 4) for run in (1, 2) for w, previous in ((1, 5), (2, None))]
    mart = spark.createDataFrame(rows, "plant string, run_ts int, item_id string, week string, total_zp8 long, zp8_previous_run long, qty_b2 long")
    forecast = L.forecast_sy_demand(mart)
    assert "Window" not in forecast._jdf.queryExecution().executedPlan().toString()
    assert {(r["week"], r["predicted_zp8"]) for r in forecast.collect()} == {("2021-01", 5.0), ("2021-02", 5.0)}
