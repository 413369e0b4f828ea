"""Sketches against hand-worked cases; so few values leave them exact."""

from __future__ import annotations

import pytest

from demand_mart.functions.columns import OPENING_WEEK
from demand_mart.operators import approx as A


def test_distinct_carriers(spark):
    rows = [("01", "SY", c, r) for r, found in ((1, "abca"), (2, "bc")) for c in found] + [("01", "B2", "a", 1), ("02", "SY", None, 1)]
    headers = spark.createDataFrame(rows, "plant string, run_type string, carrier_id string, run_ts int")
    got = {(r.plant, r.run_type): (r.approx_carriers, r.runs) for r in A.approx_distinct_carriers(headers).collect()}
    assert got == {("01", "SY"): (3.0, 2), ("01", "B2"): (1.0, 1), ("02", "SY"): (0.0, 1)}


def test_weekly_quantiles_leave_out_openings_and_nulls(spark):
    rows = [("01", 1, "2022-01", v) for v in range(1, 11)] + [("01", 1, OPENING_WEEK, 10**6), ("01", 1, "2022-02", None), ("02", 1, "2022-01", -7)]
    weeks = spark.createDataFrame(rows, "plant string, run_ts int, week string, total_zp8 long")
    got = sorted(tuple(r) for r in A.approx_weekly_quantiles(weeks).collect())
    assert got == [("01", 1, 10, 5, 9), ("02", 1, 1, -7, -7)]


def test_top_parts_share_positive_weekly_run_demand(spark):
    rows = [("SY", " A", 500), ("SY", "A ", 100), ("SY", "B", 396), ("SY", "C", 4), ("SY", "B", -900), ("B2", "D", 10**6), ("SY", "E", None)]
    weekly = spark.createDataFrame(rows, "run_type string, part_no string, qty_zp8 long")
    assert {r.part_no: r.share for r in A.approx_top_parts(weekly).collect()} == pytest.approx({"A": 0.6, "B": 0.396})
    assert A.approx_top_parts(weekly.where("false")).count() == 0
