"""A mart worked out by hand: one item, two SY runs, a B2 and two B3 runs.

Tuples are (RA, EP, ZP8, WE); all values are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import no_known_carriers, record, records_frame
from demand_mart.operators import mart as M
from demand_mart.operators.runs import comparison_runs

D = dt.datetime
RUN = D(2020, 12, 26, 2, 0)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        record("SY", RUN, dt.date(2020, 12, 28), "A1  ", (100, 200, 300, 400),
               {0: (1, 2, 3, 4), 6: (10, 20, 30, 40), 7: (5, 5, 5, 5)}),
        record("SY", RUN, dt.date(2020, 12, 28), "VS  ", (1, 2, 3, 4), {1: (0, 0, 7, 0)}),
        record("SY", RUN, dt.date(2020, 12, 28), "ZM54", (0, 0, 9, 0), {7: (0, 0, 2, 0)}),
        record("SY", D(2020, 12, 19, 2), dt.date(2020, 12, 21), "A1  ", (0, 0, 250, 0), {7: (0, 0, 31, 0)}),
        record("SY", D(2020, 12, 19, 2), dt.date(2020, 12, 21), "VS  ", (0, 0, 2, 0), {8: (0, 0, 6, 0)}),
        record("B2", D(2020, 12, 22, 3), dt.date(2020, 12, 21), "A1  ", (70, 0, 280, 0), {7: (8, 0, 29, 0)}),
        record("B2", D(2020, 12, 22, 3), dt.date(2020, 12, 21), "VS  ", (0, 0, 5, 0), {7: (0, 0, 99, 0)}),
        record("B3", D(2020, 12, 23, 4), dt.date(2020, 12, 21), "A1  ", (90, 0, 1, 0), {14: (12, 0, 77, 0)}),
        record("B3", RUN, dt.date(2020, 12, 28), "A1  ", (999, 0, 0, 0), {0: (999, 0, 0, 0)}),
    ]
    return M.tables_from_records(records_frame(spark, rows), no_known_carriers(spark))


COLUMNS = ("total_ra", "total_ep", "total_zp8", "total_we", "zp8_preseries", "zp8_ot", "zp8_ckd",
           "zp8_scrap", "zp8_replacement", "zp8_previous_run", "qty_b2", "qty_b3")
EXPECTED = {
    "1900-01": (101, 202, 312, 404, 3, None, None, None, 9, 252, 280, 90),
    "2020-53": (11, 22, 40, 44, 7, None, None, None, 0, 37, 29, 0),
    "2021-01": (5, 5, 7, 5, 0, None, None, None, 2, 0, 0, 12),
    "2021-30": (0, 0, 0, 0, 0, None, None, None, 0, None, None, None),
}


def test_golden_mart(tables):
    rows = M.mart_rows(tables).where(F.col("run_ts") == RUN).collect()
    assert len(rows) == 32
    by_week = {r["week"]: r for r in rows}
    assert len(by_week) == 32
    for week, expected in EXPECTED.items():
        assert tuple(by_week[week][c] for c in COLUMNS) == expected, week
    for w in range(2, 30):
        assert tuple(by_week[f"2021-{w:02d}"][c] for c in COLUMNS) == (0, 0, 0, 0, 0, None, None, None, 0, 0, 0, 0)
    first = by_week["2020-53"]
    assert first["part_no"] == " P100" and first["item_id"] == "08|01|P100" and first["lead_ra"] == 2.5


def test_first_run_has_no_comparisons(tables):
    rows = M.mart_rows(tables).where(F.col("run_ts") == D(2020, 12, 19, 2)).collect()
    assert rows and all(r["zp8_previous_run"] is None and r["qty_b2"] is None and r["qty_b3"] is None
                        for r in rows)


def test_b2_at_the_same_time_is_not_a_comparison(spark):
    same = D(2021, 1, 9, 2)
    rows = [
        record("SY", D(2021, 1, 2, 2), dt.date(2021, 1, 4), slots={0: (1, 1, 1, 1)}),
        record("B2", D(2021, 1, 5, 3), dt.date(2021, 1, 4), slots={0: (0, 0, 5, 0)}),
        record("B2", same, dt.date(2021, 1, 11), slots={0: (0, 0, 77, 0)}),
        record("SY", same, dt.date(2021, 1, 11), slots={0: (1, 1, 1, 1)}),
    ]
    t = M.tables_from_records(records_frame(spark, rows), no_known_carriers(spark))
    links = {r["run_ts"]: r for r in comparison_runs(t.headers).collect()}
    assert links[same]["b2_ts"] == D(2021, 1, 5, 3)
    assert links[D(2021, 1, 2, 2)]["b2_ts"] is None


def test_repeated_record_doubles_weeks_not_opening(spark):
    r = record("SY", RUN, dt.date(2020, 12, 28), "A1  ", (100, 0, 0, 0), {0: (3, 0, 0, 0)})
    t = M.tables_from_records(records_frame(spark, [r, dict(r)]), no_known_carriers(spark))
    by_week = {x["week"]: x for x in M.mart_rows(t).collect()}
    assert by_week["2020-53"]["total_ra"] == 6
    assert by_week["1900-01"]["total_ra"] == 100


def test_two_parameter_sets_give_two_rows_with_full_side_measures(spark):
    rows = [
        record("SY", RUN, dt.date(2020, 12, 28), "VS  ", slots={0: (0, 0, 4, 0)}, min_days="002"),
        record("SY", RUN, dt.date(2020, 12, 28), "A1  ", slots={0: (0, 0, 6, 0)}, min_days="005"),
    ]
    t = M.tables_from_records(records_frame(spark, rows), no_known_carriers(spark))
    week = M.mart_rows(t).where(F.col("week") == "2020-53").collect()
    assert sorted(r["total_zp8"] for r in week) == [4, 6]
    assert all(r["zp8_preseries"] == 4 for r in week)


def test_null_class_counts_in_totals_only(spark):
    rows = [
        record("B2", D(2020, 12, 22, 3), dt.date(2020, 12, 21), None, (0, 0, 50, 0), {7: (0, 0, 9, 0)}),
        record("SY", RUN, dt.date(2020, 12, 28), None, (0, 0, 5, 0), {0: (0, 0, 3, 0)}),
    ]
    t = M.tables_from_records(records_frame(spark, rows), no_known_carriers(spark))
    by_week = {r["week"]: r for r in M.mart_rows(t).collect()}
    assert by_week["2020-53"]["total_zp8"] == 3
    assert by_week["2020-53"]["zp8_preseries"] is None
    assert by_week["2020-53"]["qty_b2"] is None
    assert by_week["1900-01"]["qty_b2"] is None


def test_follow_up_delivery_replaces_the_partition(spark):
    first = record("SY", RUN, dt.date(2020, 12, 28), "A1  ", slots={0: (1, 0, 0, 0)}, load=D(2020, 12, 26, 8))
    gone = record("SY", RUN, dt.date(2020, 12, 28), "VS  ", slots={0: (1, 0, 0, 0)}, load=D(2020, 12, 26, 8))
    again = record("SY", RUN, dt.date(2020, 12, 28), "A1  ", slots={0: (7, 0, 0, 0)}, load=D(2020, 12, 28, 8))
    t = M.tables_from_records(records_frame(spark, [first, gone, again]), no_known_carriers(spark))
    by_week = {r["week"]: r for r in M.mart_rows(t).collect()}
    assert by_week["2020-53"]["total_ra"] == 7
    assert by_week["2020-53"]["zp8_preseries"] is None
