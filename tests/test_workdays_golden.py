"""Working days worked out by hand for one plant whose week spans two periods."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demand_mart.operators import workdays as W


def put(line: list[str], start: int, text: str) -> None:
    line[start - 1:start - 1 + len(text)] = list(text)


def calendar_line(day: dt.date, shifts: str, period: str, tma: str = "   ", period_year: str = "21") -> str:
    line = [" "] * 62
    put(line, 1, "08")
    put(line, 4, day.strftime("%d.%m.%Y"))
    put(line, 25, period)
    put(line, 38, tma)
    put(line, 45, shifts)
    put(line, 61, period_year)
    return "".join(line)


def reference_line(usage: str, source: str = "08") -> str:
    line = [" "] * 78
    put(line, 1, "BT")
    put(line, 35, source)
    put(line, 65, "08")
    put(line, 68, usage)
    put(line, 71, "08 ")
    return "".join(line)


@pytest.fixture(scope="module")
def sources(spark):
    days = [dt.date(2021, 3, 29) + dt.timedelta(days=i) for i in range(7)]
    lines = [calendar_line(d, "03" if d <= dt.date(2021, 4, 1) else "  ", "03" if d.month == 3 else "04")
             for d in days]
    lines.append(calendar_line(dt.date(2021, 4, 1), "03", "04"))           # the 1st of a month, repeated
    lines.append(calendar_line(dt.date(2021, 4, 4), "02", "04", tma="X01"))  # not a plain calendar line
    lines.append(calendar_line(dt.date(2021, 4, 3), "00", "04")[:40])        # right-trimmed line
    cal = spark.createDataFrame([(x,) for x in lines], "line string")
    ref = spark.createDataFrame([(reference_line("1"),), (reference_line("2"),), (reference_line("2"),),
                                 (reference_line("3", "99"),)], "line string")
    inv = spark.createDataFrame(
        [("08", dt.date(2021, 3, 30), dt.date(9999, 12, 31)), ("08", dt.date(2020, 3, 1), dt.date(2021, 3, 29))],
        "plant string, inventory_date date, valid_to date")
    return W.WorkdaySources(cal, ref, inv, dt.date(2021, 4, 1))


def test_week_spanning_two_periods(sources):
    got = sorted((r["period"], r["workdays"]) for r in sources.by_week.where(F.col("week") == "2021-13").collect())
    assert got == [("03", 3), ("04", 1)]


def test_usage_weeks(sources):
    got = sorted((r["usage"], r["period"], r["workdays"])
                 for r in sources.by_usage_week.where(F.col("week") == "2021-13").collect())
    assert got == [("01", "03", 3), ("01", "04", 1), ("02", "03", 3), ("02", "04", 1)]


def test_days_since_inventory(sources):
    assert [(r["plant"], r["workdays"]) for r in sources.since.collect()] == [("08", 3)]
    assert sorted((r["usage"], r["workdays"]) for r in sources.since_by_usage.collect()) == [("01", 3), ("02", 3)]


def test_attach_to_mart(spark, sources):
    mart = spark.createDataFrame([("08", "2021-13", "01", "08|01|P1"), ("08", "1900-01", "01", "08|01|P1"),
                                  ("09", "2021-13", "01", "09|01|P1")],
                                 "plant string, week string, usage string, item_id string")
    per_row = {(r["plant"], r["week"]): r["workdays"] for r in W.mart_rows_with_workdays(mart, sources).collect()}
    assert per_row == {("08", "2021-13"): 4, ("08", "1900-01"): 3, ("09", "2021-13"): None}
    tuples = sorted((r["week"], r["workdays"] if r["workdays"] is not None else -1)
                    for r in W.mart_workdays(mart, sources).collect())
    assert tuples == [("1900-01", 3), ("2021-13", -1), ("2021-13", 1), ("2021-13", 3)]


def test_short_line_reads_blank_fields(spark):
    line = calendar_line(dt.date(2021, 4, 3), "00", "04")[:40]
    cal = W.factory_calendar(spark.createDataFrame([(line,)], "line string")).collect()[0]
    assert cal["period_year"] == "2021" and cal["workday"] == 0
    bad = W.invalid_calendar_lines(spark.createDataFrame([(line,)], "line string")).collect()
    assert [r["reason"] for r in bad] == ["short"]
