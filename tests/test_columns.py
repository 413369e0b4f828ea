"""Column rules on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demand_mart.functions.columns import (
    iso_week, join_key, pad_code, parse_date, parse_number, parse_wallclock,
)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_number_is_strict(spark):
    values = ["-000012", "000012-", "+12", "1.5", "       ", "", None, " 42 ", "9999999", "99999999999", "0000000"]
    assert one_column(spark, values, parse_number) == [-12, None, None, None, None, None, None, 42, 9999999, None, 0]


def test_pad_code_pads_short_codes_only(spark):
    assert one_column(spark, ["3", " 3", "03", "", "123", None], pad_code) == ["03", "03", "03", "00", "123", None]


def test_iso_week_labels(spark):
    dates = [dt.date(2021, 1, 3), dt.date(2024, 12, 30), dt.date(2022, 1, 2), None]
    assert one_column(spark, dates, iso_week, "date") == ["2020-53", "2025-01", "2021-52", ""]


def test_run_stamp_is_wall_clock_in_any_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = one_column(spark, ["27032022022858", "31022022020000", "garbage"], parse_wallclock)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2022, 3, 27, 2, 28, 58), None, None]


def test_start_date_parsing(spark):
    got = one_column(spark, ["07122020", "31022021", "00000000", "2022-01-03", "        "],
                     lambda c: parse_date(c, "ddMMyyyy"))
    assert got == [dt.date(2020, 12, 7), None, None, None, None]


def test_keys_keep_positions_of_null_and_blank(spark):
    df = spark.createDataFrame([(None, "A"), ("A", None), ("", "A")], "a string, b string")
    got = [r[0] for r in df.select(join_key("a", "b")).collect()]
    assert got == ["|A", "A|", "|A"]
