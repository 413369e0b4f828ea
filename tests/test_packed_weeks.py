"""Weeks are added up while records are still packed, and give the same sums as the unpacked days."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import functions as F

from builders import no_known_carriers, payload, record, records_frame
from demand_mart.functions.columns import parse_number
from demand_mart.functions.joins import join_tasks_for
from demand_mart.operators import mart as M
from demand_mart.operators.records import _read_defective, _read_plain, full_payload, packed_weeks, short_payload
from demand_mart.schemas import FIELD_WIDTH, PAYLOAD_LENGTH


def some_tables(spark):
    """Records made up for the test: all weekdays, a repeat, and payloads that are short, missing or not all digits."""
    full = payload({0: (1, 2, 3, 4), 6: (5, 0, 7, 8), 216: (9, 9, 9, 9)})
    rows = [record(customer=f"C{i}", start=dt.date(2020, 12, 28) + dt.timedelta(days=i), slots={j: (j, 1, 2, 3) for j in range(217)}) for i in range(7)]
    rows += [record(customer="D1"), record(customer="D1", start=dt.date(2021, 1, 1)), record(customer="D2", start_date="99999999")]
    texts = (None, "", full[:300], full + "9", "-000012" + full[7:], " 12    x" + full[8:], "é" * 7 + full[7:], "#" * 196 + full[196:],
             "     -3  12   1-2    --00004" + full[28:], " -  5  -      4 -4 00 0000-1" + full[28:])
    rows += [record(customer=f"E{i}", payload=text) for i, text in enumerate(texts)]
    return M.tables_from_records(records_frame(spark, rows), no_known_carriers(spark))


def bag(df):
    return sorted(map(repr, df.collect()))


def test_packed_weeks_equal_the_sums_of_days(spark):
    tables = some_tables(spark)
    from_days = replace(tables, packed=None)
    for view in (M.weekly_demand, M.mart_rows, M.run_snapshot):
        assert bag(view(tables)) == bag(view(from_days).select(*view(tables).columns))


def test_only_packed_records_are_shuffled(spark):
    tables = some_tables(spark)
    for view in (M.weekly_demand, M.mart_rows, M.run_snapshot):
        plan = view(tables)._jdf.queryExecution().executedPlan().toString()
        after_unpacking = plan[:plan.index("Generate")]
        assert "Exchange hashpartitioning" not in after_unpacking


def test_both_sides_of_a_join_are_dealt_once(spark):
    """Fewer tasks than Spark's own number would have every packed record shuffled a second time."""
    assert join_tasks_for(spark.range(10)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_signed_and_blank_fields_are_read_in_bulk():
    """Fields made up for the test: a number has one piece of digits, at most a '-' right before it, and blanks around."""
    fields = {"0000012": 12, "-000012": -12, "     -3": -3, "  12   ": 12, "1-2    ": None, "- 5    ": None, "4 4    ": None, "--00004": None, "5-     ": None, "       ": None}
    text = "".join(fields).ljust(PAYLOAD_LENGTH, "0")
    numbers, known = _read_plain(pa.array([text]))
    assert [int(n) if k else None for n, k in zip(numbers, known)][:len(fields)] == list(fields.values())


def test_weeks_are_read_without_matching_payloads_in_the_plan(spark):
    """Matching each payload's 6,076 characters first took longer than reading its numbers."""
    plan = packed_weeks(some_tables(spark).packed)._jdf.queryExecution().optimizedPlan().toString()
    assert "arrow" in plan.lower() or "_week_sums" in plan
    assert "RLIKE" not in plan.upper() and "regexp_extract_all" not in plan


def test_defective_fields_follow_the_rule_for_numbers(spark):
    # Fields made up for the test: line breaks, tabs, other digits and separators.
    texts = ["  12\n  ", "12\r\n", "12\r", "12\n\n", "\n12", "12\u2028", "12\u0085", "12\t", "\t12", "+12", "\u0661\u0662", "-12\n", "- 12", "--1", "1.5", "", "x", "é1", "12\n3", "12\x00"]
    fields = [t.ljust(FIELD_WIDTH) for t in texts]
    numbers, known = _read_defective("".join(fields))
    rows = spark.createDataFrame(list(enumerate(fields)), "i int, t string").select("i", parse_number("t")).orderBy("i").collect()
    assert [n if k else None for n, k in zip(numbers, known)][:len(fields)] == [r[1] for r in rows]


def test_payloads_are_moved_short_and_come_back_unchanged(spark):
    # Made-up payloads, some defective: letters, a prefix sign, line breaks, odd lengths.
    texts = [payload({3: (12, 0, 1000, 5)}), payload(), "", "0" * 27, "=0000000", "0" * 30 + "z" + "0" * 30, "z", "0" * 60 + "\n0000", "-000012 ü", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, payload string")
    short = rows.withColumn("payload", short_payload(F.col("payload"))).repartition(2, "i")
    assert [r[1] for r in short.withColumn("payload", full_payload(F.col("payload"))).orderBy("i").collect()] == texts
    assert max(len(r[1]) for r in short.where("i < 2").collect()) < PAYLOAD_LENGTH / 10
