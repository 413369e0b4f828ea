"""Stored jobs and streams on small made-up deliveries: replays, restarts, late and restated runs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import no_known_carriers, record, records_frame
from demand_mart.operators import mart as M
from demand_mart.operators import records as R
from demand_mart.plans import jobs as J
from demand_mart.sources import storage as S

D = dt.datetime
SY1, SY2, B2 = D(2021, 1, 2, 2), D(2021, 1, 9, 2), D(2021, 1, 5, 3)


def deliveries():
    """Three load days: a follow-up restating SY1 without one carrier, and a late B2 run."""
    return [
        record("SY", SY1, dt.date(2021, 1, 4), "A1  ", (5, 0, 0, 0), {0: (1, 0, 0, 0)}, load=D(2021, 1, 2, 8)),
        record("SY", SY1, dt.date(2021, 1, 4), "VS  ", (0, 0, 0, 0), {1: (2, 0, 0, 0)}, load=D(2021, 1, 2, 8)),
        record("SY", SY1, dt.date(2021, 1, 4), "A1  ", (6, 0, 0, 0), {0: (3, 0, 0, 0)}, load=D(2021, 1, 4, 8)),
        record("SY", SY2, dt.date(2021, 1, 11), "A1  ", (7, 0, 0, 0), {0: (4, 0, 9, 0)}, load=D(2021, 1, 9, 8)),
        record("B2", B2, dt.date(2021, 1, 4), "A1  ", (8, 0, 11, 0), {7: (0, 0, 5, 0)}, load=D(2021, 1, 16, 8)),
    ]


def warehouse(spark, name):
    return J.Warehouse(S.new_workspace(spark, name))


def state(df):
    return sorted((r["run_type"], r["run_stamp"], r["plant"], str(r["load_date"]), r["records"], r["qty_ra"])
                  for r in df.collect())


@pytest.fixture(scope="module")
def records(spark):
    return records_frame(spark, deliveries())


def test_replay_in_any_step_size_and_again_changes_nothing(spark, records):
    one = warehouse(spark, "ingest-one")
    J.seed_carriers(spark, one, no_known_carriers(spark))
    whole = state(J.ingest_all_loads(spark, one, records))
    assert state(J.ingest_all_loads(spark, one, records)) == whole
    daily = warehouse(spark, "ingest-daily")
    J.seed_carriers(spark, daily, no_known_carriers(spark))
    assert state(J.ingest_all_loads(spark, daily, records, days_per_step=1)) == whole
    sy1 = [s for s in whole if s[0] == "SY" and s[1] == "02012021020000"][0]
    assert sy1[3] == "2021-01-04" and sy1[4] == 1 and sy1[5] == 3


def test_old_day_applied_late_does_not_overwrite(spark, records):
    wh = warehouse(spark, "ingest-late")
    J.seed_carriers(spark, wh, no_known_carriers(spark))
    J.ingest_days(spark, wh, records, [dt.date(2021, 1, 4)])
    J.ingest_days(spark, wh, records, [dt.date(2021, 1, 2)])
    stored = J.stored_tables(spark, wh).headers.where(F.col("run_stamp") == "02012021020000").collect()
    assert [r["cum_ra"] for r in stored] == [6]


def test_incremental_build_then_nothing_pending(spark, records):
    tables = M.tables_from_records(records, no_known_carriers(spark))
    wh = warehouse(spark, "build")
    J.seed_mart_loads(spark, wh, spark.createDataFrame([("08", "02012021020000", SY1, SY1)],
                                                       "plant string, run_stamp string, run_ts timestamp_ntz, "
                                                       "loaded_at timestamp_ntz"))
    built = J.build_mart(spark, wh, tables)
    assert {r["run_ts"] for r in built.collect()} == {SY2}
    assert J.build_mart(spark, wh, tables).count() == 0


def test_catch_up_equals_one_build(spark, records):
    tables = M.tables_from_records(records, no_known_carriers(spark))
    empty_log = spark.createDataFrame([], "plant string, run_stamp string, run_ts timestamp_ntz, "
                                          "loaded_at timestamp_ntz")
    a, b = warehouse(spark, "catch-up"), warehouse(spark, "one-build")
    J.seed_mart_loads(spark, a, empty_log)
    J.seed_mart_loads(spark, b, empty_log)
    caught = J.mart_catch_up(spark, a, tables, max_rounds=1)
    assert {r["run_ts"] for r in caught.collect()} == {SY1}
    caught = sorted(map(tuple, J.mart_catch_up(spark, a, tables).collect()))
    once = sorted(map(tuple, J.build_mart(spark, b, tables).collect()))
    assert caught == once and len({(r[3], r[2]) for r in caught}) == 2


def stream_folder(spark, rows, order):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, group in enumerate(order):
        records_frame(spark, [rows[k] for k in group]).toPandas().to_parquet(f"{folder}/batch{i}.parquet")
    return folder


def test_follow_up_shows_in_the_same_session(spark):
    """A table that another program extends gives its new rows to the next read, and nothing stays cached."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = deliveries()
    records_frame(spark, rows[:2]).toPandas().to_parquet(f"{folder}/a.parquet")
    assert {r["cum_ra"] for r in R.current_records(R.typed_records(spark.read.parquet(folder))).collect()} == {5, 0}
    records_frame(spark, rows[2:3]).toPandas().to_parquet(f"{folder}/b.parquet")
    assert [r["cum_ra"] for r in R.current_records(R.typed_records(spark.read.parquet(folder))).collect()] == [6]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_applied_days_are_not_applied_again(spark, records, monkeypatch):
    wh = warehouse(spark, "resume")
    J.seed_carriers(spark, wh, no_known_carriers(spark))
    ingest, seen = J.ingest_days, []

    def stops_at_third(session, place, rows, days):
        if len(seen) == 2:
            raise RuntimeError("stopped")
        seen.append(days)
        return ingest(session, place, rows, days)

    monkeypatch.setattr(J, "ingest_days", stops_at_third)
    with pytest.raises(RuntimeError):
        J.ingest_all_loads(spark, wh, records, days_per_step=1)
    monkeypatch.setattr(J, "ingest_days", lambda session, place, rows, days: seen.append(days) or ingest(session, place, rows, days))
    J.ingest_all_loads(spark, wh, records, days_per_step=1)
    J.ingest_all_loads(spark, wh, records, days_per_step=1)
    assert [str(d) for days in seen for d in days] == ["2021-01-02", "2021-01-04", "2021-01-09", "2021-01-16"]


def test_mart_rows_are_dealt_by_records_not_by_bytes(spark):
    """A large run is stored by several tasks, however small its rows are when they are shuffled."""
    headers = spark.range(20_000).selectExpr("'SY' AS run_type", "'08' AS plant", "timestamp_ntz'2021-01-02 02:00:00' AS run_ts")
    targets = headers.limit(1).selectExpr("plant", "run_ts", "'02012021020000' AS run_stamp")
    rows = spark.range(300).selectExpr("'08' AS plant", "'02012021020000' AS run_stamp", "concat('item', id) AS item_id")
    used = J._dealt_by_run(rows, headers, targets).select(F.spark_partition_id().alias("task"))
    assert used.count() == 300 and used.distinct().count() > 1
