"""Stored state when a job stops half-way, when files arrive late, and when runs have to be built again."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import no_known_carriers, record, records_frame
from demand_mart.operators import mart as M
from demand_mart.operators import records as R
from demand_mart.plans import jobs as J
from demand_mart.schemas import PARAMS
from demand_mart.sources import storage as S

D = dt.datetime
SY1, SY2, SY3, B2 = D(2021, 1, 2, 2), D(2021, 1, 9, 2), D(2021, 1, 16, 2), D(2021, 1, 5, 3)
LOADS = "plant string, run_stamp string, run_ts timestamp_ntz, loaded_at timestamp_ntz"


def warehouse(spark, name):
    return J.Warehouse(S.new_workspace(spark, name))


def run(run_type, ts, qty, load=None, **over):
    return record(run_type, ts, (ts + dt.timedelta(days=7 - ts.weekday())).date(), slots={0: (qty, 0, qty, 0)}, load=load, **over)


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_stopped_replacement_leaves_the_old_table(spark):
    path = warehouse(spark, "versions").table("t")
    assert S.read_current(spark, path, "id long").count() == 0
    fails = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        S.replace_table(spark, fails, path)
    assert not S.is_stored(spark, path)
    S.replace_table(spark, spark.range(5), path)
    before = S.read_current(spark, path, "id long")
    with pytest.raises(Exception, match="stopped"):
        S.replace_table(spark, fails, path)
    spark.range(9).write.parquet(f"{path}/{S.VERSION}0000000002-unfinished")  # written in full, but never made current
    assert S.read_current(spark, path, "id long").count() == 5
    S.replace_table(spark, before.where("id < 4"), path)
    assert S.read_current(spark, path, "id long").count() == 4
    assert before.count() == 5 and len(S.old_versions(spark, path)) == 1


def test_later_file_of_an_applied_day_is_stored(spark):
    wh = warehouse(spark, "late-file")
    J.seed_carriers(spark, wh, no_known_carriers(spark))
    first = run("SY", SY1, 1, load=D(2021, 1, 2, 8))
    J.ingest_all_loads(spark, wh, records_frame(spark, [first]))
    other_plant = run("SY", SY1, 2, load=D(2021, 1, 2, 9), plant="09")
    same_run = run("SY", SY1, 4, load=D(2021, 1, 2, 8), demand_class="VS  ")
    report = J.ingest_all_loads(spark, wh, records_frame(spark, [first, other_plant, same_run])).collect()
    assert {(r["plant"], r["records"], r["qty_ra"]) for r in report} == {("08", 2, 5), ("09", 1, 2)}


def test_a_stop_before_the_log_repeats_no_run(spark, monkeypatch):
    tables = M.tables_from_records(records_frame(spark, [run("SY", SY1, 1), run("SY", SY2, 2)]), no_known_carriers(spark))
    wh = warehouse(spark, "stopped-build")
    replace = S.replace_table

    def stops_at_log(session, df, path):
        if path == wh.mart_loads:
            raise RuntimeError("stopped")
        replace(session, df, path)

    monkeypatch.setattr(S, "replace_table", stops_at_log)
    with pytest.raises(RuntimeError):
        J.build_mart(spark, wh, tables)
    assert J.stored_mart_rows(spark, wh).count() == 0 and J.mart_log(spark, wh).count() == 0
    monkeypatch.setattr(S, "replace_table", replace)
    J.mart_catch_up(spark, wh, tables)
    assert bag(J.stored_mart_rows(spark, wh)) == bag(M.mart_rows(tables))
    assert J.mart_log(spark, wh).count() == 2


def test_repair_rebuilds_only_stale_and_skipped_runs(spark):
    """SY2 is restated after it was loaded, which also changes SY3; SY1 came late and was never loaded."""
    rows = [run("SY", SY2, 2), run("SY", SY3, 3)]
    wh = warehouse(spark, "repair")
    J.seed_carriers(spark, wh, no_known_carriers(spark))
    J.seed_mart_loads(spark, wh, spark.createDataFrame([], LOADS))
    J.ingest_all_loads(spark, wh, records_frame(spark, rows))
    J.build_mart(spark, wh, J.stored_tables(spark, wh))

    def repaired():
        return {r["run_ts"] for r in J.repair_mart(spark, wh, J.stored_tables(spark, wh), J.stored_load_times(spark, wh)).collect()}

    assert repaired() == set()
    rows += [run("SY", SY1, 1, load=D(2021, 1, 20, 8))]
    J.ingest_all_loads(spark, wh, records_frame(spark, rows))
    assert repaired() == {SY1}
    after = dt.datetime.now() + dt.timedelta(days=400)  # later than the builds above
    rows += [run("SY", SY2, 7, load=after)]
    J.ingest_all_loads(spark, wh, records_frame(spark, rows))
    assert repaired() == {SY2, SY3}
    tables = M.tables_from_records(records_frame(spark, rows), no_known_carriers(spark))
    assert bag(J.stored_mart_rows(spark, wh)) == bag(M.mart_rows(tables))


def test_repair_settles_once_logged_later(spark):
    records = records_frame(spark, [run("SY", SY1, 1), run("B2", B2, 5, load=D(2021, 2, 1)), run("SY", SY2, 2)])
    tables = M.tables_from_records(records, no_known_carriers(spark))
    wh = warehouse(spark, "repair-log")
    log = [("8", "02012021020000", SY1, D(2021, 1, 30)), ("08", "09012021020000", SY2, D(2021, 1, 20)), ("08", "09012021020000", SY2, D(2021, 1, 30))]
    J.seed_mart_loads(spark, wh, spark.createDataFrame(log, LOADS))
    times = R.load_times(R.current_records(R.typed_records(records)))
    assert {r["run_ts"] for r in J.repair_mart(spark, wh, tables, times).collect()} == {SY2}  # its B2 run came on the 1st of February
    assert J.repair_mart(spark, wh, tables, times).count() == 0


def test_parameter_sets_keep_their_numbers(spark):
    rows = [run("SY", SY1, 1), run("SY", SY1, 2, demand_class="VS  ", tol=None), run("SY", SY1, 2, demand_class="OT  ", tol="")]
    wh = warehouse(spark, "sets")

    def store(some):
        mart = M.mart_rows(M.tables_from_records(records_frame(spark, some), no_known_carriers(spark)))
        sets = J.store_parameter_sets(spark, wh, mart).collect()
        assert bag(J.mart_with_parameters(spark, wh)) == bag(mart)
        assert sum(r["mart_rows"] for r in sets) == mart.count()
        return {tuple(r[c] for c in PARAMS): r["set_id"] for r in sets}

    first = store(rows)
    second = store([*rows, run("SY", SY2, 3, min_days="007")])
    assert len(first) == 3 and len(set(second.values())) == len(second) == 4
    assert first.items() <= second.items()


def test_one_delivery_reads_its_own_partition(spark):
    from demand_mart.sources.tables import read_delivery, store_landing

    rows = [run("SY", SY1, 1, load=D(2021, 1, 31, 8), plant="3"), run("SY", SY1, 1, load=D(2021, 2, 1, 8)), run("SY", SY2, 1, load=D(2021, 2, 1, 9))]
    records = records_frame(spark, [*rows, rows[1]])
    path = warehouse(spark, "landing").table("landing")
    store_landing(records, path)
    latest = read_delivery(spark, path, records.schema)
    assert bag(latest) == bag(records.where("etl_month = 2")) and latest.columns == records.columns
    january = read_delivery(spark, path, records.schema, 2021, 1)
    assert bag(january) == bag(records.where("etl_month = 1"))
    assert read_delivery(spark, path, records.schema, 2021, 1, 30).count() == 0
    assert "PartitionFilters: [isnotnull(etl_year" in january._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_and_file_order_change_no_calendar(spark, small_root):
    lines = {n: [r[0] for r in spark.read.parquet(f"{small_root}/{n}.parquet").select("line").collect()] for n in ("calendar_lines", "plant_lines")}
    wh, found = warehouse(spark, "calendar"), []
    for turn in range(2):
        paths = []
        for name, own in lines.items():
            random.Random(turn).shuffle(own)
            paths.append(wh.table(f"{name}-{turn}"))
            spark.createDataFrame([(x,) for x in own + own[: 50 * turn]], "value string").repartition(1 + 3 * turn).write.text(paths[-1])
        found.append(bag(J.load_calendar(spark, wh, *paths)))
    assert found[0] == found[1] and found[0]
