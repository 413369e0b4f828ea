"""Jobs that keep state in stored tables: ingest, mart build, catch-up, nightly refresh.

A :class:`Warehouse` is one folder on shared storage holding every table of
the flow. Each job is safe to repeat and to resume after a stop:

* ingest replaces a run partition only with rows of an equal or later load
  day than the one stored (a partition log remembers which day it holds), so
  a re-applied or late-arriving old day never overwrites newer data;
* the mart build writes rows to a folder that no reader knows. The new
  version of the load log names that folder for each run built, and readers
  only see what the log names. Rows and log entries so appear in one step:
  a stop neither repeats nor loses a run, and a rebuilt run replaces the old.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demand_mart.functions.columns import load_date, load_time, parse_wallclock
from demand_mart.functions.joins import broadcast_if_small, small_broadcast, small_table, tasks_for
from demand_mart.operators import mart as M
from demand_mart.operators import records as R
from demand_mart.operators import runs as RU
from demand_mart.operators import workdays as W
from demand_mart.schemas import (
    APPLIED_LOADS_SCHEMA, CARRIER_SCHEMA, DAILY_SCHEMA, HEADER_SCHEMA, MART_COLUMNS, MART_LOADS_SCHEMA,
    MART_LOG_SCHEMA, MART_PARTITION, MART_SCHEMA, PACKED_SCHEMA, PARAMETER_SET_SCHEMA, PARAMS, PARTITION_LOG_SCHEMA, QUANTITIES,
    RUN_PARTITION, WEEKLY_RUN,
)
from demand_mart.sources import storage as S
from demand_mart.sources.fixed_width import read_text_lines


@dataclass(frozen=True)
class Warehouse:
    """Table locations of one deployment of the flow."""

    path: str

    def table(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    @property
    def carriers(self) -> str:
        return self.table("carriers")

    @property
    def headers(self) -> str:
        return self.table("run_headers")

    @property
    def daily(self) -> str:
        return self.table("daily_quantities")

    @property
    def packed(self) -> str:
        return self.table("packed_quantities")

    @property
    def partition_log(self) -> str:
        return self.table("partition_log")

    @property
    def applied_loads(self) -> str:
        return self.table("applied_loads")

    @property
    def workdays(self) -> str:
        return self.table("mart_workdays")

    @property
    def mart(self) -> str:
        return self.table("mart")

    @property
    def mart_loads(self) -> str:
        return self.table("mart_loads")

    @property
    def parameter_sets(self) -> str:
        return self.table("parameter_sets")

    @property
    def numbered_mart(self) -> str:
        return self.table("mart_by_parameter_set")

    @property
    def day_calendar(self) -> str:
        return self.table("day_calendar")

    @property
    def demand_history(self) -> str:
        return self.table("demand_history")

    def scratch(self, name: str) -> str:
        """A folder private to one step of one run."""
        return self.table(f"_scratch/{name}-{uuid.uuid4().hex[:12]}")


def stored_tables(spark: SparkSession, wh: Warehouse) -> M.DemandTables:
    """Headers, daily quantities and carriers as stored by the ingest job."""
    return M.DemandTables(
        headers=S.read_or_empty(spark, wh.headers, HEADER_SCHEMA),
        daily=S.read_or_empty(spark, wh.daily, DAILY_SCHEMA),
        carriers=S.read_current(spark, wh.carriers, CARRIER_SCHEMA),
        packed=S.read_table(spark, wh.packed, PACKED_SCHEMA) if S.is_folder(spark, wh.packed) else None,
    )


def store_quantities(spark: SparkSession, wh: Warehouse, records: DataFrame) -> None:
    """Store the daily quantities of the records' run partitions, as rows and packed.

    Records are dealt to tasks while packed, so the 217 days of each are never
    shuffled. A warehouse that has daily rows only stays so, since its packed
    table would lack the runs stored before.
    """
    if S.is_folder(spark, wh.packed) or not S.is_folder(spark, wh.daily):
        S.write_partitions(R.packed_quantities(records), wh.packed, RUN_PARTITION)
    dealt = records.repartitionByRange(tasks_for(records), *RUN_PARTITION, "carrier_run_id")
    S.write_partitions(R.daily_quantities(dealt), wh.daily, RUN_PARTITION, dealt=True)


def seed_carriers(spark: SparkSession, wh: Warehouse, known: DataFrame) -> None:
    """Start the carrier dimension from carriers stored by earlier deliveries."""
    if not S.is_stored(spark, wh.carriers):
        S.replace_table(spark, R.merge_carriers(known.limit(0), known), wh.carriers)


def seed_mart_loads(spark: SparkSession, wh: Warehouse, loads: DataFrame) -> None:
    """Start the mart load log from an existing log of loaded runs."""
    if not S.is_stored(spark, wh.mart_loads):
        loads = loads.select(*[F.col(f.name).cast(f.dataType) for f in MART_LOADS_SCHEMA.fields])
        S.replace_table(spark, loads.withColumn("batch", F.lit(None).cast("string")), wh.mart_loads)


# ---------------------------------------------------------------- ingest

def load_report(headers: DataFrame, daily: DataFrame, log: DataFrame) -> DataFrame:
    """Per run partition: run time, load day, records, carriers, daily rows and quantity sums."""
    h = headers.groupBy(*RUN_PARTITION).agg(
        F.max("run_ts").alias("run_ts"), F.count(F.lit(1)).alias("records"),
        F.count_distinct("carrier_id").alias("carriers"))
    d = daily.groupBy(*RUN_PARTITION).agg(
        F.count(F.lit(1)).alias("daily_rows"),
        *[F.sum(F.col(q).cast("long")).alias(q) for q in QUANTITIES])
    return (h.join(d, list(RUN_PARTITION), "left").join(log, list(RUN_PARTITION), "left")
             .select("run_type", "run_stamp", "plant", "run_ts", "load_date", "records", "carriers",
                     F.coalesce("daily_rows", F.lit(0)).alias("daily_rows"), *QUANTITIES))


def _winning_partitions(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Partitions of the batch whose latest day is at least the stored day, with that day."""
    latest = batch.groupBy(*RUN_PARTITION).agg(F.max("load_date").alias("load_date"), F.max(load_time()).alias("load_ts"))
    stored = log.select(*RUN_PARTITION, F.col("load_date").alias("_stored"))
    return (latest.join(stored, list(RUN_PARTITION), "left")
                  .where(F.col("_stored").isNull() | (F.col("load_date") >= F.col("_stored")))
                  .drop("_stored"))


def ingest_days(spark: SparkSession, wh: Warehouse, records: DataFrame, days=None) -> DataFrame:
    """Ingest the landing rows of ``days`` (dates; all days when None) into the warehouse.

    Carriers are merged first, then daily rows and run headers are written
    for each run partition whose latest day in the batch is not older than
    the day already stored; the partition log is updated last. Returns the
    per-partition report of the written partitions, read back from storage.
    """
    if days is not None:
        # The load columns are compared as delivered, so the scan skips what other days brought.
        on_day = [(F.col("etl_year") == d.year) & (F.col("etl_month") == d.month) & (F.col("etl_day") == d.day) for d in days]
        records = records.where(reduce(Column.__or__, on_day, F.lit(False)))
    typed = R.typed_records(records).withColumn("load_date", load_date())
    log = S.read_current(spark, wh.partition_log, PARTITION_LOG_SCHEMA)

    # The small list of winning partitions is written once, so every later
    # step (and a restart) sees the same decision.
    winners_path = wh.scratch("winners")
    _winning_partitions(typed, log).write.parquet(winners_path)
    winners = spark.read.schema(PARTITION_LOG_SCHEMA).parquet(winners_path)
    rows = typed.join(small_broadcast(winners.drop("load_ts")), [*RUN_PARTITION, "load_date"], "left_semi")

    found = R.carriers_from_records(typed)
    merged = R.merge_carriers(found, S.read_current(spark, wh.carriers, CARRIER_SCHEMA))
    S.replace_table(spark, merged, wh.carriers)
    store_quantities(spark, wh, rows)
    S.write_partitions(R.run_headers(rows), wh.headers, RUN_PARTITION)

    S.replace_table(spark, log.join(winners, list(RUN_PARTITION), "left_anti").unionByName(winners), wh.partition_log)

    return _stored_report(spark, wh, winners)


def _stored_report(spark: SparkSession, wh: Warehouse, partitions: DataFrame | None = None) -> DataFrame:
    tables = stored_tables(spark, wh)
    log = S.read_current(spark, wh.partition_log, PARTITION_LOG_SCHEMA)
    headers, daily = tables.headers, tables.daily
    if partitions is not None:
        keys = broadcast_if_small(partitions.select(*RUN_PARTITION))
        headers = headers.join(keys, list(RUN_PARTITION), "left_semi")
        daily = daily.join(keys, list(RUN_PARTITION), "left_semi")
        log = log.join(keys, list(RUN_PARTITION), "left_semi")
    return load_report(headers, daily, log)


def load_days(records: DataFrame) -> list:
    """The distinct landing days of the records, ascending (a short list of dates)."""
    return [r[0] for r in records.select(load_date().alias("d")).distinct().orderBy("d").collect()]


def ingest_all_loads(spark: SparkSession, wh: Warehouse, records: DataFrame,
                     days_per_step: int | None = None) -> DataFrame:
    """Replay every landing day in order; returns the stored state per partition.

    Days are applied in ascending steps of ``days_per_step`` (all at once by
    default): within a step the latest day of each partition wins, and a step
    never replaces a partition holding a later day, so the result is the same
    for any step size. Loads are recorded by day, time and number of records
    once they are applied. A later call starts with the first day that isn't
    complete, so files that arrive for a day already applied are not lost:
    the whole day is applied again, as is a step that stopped half-way.
    """
    loads = small_table(loads_of(records))
    applied = S.read_or_empty(spark, wh.applied_loads, APPLIED_LOADS_SCHEMA)
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"a.{c}")) for c in loads.columns]
    new = small_table(loads.alias("n").join(applied.alias("a"), reduce(Column.__and__, same), "left_anti"))
    days = [r[0] for r in new.select("load_date").distinct().orderBy("load_date").collect()]
    step = days_per_step or max(len(days), 1)
    for i in range(0, len(days), step):
        ingest_days(spark, wh, records, days[i:i + step])
        (new.where(F.col("load_date").isin(days[i:i + step])).coalesce(1)
            .write.mode("append").parquet(wh.applied_loads))
    return _stored_report(spark, wh)


def loads_of(records: DataFrame) -> DataFrame:
    """The loads that delivered the records: day, time and number of records."""
    return records.groupBy(load_date().alias("load_date"), "etl_time").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------- mart

def mart_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The log of loaded runs, each with the folder of its rows."""
    return S.read_current(spark, wh.mart_loads, MART_LOG_SCHEMA)


def marks_of(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """High-water marks from the mart load log."""
    return RU.high_water_marks(mart_log(spark, wh))


def _dealt_by_run(rows: DataFrame, headers: DataFrame, targets: DataFrame) -> DataFrame:
    """Deal mart rows to tasks by run, large runs in several pieces.

    The number of tasks follows the records behind the rows. Mart rows shrink
    so much in a shuffle that tasks of a given size in bytes would hold more
    rows than fit their memory when they are sorted by run.
    """
    own = targets.select(F.lit(WEEKLY_RUN).alias("run_type"), "plant", "run_ts")
    tasks = tasks_for(headers.join(broadcast_if_small(own), own.columns, "left_semi"))
    pieces = tasks // max(targets.count(), 1) + 1
    return rows.repartition(tasks, *MART_PARTITION, F.pmod(F.hash("item_id"), F.lit(pieces)))


def store_runs(spark: SparkSession, wh: Warehouse, tables: M.DemandTables, targets: DataFrame,
               before_log: Callable[[DataFrame], None] | None = None, only: bool = False) -> DataFrame:
    """Build the target runs and put them into the mart in one step; returns their stored rows.

    ``before_log`` gets the rows before the log names them. Whatever it stores
    is there once a run is logged; after a stop the runs are built again. With
    ``only``, all runs that are not built now leave the mart and its log.
    """
    batch = uuid.uuid4().hex[:12]
    rows = M.mart_rows(tables, targets.select("plant", "run_ts"))
    folder = f"{wh.mart}/batch={batch}"
    _dealt_by_run(rows, tables.headers, targets).write.partitionBy(*MART_PARTITION).parquet(folder)
    stored = spark.read.schema(MART_SCHEMA).parquet(folder).select(*MART_COLUMNS)
    if before_log:
        before_log(stored)
    new = targets.select("plant", "run_stamp", "run_ts", F.localtimestamp().alias("loaded_at"), F.lit(batch).alias("batch"))
    S.replace_table(spark, new if only else mart_log(spark, wh).unionByName(new), wh.mart_loads)
    return stored


def _materialize(spark: SparkSession, wh: Warehouse, df: DataFrame, name: str) -> DataFrame:
    path = wh.scratch(name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def build_mart(spark: SparkSession, wh: Warehouse, tables: M.DemandTables,
               before_log: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Build every pending SY run in one plan, store it and log the runs.

    Returns the stored rows of the runs built now; nothing is written when no
    run is pending. The mart is never stored filtered by part.
    """
    pending = RU.pending_runs(RU.sy_runs(tables.headers), marks_of(spark, wh))
    targets = _materialize(spark, wh, pending.select("plant", "run_ts", "run_stamp"), "pending")
    if targets.isEmpty():
        return S.empty_frame(spark, MART_SCHEMA)
    return store_runs(spark, wh, tables, targets, before_log)


def stored_mart_rows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The rows of the stored mart: of each logged run, those that were stored last.

    The join names whole partitions, so only those that the log knows are read.
    """
    own = Window.partitionBy("plant", "run_stamp").orderBy(F.desc("loaded_at"), F.desc("batch"))
    current = (mart_log(spark, wh).where(F.col("batch").isNotNull()).withColumn("_last", F.row_number().over(own))
                                  .where(F.col("_last") == 1).select("plant", "run_stamp", "batch"))
    schema = T.StructType([*MART_SCHEMA.fields, T.StructField("batch", T.StringType())])
    mart = S.read_or_empty(spark, wh.mart, schema)
    return mart.join(broadcast_if_small(current), ["plant", "run_stamp", "batch"], "left_semi").select(*MART_COLUMNS)


def rebuild_mart(spark: SparkSession, wh: Warehouse, tables: M.DemandTables) -> DataFrame:
    """Rebuild the mart from scratch for every SY run; runs that no longer exist leave it."""
    targets = _materialize(spark, wh, RU.sy_runs(tables.headers).select("plant", "run_ts", "run_stamp"), "all")
    return store_runs(spark, wh, tables, targets, only=True)


def repair_mart(spark: SparkSession, wh: Warehouse, tables: M.DemandTables, load_times: DataFrame) -> DataFrame:
    """Rebuild the runs that the incremental build skipped or that later deliveries made stale.

    ``load_times`` holds run_type, plant, run_ts and load_ts, the time of the
    last load that a run's current records came with. Returns the rows of the
    rebuilt runs; a second call finds none, and the partitions of all other
    runs stay as they are.
    """
    stale = RU.stale_runs(tables.headers, mart_log(spark, wh), load_times)
    targets = _materialize(spark, wh, stale, "stale")
    if targets.isEmpty():
        return S.empty_frame(spark, MART_SCHEMA)
    return store_runs(spark, wh, tables, targets)


def stored_load_times(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Load times of the stored runs, for :func:`repair_mart`."""
    log = S.read_current(spark, wh.partition_log, PARTITION_LOG_SCHEMA)
    return log.select("run_type", "plant", parse_wallclock("run_stamp").alias("run_ts"), "load_ts")


def mart_catch_up(spark: SparkSession, wh: Warehouse, tables: M.DemandTables,
                  max_rounds: int | None = None) -> DataFrame:
    """Build one run per plant per round (each plant's oldest pending) until none is pending.

    Rows and log entries of a round appear in one step. After a stop, the next
    call goes on with the runs that are still pending.
    """
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        pending = RU.pending_runs(RU.sy_runs(tables.headers), marks_of(spark, wh))
        oldest = RU.nth_pending_run(pending, 1)
        targets = _materialize(spark, wh, oldest, f"round{rounds}")
        if targets.isEmpty():
            break
        store_runs(spark, wh, tables, targets)
        rounds += 1
    return stored_mart_rows(spark, wh)


# ---------------------------------------------------------------- parameter sets

def store_parameter_sets(spark: SparkSession, wh: Warehouse, mart: DataFrame) -> DataFrame:
    """Store the mart with one number in place of its 17 planning parameters, and the dictionary of these numbers.

    Sets that the stored dictionary knows keep their number, and new ones get
    numbers above all others. The dictionary is stored before the mart that
    uses it. Returns it with the number of mart rows of each set.
    """
    sets = S.read_current(spark, wh.parameter_sets, PARAMETER_SET_SCHEMA)
    last = sets.agg(F.coalesce(F.max("set_id"), F.lit(0))).first()[0]
    same = reduce(Column.__and__, [F.col(f"m.{c}").eqNullSafe(F.col(f"s.{c}")) for c in PARAMS])
    found = mart.select(*PARAMS).distinct()
    new = found.alias("m").join(sets.alias("s"), same, "left_anti").select(
        (F.monotonically_increasing_id() + last + 1).alias("set_id"), *PARAMS)
    S.replace_table(spark, sets.unionByName(new), wh.parameter_sets)
    sets = S.read_current(spark, wh.parameter_sets, PARAMETER_SET_SCHEMA)
    numbered = mart.alias("m").join(broadcast_if_small(sets).alias("s"), same).select(
        "s.set_id", *[f"m.{c}" for c in MART_COLUMNS if c not in PARAMS])
    S.replace_table(spark, numbered, wh.numbered_mart)
    rows = S.read_current(spark, wh.numbered_mart, numbered.schema).groupBy("set_id").agg(F.count(F.lit(1)).alias("mart_rows"))
    return sets.join(rows, "set_id").select("set_id", *PARAMS, "mart_rows")


def mart_with_parameters(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The mart as it was before its parameters were replaced by numbers."""
    schema = T.StructType([PARAMETER_SET_SCHEMA["set_id"], *[f for f in MART_SCHEMA if f.name not in PARAMS]])
    sets = S.read_current(spark, wh.parameter_sets, PARAMETER_SET_SCHEMA)
    return S.read_current(spark, wh.numbered_mart, schema).join(broadcast_if_small(sets), "set_id").select(*MART_COLUMNS)


# ---------------------------------------------------------------- calendar

def load_calendar(spark: SparkSession, wh: Warehouse, calendar_path: str, plants_path: str) -> DataFrame:
    """Read the calendar and plant exports as text and store one day calendar, in place of the earlier one."""
    days = W.day_calendar(read_text_lines(spark, calendar_path), read_text_lines(spark, plants_path))
    S.replace_table(spark, days, wh.day_calendar)
    return S.read_current(spark, wh.day_calendar, days.schema)


def nightly_refresh(spark: SparkSession, wh: Warehouse, records: DataFrame, known: DataFrame,
                    loads: DataFrame, calendar_lines: DataFrame, plant_lines: DataFrame,
                    inventory: DataFrame, as_of) -> DataFrame:
    """Ingest the new landing days, build pending runs, attach working days to the new rows.

    Returns the distinct (plant, week, workdays, item_id) of the rows built
    now; a second run after the runs are logged returns no rows. The working
    days are stored before the runs are logged, one folder per set of runs,
    which a repeated build replaces.
    """
    seed_carriers(spark, wh, known)
    seed_mart_loads(spark, wh, loads)
    ingest_all_loads(spark, wh, records)
    sources = W.WorkdaySources(calendar_lines, plant_lines, inventory, as_of)
    folders = []

    def store_workdays(built: DataFrame) -> None:
        runs = built.select(F.xxhash64("plant", "run_stamp").alias("run")).distinct()
        name = runs.agg(F.hex(F.bit_xor("run"))).first()[0]
        folders.append(f"{wh.workdays}/{name or 'none'}")
        W.mart_workdays(built, sources).write.mode("overwrite").parquet(folders[0])

    built = build_mart(spark, wh, stored_tables(spark, wh), store_workdays)
    return spark.read.parquet(folders[0]) if folders else W.mart_workdays(built, sources)
