"""Delivery monitoring: how and when planning runs reach the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_mart.functions.columns import NO_MARK, load_date, load_time
from demand_mart.functions.joins import broadcast_if_small
from demand_mart.operators.records import daily_rows
from demand_mart.schemas import RUN_PARTITION, WEEKLY_RUN

def _micros(c) -> F.Column:
    """Microseconds since 1900-01-01 of a wall-clock time, for range frames."""
    return F.timestamp_diff("MICROSECOND", F.lit(NO_MARK).cast("timestamp_ntz"), c)


def late_arriving_runs(typed: DataFrame, marks: DataFrame) -> DataFrame:
    """Runs first delivered after a later run of the same plant and type had landed.

    Per (run type, plant) the runs are ordered by first load; a range frame
    ending just before each run's first load gives the latest run time
    delivered strictly earlier. When that is later than the run itself, the
    run arrived late. ``skipped`` marks SY runs at or below the plant's mark.
    """
    runs = (typed.where(F.col("run_ts").isNotNull())
                 .groupBy("run_type", "plant", "run_ts")
                 .agg(F.min(load_time()).alias("first_load")))
    earlier = (Window.partitionBy("run_type", "plant").orderBy(_micros(F.col("first_load")))
                     .rangeBetween(Window.unboundedPreceding, -1))
    late = (runs.withColumn("later_run_ts", F.max("run_ts").over(earlier))
                .where(F.col("later_run_ts") > F.col("run_ts")))
    mark = F.col("mark")
    return (late.join(broadcast_if_small(marks), "plant", "left")
                .select("run_type", "plant", "run_ts", "first_load", "later_run_ts",
                        ((F.col("run_type") == WEEKLY_RUN) & mark.isNotNull()
                         & (F.col("run_ts") <= mark)).alias("skipped")))


def run_load_lag(typed: DataFrame) -> DataFrame:
    """Per run partition: first and last landing, lag from run to first landing, landing days."""
    loaded = typed.where(F.col("run_ts").isNotNull()).withColumns(
        {"_load": load_time(), "_day": load_date()})
    g = loaded.groupBy(*RUN_PARTITION).agg(
        F.max("run_ts").alias("run_ts"),
        F.min("_load").alias("first_load"), F.max("_load").alias("last_load"),
        F.count_distinct("_day").alias("load_days"), F.count(F.lit(1)).alias("rows"))
    seconds = F.timestamp_diff("SECOND", F.col("run_ts"), F.col("first_load"))
    return g.select("run_type", "run_stamp", "plant", "run_ts", "first_load", "last_load",
                    F.floor(seconds / 60).cast("long").alias("lag_minutes"), "load_days", "rows")


def restated_partitions(typed: DataFrame) -> DataFrame:
    """Run partitions delivered on two or more landing days, and what the last day changed."""
    keyed = typed.withColumn("load_date", load_date())
    spans = (keyed.groupBy(*RUN_PARTITION)
                  .agg(F.min("load_date").alias("first_day"), F.max("load_date").alias("last_day"),
                       F.count_distinct("load_date").alias("_days"))
                  .where(F.col("_days") >= 2).drop("_days"))
    spans = broadcast_if_small(spans)
    on_first = keyed.join(spans, [*RUN_PARTITION], "inner").where(F.col("load_date") == F.col("first_day"))
    on_last = keyed.join(spans, [*RUN_PARTITION], "inner").where(F.col("load_date") == F.col("last_day"))
    first_c = on_first.select(*RUN_PARTITION, "carrier_id").distinct()
    last_c = on_last.select(*RUN_PARTITION, "carrier_id").distinct()

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*RUN_PARTITION).agg(F.count(F.lit(1)).alias(name))

    def zp8(df: DataFrame, name: str) -> DataFrame:
        return (daily_rows(df, RUN_PARTITION).groupBy(*RUN_PARTITION)
                .agg(F.sum(F.col("qty_zp8").cast("long")).alias(name)))

    out = spans
    for part in (count(first_c, "carriers_first"), count(last_c, "carriers_last"),
                 count(first_c.join(last_c, [*RUN_PARTITION, "carrier_id"], "left_anti"), "dropped"),
                 count(last_c.join(first_c, [*RUN_PARTITION, "carrier_id"], "left_anti"), "added"),
                 zp8(on_first, "zp8_first"), zp8(on_last, "zp8_last")):
        out = out.join(part, list(RUN_PARTITION), "left")
    return out.select(*RUN_PARTITION, "first_day", "last_day",
                      F.coalesce("carriers_first", F.lit(0)).alias("carriers_first"),
                      F.coalesce("carriers_last", F.lit(0)).alias("carriers_last"),
                      F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
                      F.coalesce("added", F.lit(0)).cast("long").alias("added"),
                      "zp8_first", "zp8_last")


def carrier_lifespans(headers: DataFrame, known: DataFrame) -> DataFrame:
    """Per carrier of the current records: first and last run, and runs of each type."""
    h = headers.where(F.col("run_ts").isNotNull())
    run = F.struct("plant", "run_ts")
    g = h.groupBy("carrier_id").agg(
        F.min("run_ts").alias("first_seen"), F.max("run_ts").alias("last_seen"),
        *[F.count_distinct(F.when(F.col("run_type") == rt, run)).alias(f"{rt.lower()}_runs")
          for rt in ("SY", "B2", "B3")])
    k = known.select("carrier_id").distinct().withColumn("known", F.lit(True))
    return (g.join(k, "carrier_id", "left")
             .select("carrier_id", "first_seen", "last_seen", "sy_runs", "b2_runs", "b3_runs",
                     F.coalesce("known", F.lit(False)).alias("known")))
