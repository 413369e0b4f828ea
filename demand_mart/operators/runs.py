"""Planning runs: which runs exist, which are pending, and what each compares with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_mart.functions.columns import NO_MARK, pad_code
from demand_mart.functions.joins import broadcast_if_small
from demand_mart.schemas import COMPARISONS, WEEKLY_RUN


def runs_of(headers: DataFrame) -> DataFrame:
    """Distinct runs (run_type, plant, run_ts, run_stamp) with a valid timestamp."""
    return (headers.where(F.col("run_ts").isNotNull())
                   .select("run_type", "plant", "run_ts", "run_stamp").distinct())


def sy_runs(headers: DataFrame) -> DataFrame:
    """Distinct weekly runs per plant, with their stamp and number of carriers.

    Only run type exactly 'SY' and a valid run timestamp count. Ordered by
    plant, then run time (stamps start with the day, so they never sort).
    """
    return (headers.where((F.col("run_type") == WEEKLY_RUN) & F.col("run_ts").isNotNull())
                   .groupBy("plant", "run_ts")
                   .agg(F.max("run_stamp").alias("run_stamp"),
                        F.count_distinct("carrier_id").alias("carriers"))
                   .orderBy("plant", "run_ts"))


def high_water_marks(mart_loads: DataFrame) -> DataFrame:
    """The latest loaded run timestamp per (padded) plant of the mart load log."""
    return (mart_loads.groupBy(pad_code("plant").alias("plant"))
                      .agg(F.max(F.col("run_ts").cast("timestamp_ntz")).alias("mark")))


def pending_runs(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """Runs strictly later than their plant's mark; a plant without a mark uses 1900-01-01.

    A run at or below the mark is never pending, even when it arrived late.
    """
    mark = F.coalesce(F.col("mark"), F.lit(NO_MARK).cast("timestamp_ntz"))
    return (runs.join(broadcast_if_small(marks.select("plant", "mark")), "plant", "left")
                .where(F.col("run_ts") > mark)
                .select(*runs.columns)
                .orderBy("plant", "run_ts"))


def nth_pending_run(pending: DataFrame, n: int = 3) -> DataFrame:
    """Each plant's ``n``-th oldest pending run; plants with fewer runs give no row."""
    w = Window.partitionBy("plant").orderBy("run_ts")
    return (pending.withColumn("_pos", F.row_number().over(w))
                   .where(F.col("_pos") == n)
                   .select("plant", "run_ts", "run_stamp"))


def comparison_runs(headers: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """As-of links: for each SY run, the latest earlier SY, B2 and B3 run of its plant.

    Strictly earlier: a B2 run at exactly the SY run's time is not its
    comparison run. The run list (one row per run, not per record) is sorted
    once per plant and a range frame ending just before each run's time picks
    the latest run of each type, so no pairs of runs are formed.
    """
    runs = runs_of(headers).select("run_type", "plant", "run_ts")
    if targets is None:
        targets = runs.where(F.col("run_type") == WEEKLY_RUN).select("plant", "run_ts")
    marked = (runs.withColumn("_target", F.lit(False))
                  .unionByName(targets.select("plant", "run_ts").distinct()
                                      .withColumns({"run_type": F.lit(None).cast("string"),
                                                    "_target": F.lit(True)})))
    t = F.timestamp_diff("MICROSECOND", F.lit(NO_MARK).cast("timestamp_ntz"), F.col("run_ts"))
    before = Window.partitionBy("plant").orderBy(t).rangeBetween(Window.unboundedPreceding, -1)
    names = {"SY": "previous_sy_ts", "B2": "b2_ts", "B3": "b3_ts"}
    latest = {
        name: F.max(F.when(F.col("run_type") == rt, F.col("run_ts"))).over(before)
        for rt, name in names.items()
    }
    return (marked.withColumns(latest)
                  .where("_target")
                  .select("plant", "run_ts", *names.values()))


def comparison_links(links: DataFrame) -> DataFrame:
    """Unpivot comparison runs to (plant, run_ts, role, cmp_type, cmp_ts), one row per found run."""
    column = {"SY": "previous_sy_ts", "B2": "b2_ts", "B3": "b3_ts"}
    parts = [
        links.where(F.col(column[rt]).isNotNull())
             .select("plant", "run_ts", F.lit(role).alias("role"), F.lit(rt).alias("cmp_type"),
                     F.col(column[rt]).alias("cmp_ts"))
        for role, rt, _, _ in COMPARISONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_runs(headers: DataFrame, mart_loads: DataFrame, load_times: DataFrame) -> DataFrame:
    """SY runs at or below their plant's mark whose mart rows are missing or older than their input.

    A run's input are its own current records and those of the runs it is
    compared with. ``load_times`` (run_type, plant, run_ts, load_ts) says when
    each run's records were last delivered. The run lists are small: a row per
    run, not per record.
    """
    runs = sy_runs(headers).select("plant", "run_ts", "run_stamp")
    old = runs.join(broadcast_if_small(high_water_marks(mart_loads)), "plant").where(F.col("run_ts") <= F.col("mark")).drop("mark")
    links = comparison_links(comparison_runs(headers)).select("plant", "run_ts", "cmp_type", "cmp_ts")
    own = runs.select("plant", "run_ts", F.lit(WEEKLY_RUN).alias("cmp_type"), F.col("run_ts").alias("cmp_ts"))
    times = load_times.groupBy("plant", F.col("run_type").alias("cmp_type"), F.col("run_ts").alias("cmp_ts")).agg(F.max("load_ts").alias("load_ts"))
    inputs = (links.unionByName(own).join(times, ["plant", "cmp_type", "cmp_ts"])
                   .groupBy("plant", "run_ts").agg(F.max("load_ts").alias("_delivered")))
    loaded = (mart_loads.groupBy(pad_code("plant").alias("plant"), F.col("run_ts").cast("timestamp_ntz").alias("run_ts"))
                        .agg(F.max(F.col("loaded_at").cast("timestamp_ntz")).alias("_loaded")))
    return (old.join(loaded, ["plant", "run_ts"], "left").join(inputs, ["plant", "run_ts"], "left")
               .where(F.col("_loaded").isNull() | (F.col("_delivered") > F.col("_loaded")))
               .select("plant", "run_ts", "run_stamp"))
