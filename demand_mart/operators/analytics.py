"""Planner views built on the mart and the weekly demand.

Every view aggregates first and windows only over small groups (one item's
weeks, one run's class groups), so no group grows with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_mart.functions.columns import OPENING_WEEK
from demand_mart.functions.joins import broadcast_if_small
from demand_mart.operators.mart import (
    DemandTables, carrier_attributes, carrier_runs, opening_balances,
)
from demand_mart.operators.runs import comparison_runs
from demand_mart.schemas import CLASS_GROUPS, PARAMS, QUANTITIES, TOTALS, WEEKLY_RUN

ITEM_WEEK = ("plant", "run_ts", "item_id", "week")


def run_to_run_deviation(mart_weekly: DataFrame) -> DataFrame:
    """Weekly ZP8 per item against the previous SY run; NULL where either side is absent."""
    g = mart_weekly.groupBy(*ITEM_WEEK).agg(
        F.sum("total_zp8").alias("total_zp8"), F.max("zp8_previous_run").alias("zp8_previous_run"))
    return g.withColumn("deviation", F.col("total_zp8") - F.col("zp8_previous_run"))


def plan_nervousness(deviation: DataFrame) -> DataFrame:
    """Per item and run: weeks compared, weeks changed, total absolute change, changed share."""
    d = F.col("deviation")
    return (deviation.where(d.isNotNull())
                     .groupBy("plant", "run_ts", "item_id")
                     .agg(F.count(F.lit(1)).alias("weeks_compared"),
                          F.count(F.when(d != 0, 1)).alias("weeks_changed"),
                          F.sum(F.abs(d)).alias("abs_change"))
                     .withColumn("changed_share",
                                 F.col("weeks_changed").cast("double") / F.col("weeks_compared")))


def top_items_by_change(deviation: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` items per plant and run whose ZP8 moved most against the previous run."""
    change = (deviation.where(F.col("deviation").isNotNull())
                       .groupBy("plant", "run_ts", "item_id")
                       .agg(F.sum("deviation").alias("change")))
    w = Window.partitionBy("plant", "run_ts").orderBy(F.abs("change").desc(), F.col("item_id"))
    return (change.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                  .select("plant", "run_ts", "rank", "item_id", "change"))


def scenario_gap(mart_weekly: DataFrame) -> DataFrame:
    """SY weekly demand against the latest earlier B2 (ZP8) and B3 (RA) runs per item-week."""
    g = mart_weekly.groupBy(*ITEM_WEEK).agg(
        F.sum("total_zp8").alias("total_zp8"), F.sum("total_ra").alias("total_ra"),
        F.max("qty_b2").alias("qty_b2"), F.max("qty_b3").alias("qty_b3"))
    return g.withColumns({"gap_b2": F.col("total_zp8") - F.col("qty_b2"),
                          "gap_b3": F.col("total_ra") - F.col("qty_b3")})


def item_week_totals(mart: DataFrame) -> DataFrame:
    """Mart totals summed over parameter sets per (plant, run_ts, item_id, week)."""
    return mart.groupBy(*ITEM_WEEK).agg(*[F.sum(t).alias(t) for t in TOTALS])


def running_weekly_cumulative(mart: DataFrame) -> DataFrame:
    """Running ZP8 per item through the horizon, starting from the opening balance.

    Weeks are ordered by label, so the opening row ('1900-01') comes first;
    rows without a date (week '') are left out.
    """
    t = (mart.where(F.col("week") != "")
             .groupBy(*ITEM_WEEK).agg(F.sum("total_zp8").alias("week_zp8")))
    w = (Window.partitionBy("plant", "run_ts", "item_id").orderBy("week")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (t.withColumn("cumulative_zp8", F.sum("week_zp8").over(w))
             .where(F.col("week") != OPENING_WEEK)
             .select(*ITEM_WEEK, "week_zp8", "cumulative_zp8"))


def demand_per_workday(mart: DataFrame, by_week: DataFrame) -> DataFrame:
    """Weekly RA per item divided by the plant's working days that week."""
    items = (mart.where(F.col("week") != OPENING_WEEK)
                 .groupBy(*ITEM_WEEK).agg(F.sum("total_ra").alias("total_ra")))
    days = broadcast_if_small(by_week.groupBy("plant", "week").agg(F.sum("workdays").alias("workdays")))
    wd = F.col("workdays")
    return (items.join(days, ["plant", "week"], "left")
                 .select(*ITEM_WEEK, "total_ra", "workdays",
                         F.when(wd != 0, F.col("total_ra").cast("double") / wd).alias("ra_per_workday")))


def monthly_demand(tables: DemandTables) -> DataFrame:
    """Daily demand of SY runs per item and calendar month ('yyyy-MM').

    Days are first summed per carrier run and month, then joined to the
    carrier's item, so the join sees one row per carrier and month.
    """
    days = (tables.daily.where((F.col("run_type") == WEEKLY_RUN) & F.col("run_ts").isNotNull()
                               & F.col("demand_date").isNotNull())
                  .withColumn("month", F.date_format("demand_date", "yyyy-MM"))
                  .groupBy("carrier_run_id", "run_type", "plant", "run_ts", "month")
                  .agg(*[F.sum(F.col(q).cast("long")).alias(q) for q in QUANTITIES]))
    items = carrier_runs(tables).select("carrier_run_id", "run_type", "plant", "run_ts", "item_id")
    return (days.join(items, ["carrier_run_id", "run_type", "plant", "run_ts"])
                .groupBy("plant", "run_ts", "item_id", "month")
                .agg(*[F.sum(q).alias(q) for q in QUANTITIES]))


def class_group(cls) -> F.Column:
    """Class group of a trimmed class: the five mart groups, 'unknown' (NULL) or 'other'."""
    expr = F.when(cls.isNull(), F.lit("unknown"))
    for name, codes in CLASS_GROUPS.items():
        expr = expr.when(cls.isin(*codes), F.lit(name.removeprefix("zp8_")))
    return expr.otherwise(F.lit("other"))


def demand_class_mix(weekly: DataFrame) -> DataFrame:
    """Share of each SY run's ZP8 per plant in each demand-class group."""
    g = (weekly.where(F.col("run_type") == WEEKLY_RUN)
               .groupBy("plant", "run_ts", class_group(F.col("demand_class")).alias("class_group"))
               .agg(F.sum("qty_zp8").alias("qty_zp8")))
    total = F.sum("qty_zp8").over(Window.partitionBy("plant", "run_ts"))
    return g.withColumn("share", F.when(total != 0, F.col("qty_zp8").cast("double") / total))


def customer_weekly_demand(weekly_detail: DataFrame) -> DataFrame:
    """Weekly ZP8 per customer plant and customer in each SY run, with distinct items."""
    return (weekly_detail.where(F.col("run_type") == WEEKLY_RUN)
                         .groupBy("plant", "run_ts", "customer_plant", "customer", "week")
                         .agg(F.sum("qty_zp8").alias("qty_zp8"),
                              F.count_distinct("item_id").alias("items")))


def top_parts_by_demand(weekly: DataFrame, runs: DataFrame, n: int = 10) -> DataFrame:
    """Per plant, the ``n`` part numbers with most ZP8 in the plant's latest SY run."""
    latest = broadcast_if_small(runs.groupBy("plant").agg(F.max("run_ts").alias("run_ts")))
    parts = (weekly.where(F.col("run_type") == WEEKLY_RUN)
                   .join(latest, ["plant", "run_ts"], "left_semi")
                   .groupBy("plant", "run_ts", F.trim("part_no").alias("part_no"))
                   .agg(F.sum("qty_zp8").alias("zp8"))
                   .where(F.col("zp8").isNotNull()))
    w = Window.partitionBy("plant").orderBy(F.col("zp8").desc(), F.col("part_no"))
    return (parts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                 .select("plant", "run_ts", "rank", "part_no", "zp8"))


def new_and_dropped_carriers(tables: DemandTables) -> DataFrame:
    """Carriers new in an SY run against the previous SY run of the plant, and those dropped."""
    members = (tables.headers.where((F.col("run_type") == WEEKLY_RUN) & F.col("run_ts").isNotNull())
                     .select("plant", "run_ts", "carrier_id").distinct())
    links = broadcast_if_small(comparison_runs(tables.headers)
                               .where(F.col("previous_sy_ts").isNotNull())
                               .select("plant", "run_ts", "previous_sy_ts"))
    now = members.join(links.select("plant", "run_ts"), ["plant", "run_ts"], "left_semi")
    before = (members.withColumnRenamed("run_ts", "previous_sy_ts")
                     .join(links, ["plant", "previous_sy_ts"])
                     .select("plant", "run_ts", "carrier_id"))
    new = now.join(before, ["plant", "run_ts", "carrier_id"], "left_anti").withColumn("status", F.lit("new"))
    dropped = (before.join(now, ["plant", "run_ts", "carrier_id"], "left_anti")
                     .withColumn("status", F.lit("dropped")))
    items = carrier_attributes(tables.carriers).select("carrier_id", "item_id")
    return (new.unionByName(dropped).join(items, "carrier_id", "left")
               .select("plant", "run_ts", "carrier_id", "item_id", "status"))


def parameter_changes(tables: DemandTables) -> DataFrame:
    """Planning-parameter changes per carrier between its consecutive SY runs.

    ``changed`` lists the differing parameters in header order (NULL equals
    NULL); the start date moves with every run and is not compared.
    """
    compared = [p for p in PARAMS if p != "start_date"]
    ob = (opening_balances(tables).where(F.col("run_type") == WEEKLY_RUN)
          .select("carrier_id", "plant", "run_ts", *compared))
    w = Window.partitionBy("carrier_id").orderBy("run_ts")
    prev = {f"_prev_{p}": F.lag(p).over(w) for p in compared}
    prev["previous_ts"] = F.lag("run_ts").over(w)
    flagged = ob.withColumns(prev)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(p).eqNullSafe(F.col(f"_prev_{p}")), F.lit(p)) for p in compared]))
    return (flagged.where(F.col("previous_ts").isNotNull())
                   .withColumn("changed", changed)
                   .where(F.size("changed") > 0)
                   .select("carrier_id", "plant", "run_ts", "previous_ts", "changed"))


def conflicting_parameters(tables: DemandTables) -> DataFrame:
    """Items with more than one parameter set among their carriers in one SY run."""
    ob = opening_balances(tables).where(F.col("run_type") == WEEKLY_RUN)
    return (ob.groupBy("plant", "run_ts", "item_id")
              .agg(F.count_distinct(F.struct(*PARAMS)).alias("parameter_sets"),
                   F.count_distinct("carrier_id").alias("carriers"))
              .where(F.col("parameter_sets") > 1))


def demand_as_of(mart: DataFrame, runs: DataFrame, as_of) -> DataFrame:
    """Weekly demand per item from each plant's latest SY run at or before ``as_of``."""
    chosen = broadcast_if_small(
        runs.where(F.col("run_ts") <= F.lit(as_of).cast("timestamp_ntz"))
            .groupBy("plant").agg(F.max("run_ts").alias("run_ts")))
    return (mart.join(chosen, ["plant", "run_ts"], "left_semi")
                .groupBy("plant", "run_ts", "item_id", "week")
                .agg(*[F.sum(t).alias(t) for t in TOTALS]))
