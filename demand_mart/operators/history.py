"""Plans over time: what each run planned per item and week, and how plans held up.

Every SY run restates the whole horizon, so most weeks of most items repeat
the run before. The history keeps a row only where something changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_mart.functions.columns import iso_week
from demand_mart.functions.joins import broadcast_if_small
from demand_mart.operators.runs import sy_runs
from demand_mart.schemas import HORIZON_DAYS, TOTALS, WEEKLY_RUN

ITEM_WEEK = ("plant", "item_id", "week")


def demand_history(item_weeks: DataFrame, headers: DataFrame) -> DataFrame:
    """Fold consecutive equal plans of an item and week into versions with a validity span.

    ``item_weeks`` has the four totals per (plant, run_ts, item_id, week). A
    version starts where the totals change or the item and week were missing
    in the run before. ``valid_to`` is the next run after the version, NULL
    while it holds. Windows only span the runs of one item and week.
    """
    of_plant = Window.partitionBy("plant").orderBy("run_ts")
    runs = sy_runs(headers).select(
        "plant", "run_ts", F.row_number().over(of_plant).alias("_run"), F.lead("run_ts").over(of_plant).alias("_next"))
    own = Window.partitionBy(*ITEM_WEEK).orderBy("_run")
    values = F.struct(*TOTALS)
    goes_on = (F.lag("_run").over(own) == F.col("_run") - 1) & F.lag(values).over(own).eqNullSafe(values)
    rows = (item_weeks.join(broadcast_if_small(runs), ["plant", "run_ts"])
                      .withColumn("_new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
                      .withColumn("_version", F.sum("_new").over(own)))
    return (rows.groupBy(*ITEM_WEEK, "_version", *TOTALS)
                .agg(F.min("run_ts").alias("valid_from"), F.max(F.struct("_run", "_next"))["_next"].alias("valid_to"),
                     F.count(F.lit(1)).alias("runs"))
                .select("plant", "item_id", "week", "valid_from", "valid_to", "runs", *TOTALS))


def planned_at(history: DataFrame, moment) -> DataFrame:
    """The items, weeks and totals that were planned at ``moment``, from the history."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select("plant", "item_id", "week", *TOTALS)


def covered_weeks(headers: DataFrame) -> DataFrame:
    """Weeks of which a SY run plans all seven days: plant, run_ts, week and its monday.

    The days follow from the few start dates of a run, so no payload is read.
    """
    starts = (headers.where((F.col("run_type") == WEEKLY_RUN) & F.col("run_ts").isNotNull() & F.col("start_date").isNotNull())
                     .select("plant", "run_ts", "start_date").distinct())
    days = starts.select("plant", "run_ts", F.explode(F.sequence("start_date", F.date_add("start_date", HORIZON_DAYS - 1))).alias("day"))
    return (days.distinct().groupBy("plant", "run_ts", F.date_trunc("week", "day").cast("date").alias("monday"))
                .count().where(F.col("count") == 7)
                .select("plant", "run_ts", iso_week("monday").alias("week"), "monday"))


def plan_accuracy(item_weeks: DataFrame, headers: DataFrame) -> DataFrame:
    """How far earlier plans were from the last one for the same week, by full weeks ahead.

    Only weeks that began before the plant's latest run count, and of these
    only runs that plan the whole week. The last such run has the final plan.
    Items are compared where both runs have a ZP8 total. No pairs of runs are
    formed: the final value is looked up within each item's week.
    """
    last = sy_runs(headers).groupBy("plant").agg(F.max("run_ts").alias("_last"))
    weeks = (covered_weeks(headers).join(broadcast_if_small(last), "plant")
             .where(F.col("monday") < F.col("_last").cast("date"))
             .withColumn("_final", F.max("run_ts").over(Window.partitionBy("plant", "week"))).drop("_last"))
    rows = item_weeks.where(F.col("total_zp8").isNotNull()).join(broadcast_if_small(weeks), ["plant", "run_ts", "week"])
    final = F.max(F.when(F.col("run_ts") == F.col("_final"), F.col("total_zp8"))).over(Window.partitionBy(*ITEM_WEEK))
    compared = rows.withColumn("_zp8", final).where((F.col("run_ts") < F.col("_final")) & F.col("_zp8").isNotNull())
    ahead = F.floor(F.datediff("monday", F.col("run_ts").cast("date")) / 7).cast("int")
    sums = compared.groupBy("plant", ahead.alias("weeks_ahead")).agg(
        F.count(F.lit(1)).alias("comparisons"), F.sum("total_zp8").alias("planned_zp8"), F.sum("_zp8").alias("final_zp8"),
        F.sum(F.abs(F.col("total_zp8") - F.col("_zp8"))).alias("abs_error"))
    return sums.withColumn("error_rate", _share("abs_error", "final_zp8"))


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole))


def stock_projection(item_weeks: DataFrame, opening_week: str) -> DataFrame:
    """Each item's stock at the end of every planned week, relative to the last stock-take.

    The opening row has receipts less demand since then. Each week adds its
    receipts (WE) and takes off its demand (RA). Missing values add nothing; a
    balance is NULL only if all it is made of is. It may be negative.
    """
    item = Window.partitionBy("plant", "run_ts", "item_id")
    is_opening = F.col("week") == opening_week
    so_far = item.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The opening row sorts before all weeks.
    gained, taken = F.sum("total_we").over(so_far), F.sum("total_ra").over(so_far)

    def difference(we: Column, ra: Column) -> Column:
        return F.when(we.isNotNull() | ra.isNotNull(), F.coalesce(we, F.lit(0)) - F.coalesce(ra, F.lit(0)))

    opening = F.max(F.when(is_opening, difference(F.col("total_we"), F.col("total_ra")))).over(item)
    return (item_weeks.where(F.col("week") != "")
                      .withColumns({"opening_balance": opening, "projected_stock": difference(gained, taken)})
                      .where(~is_opening)
                      .select("plant", "run_ts", "item_id", "week", "opening_balance", F.col("total_we").alias("week_we"),
                              F.col("total_ra").alias("week_ra"), "projected_stock"))
