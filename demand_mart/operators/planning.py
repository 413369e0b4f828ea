"""What planners do with the demand of a run: order in time, match receipts, rank items, check plans.

Quantities are added up per item or carrier first. Windows then span the weeks of
one item, the runs of one carrier or the items of one run, and never pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_mart.functions.columns import pad_code
from demand_mart.functions.joins import broadcast_if_small, small_broadcast
from demand_mart.operators.mart import DemandTables, opening_detail, run_snapshot, weekly_demand
from demand_mart.operators.runs import comparison_runs, sy_runs
from demand_mart.schemas import LEAD_TIMES, WEEKLY_RUN

ITEM = ("plant", "run_ts", "item_id")


def carrier_weekly_changes(tables: DemandTables) -> DataFrame:
    """Weekly ZP8 per carrier against the previous SY run, to see which carriers moved an item.

    The changes of an item's week add up to the deviation of the item: a new carrier counts in
    full and a dropped one with a minus. They are NULL where the item has no total in one of
    the two runs. Weeks that only the previous run planned are left out.
    """
    links = comparison_runs(tables.headers).where(F.col("previous_sy_ts").isNotNull()).select("plant", "run_ts", "previous_sy_ts")
    served = links.select("plant", "run_ts", F.col("run_ts").alias("_target"), F.lit(True).alias("_own")).unionByName(
        links.select("plant", F.col("previous_sy_ts").alias("run_ts"), F.col("run_ts").alias("_target"), F.lit(False).alias("_own")))
    weekly = weekly_demand(tables).where(F.col("run_type") == WEEKLY_RUN).select(*ITEM, "carrier_id", "week", "qty_zp8")
    per_carrier = (weekly.join(small_broadcast(served), ["plant", "run_ts"])
                         .groupBy("plant", F.col("_target").alias("run_ts"), "item_id", "carrier_id", "week")
                         .agg(F.sum(F.when(F.col("_own"), F.col("qty_zp8"))).alias("qty_zp8"),
                              F.sum(F.when(~F.col("_own"), F.col("qty_zp8"))).alias("zp8_previous_run"),
                              F.max("_own").alias("_own")))
    item_week = Window.partitionBy(*ITEM, "week")
    comparable = F.sum("qty_zp8").over(item_week).isNotNull() & F.sum("zp8_previous_run").over(item_week).isNotNull()
    change = F.coalesce("qty_zp8", F.lit(0)) - F.coalesce("zp8_previous_run", F.lit(0))
    return (per_carrier.withColumns({"change": F.when(comparable, change), "_planned": F.max("_own").over(item_week)})
                       .where("_planned").select(*ITEM, "carrier_id", "week", "qty_zp8", "zp8_previous_run", "change"))


def item_classes(item_weeks: DataFrame) -> DataFrame:
    """Class the items of each run by their share of ZP8 demand (ABC) and its steadiness (XYZ).

    Items are A until those with more demand hold 80 % of it, then B until 95 %, then C, so
    items of equal demand share a class. Weekly demand that varies by less than half its mean
    is X, by less than its mean Y, else Z. Limits are compared in whole numbers. Items without
    a positive total are left out, and so are weeks without a label or a total.
    """
    value = F.col("total_zp8").cast("decimal(18, 0)")
    items = (item_weeks.where((F.col("week") != "") & F.col("total_zp8").isNotNull()).groupBy(*ITEM)
                       .agg(F.sum("total_zp8").alias("demand"), F.count(F.lit(1)).alias("_n"), F.sum(value * value).alias("_squares"))
                       .where(F.col("demand") > 0))
    run = Window.partitionBy("plant", "run_ts")
    more = F.coalesce(F.sum("demand").over(run.orderBy(F.desc("demand")).rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    squared = F.col("demand").cast("decimal(18, 0)") * F.col("demand").cast("decimal(18, 0)")
    spread = F.col("_n") * F.col("_squares") - squared
    ranked = items.withColumns({"_more": more, "_all": F.sum("demand").over(run), "_spread": spread, "_squared": squared})
    return ranked.select(
        *ITEM, "demand",
        F.when(5 * F.col("_more") < 4 * F.col("_all"), "A").when(20 * F.col("_more") < 19 * F.col("_all"), "B").otherwise("C").alias("abc"),
        (F.sqrt(F.col("_spread").cast("double")) / F.col("demand")).alias("variation"),
        F.when(4 * F.col("_spread") < F.col("_squared"), "X").when(F.col("_spread") < F.col("_squared"), "Y").otherwise("Z").alias("xyz"))


def receipt_matching(item_weeks: DataFrame) -> DataFrame:
    """Which week's receipts (WE) serve which week's demand (RA), oldest first.

    Units of demand and of receipts are numbered in week order, and equal numbers match. Every
    week ends at some number. Between two neighbouring ends lies one quantity with one week on
    either side, or none where demand or receipts have run out. Missing and negative totals
    count as none, and rows without a week are left out.
    """
    item = Window.partitionBy(*ITEM)
    weeks = item_weeks.where(F.col("week") != "")
    ends = None
    for total, name in (("total_ra", "demand_week"), ("total_we", "receipt_week")):
        units = weeks.select(*ITEM, "week", F.greatest(total, F.lit(0)).alias("_units")).where(F.col("_units") > 0)
        other = "receipt_week" if name == "demand_week" else "demand_week"
        own = units.select(*ITEM, F.sum("_units").over(item.orderBy("week")).alias("_end"), F.col("week").alias(name), F.lit(None).cast("string").alias(other))
        ends = own if ends is None else ends.unionByName(own)
    ends = ends.groupBy(*ITEM, "_end").agg(F.max("demand_week").alias("demand_week"), F.max("receipt_week").alias("receipt_week"))
    onwards = item.orderBy("_end").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    quantity = F.col("_end") - F.coalesce(F.lag("_end").over(item.orderBy("_end")), F.lit(0))
    return ends.select(*ITEM, *[F.first(c, ignorenulls=True).over(onwards).alias(c) for c in ("demand_week", "receipt_week")], quantity.alias("quantity"))


def order_dates(tables: DemandTables, calendar: DataFrame) -> DataFrame:
    """Daily ZP8 demand of SY runs, moved back by the carrier's lead times in working days of its plant.

    The four lead times are added and rounded up to whole days. Demand keeps a NULL date where
    a lead time or the day is missing, the sum is negative, or the calendar does not reach that
    far, so no quantity is lost.
    """
    days = calendar.where(F.col("date").isNotNull()).groupBy("plant", "date").agg(F.max("workday").alias("workday"))
    span = days.groupBy("plant").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    earlier = Window.partitionBy("plant").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (span.join(days, ["plant", "date"], "left")
                    .withColumn("_before", F.coalesce(F.sum("workday").over(earlier), F.lit(0))))
    numbered = small_broadcast(numbered.select("plant", "date", "workday", "_before"))
    rows = run_snapshot(tables, WEEKLY_RUN).where(F.col("qty_zp8") != 0)
    # Tenths of days as whole numbers, so that adding them up is exact.
    lead = sum((F.round(10 * F.col(c)).cast("long") for c in LEAD_TIMES), F.lit(0))
    rows = rows.select(*ITEM, "demand_date", "qty_zp8", F.when(lead >= 0, F.ceil(lead / 10)).alias("_lead"))
    rows = rows.join(numbered.select("plant", F.col("date").alias("demand_date"), "_before"), ["plant", "demand_date"], "left")
    # The n-th working day before a date has n fewer working days before it.
    ordered = numbered.where(F.col("workday") == 1).select("plant", F.col("date").alias("_ordered"), F.col("_before").alias("_at"))
    rows = rows.withColumn("_at", F.when(F.col("_lead") > 0, F.col("_before") - F.col("_lead"))).join(ordered, ["plant", "_at"], "left")
    day = F.when((F.col("_lead") == 0) & F.col("_before").isNotNull(), F.col("demand_date")).otherwise(F.col("_ordered"))
    return rows.groupBy(*ITEM, day.alias("order_date")).agg(F.sum("qty_zp8").alias("qty_zp8"))


def plan_against_actuals(tables: DemandTables, inventory: DataFrame) -> DataFrame:
    """What items used (RA) and received (WE) between two SY runs, beside what the earlier run had planned.

    The use is the difference of the cumulative balances of both runs. These restart at a
    stock-take, so runs with one in between are left out. A measure counts the carriers that
    have a balance in both runs.
    """
    follows = Window.partitionBy("plant").orderBy("run_ts")
    runs = sy_runs(tables.headers).select("plant", "run_ts", F.lead("run_ts").over(follows).alias("next_run_ts")).where(F.col("next_run_ts").isNotNull())
    taken = inventory.select(pad_code("plant").alias("_plant"), "inventory_date").distinct()
    between = (F.col("_plant") == F.col("plant")) & (F.col("inventory_date") > F.col("run_ts").cast("date")) & (F.col("inventory_date") <= F.col("next_run_ts").cast("date"))
    runs = small_broadcast(runs.join(broadcast_if_small(taken), between, "left_anti"))

    own = Window.partitionBy("plant", "carrier_id").orderBy("run_ts")
    balances = opening_detail(tables).where(F.col("run_type") == WEEKLY_RUN).select(*ITEM, "carrier_id", "carrier_run_id", "qty_ra", "qty_we")
    later = {f"_{c}": F.lead(c).over(own) for c in ("run_ts", "qty_ra", "qty_we")}
    both = balances.withColumns(later).join(runs, ["plant", "run_ts"]).where(F.col("_run_ts") == F.col("next_run_ts"))

    day = F.col("demand_date")
    planned = (tables.daily.where(F.col("run_type") == WEEKLY_RUN).join(runs, ["plant", "run_ts"])
                     .where((day >= F.col("run_ts").cast("date")) & (day < F.col("next_run_ts").cast("date")))
                     .groupBy("plant", "run_ts", "carrier_run_id")
                     .agg(F.sum("qty_ra").alias("_planned_ra"), F.sum("qty_we").alias("_planned_we")))
    sums = []
    for m in ("ra", "we"):
        used = F.col(f"_qty_{m}").cast("long") - F.col(f"qty_{m}")
        sums += [F.sum(F.when(used.isNotNull(), F.col(f"_planned_{m}"))).alias(f"planned_{m}"), F.sum(used).alias(f"actual_{m}")]
    return (both.join(planned, ["plant", "run_ts", "carrier_run_id"], "left")
                .groupBy(*ITEM, "next_run_ts").agg(F.count(F.lit(1)).alias("carriers"), *sums))
