"""Approximate summaries: sketches that stay small whatever the data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_mart.functions.columns import OPENING_WEEK
from demand_mart.functions.joins import small_table
from demand_mart.schemas import WEEKLY_RUN

# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_carriers(headers: DataFrame) -> DataFrame:
    """Estimated distinct carriers per plant and run type, with the exact number of runs."""
    return (headers.groupBy("plant", "run_type")
                   .agg(F.approx_count_distinct("carrier_id", DISTINCT_RSD).cast("double")
                         .alias("approx_carriers"),
                        F.count_distinct("run_ts").alias("runs")))


def approx_weekly_quantiles(item_weeks: DataFrame) -> DataFrame:
    """Median and 90th percentile of weekly item ZP8 per plant and SY run, from a quantile sketch.

    ``item_weeks`` holds mart totals summed over parameter sets per item-week.
    """
    v = F.col("total_zp8")
    q = F.percentile_approx(v, [0.5, 0.9], QUANTILE_ACCURACY)
    return (item_weeks.where((F.col("week") != OPENING_WEEK) & v.isNotNull())
                      .groupBy("plant", "run_ts")
                      .agg(F.count(v).alias("values"), q.alias("_q"))
                      .select("plant", "run_ts", "values",
                              F.col("_q")[0].cast("long").alias("p50"),
                              F.col("_q")[1].cast("long").alias("p90")))


def approx_top_parts(weekly: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Part numbers carrying at least ``min_share`` of all positive SY ZP8 demand.

    Per-part sums are aggregated map-side, so the shuffle carries one partial
    sum per part and task. They are stored once; the grand total comes from them
    and joins as a single broadcast row.
    """
    pos = weekly.where((F.col("run_type") == WEEKLY_RUN) & (F.col("qty_zp8") > 0))
    parts = small_table(pos.groupBy(F.trim("part_no").alias("part_no")).agg(F.sum("qty_zp8").alias("_zp8")))
    total = parts.agg(F.sum("_zp8").alias("_total")).withColumn("_k", F.lit(1))  # exactly one row
    share = F.col("_zp8").cast("double") / F.col("_total")
    return (parts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
                 .where(share >= min_share)
                 .select("part_no", share.alias("share")))
