"""Learned views: a forecast of the latest SY run and the risk that a carrier drops out.

Both learn only from runs before the one they predict, with Spark's own
aggregates and Spark ML, so training scales with the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_mart.functions.joins import broadcast_if_small, small_table
from demand_mart.operators.mart import DemandTables, opening_balances
from demand_mart.schemas import PARAMS, WEEKLY_RUN
from demand_mart.sources.storage import stored_once


def _item_weeks(mart_weekly: DataFrame) -> DataFrame:
    """Per SY run and item-week: actual ZP8, previous SY run's ZP8, latest B2's ZP8, and item level."""
    rows = mart_weekly.groupBy("plant", "run_ts", "item_id", "week").agg(
        F.sum("total_zp8").alias("actual"), F.max("zp8_previous_run").alias("previous"),
        F.max("qty_b2").alias("b2"))
    level = F.avg("previous").over(Window.partitionBy("plant", "run_ts", "item_id"))
    return rows.withColumn("level", level)


def forecast_sy_demand(mart_weekly: DataFrame) -> DataFrame:
    """Forecast each item-week of every plant's latest SY run from earlier runs only.

    Where the previous SY run planned the week, its value is the forecast.
    Elsewhere (weeks past the previous horizon, new items) one of two
    fallbacks is used: the latest earlier B2 run's value, or the item's mean
    weekly level in the previous run. Each plant's fallback is the one with
    the lower mean absolute error when backtested on its earlier SY runs.

    The latest runs, the backtest and the forecast each read the item-weeks,
    so these are computed once and stored.
    """
    rows = stored_once(_item_weeks(mart_weekly), "item_weeks")
    latest = broadcast_if_small(rows.groupBy("plant").agg(F.max("run_ts").alias("_latest")))
    rows = rows.join(latest, "plant")
    b2_first = F.coalesce("b2", "level", F.lit(0.0))
    level_first = F.coalesce("level", "b2", F.lit(0.0))
    history = rows.where((F.col("run_ts") < F.col("_latest")) & F.col("previous").isNull()
                         & F.col("actual").isNotNull())
    choice = broadcast_if_small(history.groupBy("plant").agg(
        F.avg(F.abs(b2_first - F.col("actual"))).alias("_err_b2"),
        F.avg(F.abs(level_first - F.col("actual"))).alias("_err_level")))
    target = rows.where(F.col("run_ts") == F.col("_latest")).join(choice, "plant", "left")
    use_b2 = F.coalesce(F.col("_err_b2") < F.col("_err_level"), F.lit(False))
    fallback = F.when(use_b2, b2_first).otherwise(level_first)
    return target.select("plant", "item_id", "week",
                         F.coalesce(F.col("previous").cast("double"), fallback.cast("double"))
                          .alias("predicted_zp8"))


FEATURES = ("runs_seen", "presence_rate", "log_zp8", "zero_demand", "parameter_changes", "weeks_known")


def carrier_history(tables: DemandTables, weekly: DataFrame) -> DataFrame:
    """One row per carrier and SY run it appears in, with history features and its dropout label.

    ``dropped`` is 1 when the carrier is missing from the plant's next SY run,
    NULL for the plant's latest run (not known yet).
    """
    runs = (tables.headers.where((F.col("run_type") == WEEKLY_RUN) & F.col("run_ts").isNotNull())
                  .select("plant", "run_ts").distinct())
    order = Window.partitionBy("plant").orderBy("run_ts")
    runs = runs.withColumns({"_seq": F.row_number().over(order),
                             "_next_ts": F.lead("run_ts").over(order)})
    runs = broadcast_if_small(runs)
    ob = opening_balances(tables).where(F.col("run_type") == WEEKLY_RUN)
    params = F.struct(*[p for p in PARAMS if p != "start_date"])
    present = ob.select("plant", "run_ts", "carrier_id", "item_id", params.alias("_params")).join(
        runs, ["plant", "run_ts"])
    demand = (weekly.where(F.col("run_type") == WEEKLY_RUN)
                    .groupBy("plant", "run_ts", "carrier_id").agg(F.sum("qty_zp8").alias("_zp8")))
    by_carrier = Window.partitionBy("carrier_id").orderBy("run_ts")
    upto = by_carrier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = (present.join(demand, ["plant", "run_ts", "carrier_id"], "left")
                .withColumns({
                    "runs_seen": F.count(F.lit(1)).over(upto).cast("double"),
                    "_first_seq": F.min("_seq").over(upto),
                    "_first_ts": F.min("run_ts").over(upto),
                    "_changed": F.when(F.lag("_params").over(by_carrier).isNotNull()
                                       & ~F.lag("_params").over(by_carrier).eqNullSafe(F.col("_params")), 1)
                                 .otherwise(0),
                    "_next_seen": F.lead("run_ts").over(by_carrier),
                }))
    return h.select(
        "plant", "run_ts", "carrier_id", "item_id",
        "runs_seen",
        (F.col("runs_seen") / (F.col("_seq") - F.col("_first_seq") + 1)).alias("presence_rate"),
        F.log1p(F.greatest(F.coalesce("_zp8", F.lit(0)), F.lit(0)).cast("double")).alias("log_zp8"),
        F.when(F.coalesce("_zp8", F.lit(0)) == 0, 1.0).otherwise(0.0).alias("zero_demand"),
        F.sum("_changed").over(upto).cast("double").alias("parameter_changes"),
        (F.datediff(F.to_date("run_ts"), F.to_date("_first_ts")) / 7.0).alias("weeks_known"),
        F.when(F.col("_next_ts").isNull(), F.lit(None).cast("double"))
         .when(F.col("_next_seen") == F.col("_next_ts"), 0.0).otherwise(1.0).alias("dropped"),
    )


def carrier_dropout_risk(tables: DemandTables, weekly: DataFrame) -> DataFrame:
    """Probability that each carrier of a plant's latest SY run is missing from the next one.

    A logistic regression is fitted on every earlier (carrier, run) with its
    known outcome and applied to the carriers of each plant's latest run.
    """
    # Scaling, fitting and scoring each read the history, so it is computed once and stored.
    history = small_table(carrier_history(tables, weekly))
    train = history.where(F.col("dropped").isNotNull())
    score = history.where(F.col("dropped").isNull())
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler, LogisticRegression(
        featuresCol="features", labelCol="dropped", regParam=0.01, maxIter=50)]).fit(train)
    scored = model.transform(score)
    return scored.select("plant", "run_ts", "carrier_id", "item_id", *FEATURES,
                         vector_to_array("probability")[1].alias("dropout_risk"))
