"""The weekly demand mart: run snapshots, weekly and opening rows, side measures.

The mart reads three tables: run headers, daily quantities and the carrier
dimension (:class:`DemandTables`). They are either the stored tables of the
ingest job or the same frames derived lazily from the landing records.

Layout of the computation (one plan for all runs):

* each record's days are added up to ISO weeks while still packed, so one row
  per record is shuffled in place of 32 weeks or 217 days;
* one header per carrier and run is chosen and joined to the carrier's
  attributes (item, usage, part, class);
* the packed weeks are dealt by item before they are unpacked, and all later
  groups and windows are within an item;
* weekly rows and opening balances of *every* run form one frame of
  contributions; comparison runs are attached by a broadcast of the small
  as-of link table, so each contribution is tagged with the SY run it serves
  and its role (own run, previous SY, latest B2, latest B3);
* one aggregate per (run, item, parameter set, week, role) and one window
  per (run, item, week) produce totals, class split and comparisons
  together, replacing a cascade of left joins.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demand_mart.functions.columns import OPENING_WEEK, iso_week, join_key, pad_code
from demand_mart.functions.joins import broadcast_if_small, join_tasks_for, small_broadcast, tasks_for
from demand_mart.operators import records as rec
from demand_mart.operators.runs import comparison_links, comparison_runs, runs_of, sy_runs
from demand_mart.schemas import (
    CLASS_GROUPS, COMPARISONS, CUMULATIVES, HEADER_COLUMNS, MART_COLUMNS, PARAMS,
    QUANTITIES, SPECIAL_CLASSES, TOTALS, WEEKLY_RUN,
)

RUN = ("run_type", "plant", "run_ts")
ATTRIBUTES = ("item_id", "usage", "part_no", "demand_class", "zp8_plant", "customer_plant", "customer")


@dataclass(frozen=True)
class DemandTables:
    """Run headers, daily quantities and carriers of the current records.

    ``packed`` holds the daily quantities once more, with one row per record
    (:func:`records.packed_quantities`). Without it, ``daily`` is read instead.
    """

    headers: DataFrame
    daily: DataFrame
    carriers: DataFrame
    packed: DataFrame | None = None


def tables_from_records(records: DataFrame, known_carriers: DataFrame) -> DemandTables:
    """The tables the ingest job stores, derived lazily from all landing records.

    Headers and daily rows hold the current records (latest load day per run
    partition); carriers merge every record into the known dimension.
    """
    typed = rec.typed_records(records)
    current = rec.current_records(typed)
    return DemandTables(
        headers=rec.run_headers(current),
        daily=rec.daily_quantities(current),
        carriers=rec.merge_carriers(rec.carriers_from_records(typed), known_carriers),
        packed=rec.packed_quantities(current),
    )


def chosen_headers(headers: DataFrame) -> DataFrame:
    """One header per carrier and run: the greatest in header column order, NULL lowest."""
    pick = F.max(F.struct(*HEADER_COLUMNS)).alias("h")
    return (headers.where(F.col("run_ts").isNotNull())
                   .groupBy(*RUN, "carrier_id").agg(pick)
                   .select(*[F.col(f"h.{c}").alias(c) for c in HEADER_COLUMNS]))


def carrier_attributes(carriers: DataFrame) -> DataFrame:
    """Carrier attributes the mart groups by, with the item key (plant|usage|part)."""
    return carriers.select(
        "carrier_id",
        join_key(pad_code("plant"), F.trim("usage"), F.trim("part_no")).alias("item_id"),
        "usage", "part_no", "demand_class", "zp8_plant", "customer_plant", "customer",
    )


def carrier_runs(tables: DemandTables) -> DataFrame:
    """One row per carrier and run: chosen header, parameters, cumulatives and attributes.

    Headers are dealt by carrier once, to choose and to join them.
    """
    tasks = join_tasks_for(tables.headers)
    headers = chosen_headers(tables.headers.repartition(tasks, "carrier_id"))
    return headers.join(carrier_attributes(tables.carriers).repartition(tasks, "carrier_id"), "carrier_id")


def _quantities_of(tables: DemandTables, runs: DataFrame | None = None, keys=()) -> DataFrame:
    """Packed quantities, or else daily rows, of the given runs (by default all) with a valid run time."""
    df = tables.daily if tables.packed is None else tables.packed
    df = df.where(F.col("run_ts").isNotNull())
    if runs is None:
        return df
    return (prune_to_runs(df, runs) if "run_stamp" in keys else df).join(runs, list(keys), "left_semi")


def _packed_weeks(quantities: DataFrame) -> DataFrame:
    """Weekly sums in arrays, one row per record (per week if the quantities are daily rows)."""
    if "payload" in quantities.columns:
        return rec.packed_weeks(quantities)
    monday = F.date_sub("demand_date", F.weekday("demand_date"))
    return (quantities.groupBy("carrier_run_id", *RUN, "run_stamp", monday.alias("monday"))
                      .agg(*[F.sum(F.col(q).cast("long")).alias(q) for q in QUANTITIES])
                      .select("carrier_run_id", *RUN, "run_stamp", "monday", F.array(F.struct(*QUANTITIES)).alias("weeks")))


def _unpack_weeks(packed: DataFrame) -> DataFrame:
    """One row per week, with the ``monday`` of each."""
    kept = [c for c in packed.columns if c not in ("monday", "weeks")]
    return (packed.select(*kept, "monday", F.posexplode("weeks").alias("_week", "_sums"))
                  .select(*kept, F.date_add("monday", 7 * F.col("_week")).alias("monday"), "_sums.*"))


def weekly_sums(quantities: DataFrame, tasks: int) -> DataFrame:
    """Quantities rolled up to ISO weeks per carrier run, in ``tasks`` tasks.

    Only repeated records have anything left to add up after unpacking. They
    meet in one task, and the join of a carrier run with its header stays there
    if headers are dealt in the same way.
    """
    keys = ("carrier_run_id", *RUN)
    dealt = _packed_weeks(quantities).repartition(tasks, *keys)
    return (_unpack_weeks(dealt).groupBy(*keys, "run_stamp", "monday")
                                .agg(*[F.sum(q).alias(q) for q in QUANTITIES])
                                .select(*keys, "run_stamp", iso_week("monday").alias("week"), *QUANTITIES))


def weekly_detail(tables: DemandTables, runs: DataFrame | None = None) -> DataFrame:
    """Weekly sums per carrier run with the carrier's attributes and chosen parameters.

    ``runs`` (run_type, plant, run_ts) restricts the work to those runs before
    anything is unpacked or joined.
    """
    cruns, small = carrier_runs(tables), None
    if runs is not None:
        small = small_broadcast(runs.select(*RUN).distinct())
        cruns = cruns.join(small, list(RUN), "left_semi")
    header = cruns.select("carrier_run_id", *RUN, "carrier_id", *ATTRIBUTES, *PARAMS)
    quantities, keys = _quantities_of(tables, small, RUN), ["carrier_run_id", *RUN]
    tasks = join_tasks_for(quantities)
    return weekly_sums(quantities, tasks).join(header.repartition(tasks, *keys), keys)


def prune_to_runs(df: DataFrame, runs: DataFrame, most: int = 1000) -> DataFrame:
    """Name the run stamps in a plain filter, so that a stored table only lists and reads their partitions.

    It drops nothing that the join with ``runs`` would keep. With more than
    ``most`` stamps, listing them costs more than it saves.
    """
    stamps = [r[0] for r in runs.select("run_stamp").distinct().limit(most + 1).collect()]
    return df.where(df["run_stamp"].isin(stamps)) if len(stamps) <= most and "run_stamp" in df.columns else df


def weekly_demand(tables: DemandTables) -> DataFrame:
    """Weekly quantities per carrier run and ISO week, every run type, repeats included."""
    return weekly_detail(tables).select(
        "plant", "run_type", "run_stamp", "run_ts", "item_id", "carrier_id", "carrier_run_id",
        "usage", "part_no", "demand_class", "week", *QUANTITIES,
    )


def opening_detail(tables: DemandTables, cruns: DataFrame | None = None) -> DataFrame:
    """Opening balances per carrier run (cumulatives once per carrier) with attributes."""
    cruns = carrier_runs(tables) if cruns is None else cruns
    return cruns.select(
        "carrier_run_id", *RUN, "run_stamp", "carrier_id", *ATTRIBUTES, *PARAMS,
        F.lit(OPENING_WEEK).alias("week"),
        *[F.col(c).alias(q) for c, q in zip(CUMULATIVES, QUANTITIES)],
    )


def opening_balances(tables: DemandTables) -> DataFrame:
    """Opening balance per carrier and run, labelled week 1900-01; repeats do not double it."""
    return opening_detail(tables).select(
        "plant", "run_type", "run_stamp", "run_ts", "item_id", "carrier_id", "usage", "part_no",
        "demand_class", *PARAMS, "week", *QUANTITIES,
    )


def run_snapshot(tables: DemandTables, run_type: str | None = None, plant: str | None = None,
                 run_ts=None) -> DataFrame:
    """Daily rows of runs joined to one header per carrier and to the carrier's attributes."""
    quantities, cruns = _quantities_of(tables), carrier_runs(tables)
    for name, value in (("run_type", run_type), ("plant", plant), ("run_ts", run_ts)):
        if value is not None:
            quantities = quantities.where(F.col(name) == F.lit(value))
            cruns = cruns.where(F.col(name) == F.lit(value))
    described = ("item_id", "carrier_id", "usage", "part_no", "zp8_plant", "customer_plant", "customer",
                 "demand_class", *PARAMS, *CUMULATIVES)
    keys = ("carrier_run_id", *RUN)
    header = cruns.select(*keys, F.struct(*described).alias("_header"))
    if "payload" in quantities.columns:
        # Records meet their header while packed and short, and are unpacked afterwards.
        tasks = join_tasks_for(quantities)
        short = quantities.withColumn("payload", rec.short_payload(F.col("payload")))
        dealt = (short.repartition(tasks, *keys).join(header.repartition(tasks, *keys), list(keys))
                      .withColumn("payload", rec.full_payload(F.col("payload"))))
        daily = rec.daily_rows(dealt, (*keys, "run_stamp", "_header")).withColumn("daily_id", rec.daily_id())
    else:
        daily = quantities.join(header, list(keys))
    return daily.select(
        "carrier_run_id", "daily_id", "run_type", "run_stamp", "run_ts", "plant", "demand_date",
        *QUANTITIES, *[F.col(f"_header.{c}").alias(c) for c in described],
    )


# ---------------------------------------------------------------- single measures

def _sy(df: DataFrame) -> DataFrame:
    return df.where(F.col("run_type") == WEEKLY_RUN)


def _totals(detail: DataFrame, keys) -> DataFrame:
    return (detail.groupBy(*keys)
                  .agg(*[F.sum(q).alias(t) for q, t in zip(QUANTITIES, TOTALS)]))


def weekly_totals(tables: DemandTables) -> DataFrame:
    """Weekly demand per item, SY run and parameter set over all classes."""
    keys = ("item_id", "run_stamp", "run_ts", "plant", "usage", "part_no", *PARAMS, "week")
    return _totals(_sy(weekly_detail(tables)), keys).select(*keys, *TOTALS)


def item_weeks(tables: DemandTables) -> DataFrame:
    """The four weekly totals per plant, SY run, item and week, over all parameter sets."""
    return _totals(_sy(weekly_detail(tables)), ("plant", "run_ts", "item_id", "week"))


def opening_totals(tables: DemandTables) -> DataFrame:
    """Opening-balance totals per item, SY run and parameter set, each carrier once."""
    keys = ("item_id", "run_stamp", "run_ts", "plant", "usage", "part_no", *PARAMS, "week")
    return _totals(_sy(opening_detail(tables)), keys).select(*keys, *TOTALS)


def _class_split_sums() -> list[Column]:
    cls = F.col("demand_class")
    return [F.sum(F.when(cls.isin(*codes), F.col("qty_zp8"))).alias(name)
            for name, codes in CLASS_GROUPS.items()]


def weekly_class_split(tables: DemandTables) -> DataFrame:
    """ZP8 per item-week of every SY run split into the five class groups (NULL = none)."""
    return (_sy(weekly_detail(tables)).groupBy("plant", "run_ts", "item_id", "week")
            .agg(*_class_split_sums()))


def opening_class_split(tables: DemandTables) -> DataFrame:
    """Opening ZP8 per item of every SY run split into the five class groups, each carrier once."""
    return (_sy(opening_detail(tables)).groupBy("plant", "run_ts", "item_id")
            .agg(*_class_split_sums()))


def _included(exclude_special: bool) -> Column:
    if not exclude_special:
        return F.lit(True)
    cls = F.col("demand_class")
    return cls.isNotNull() & ~cls.isin(*SPECIAL_CLASSES)


def _comparison(tables: DemandTables, detail_of, role: str, weekly: bool) -> DataFrame:
    _, run_type, measure, exclude = next(c for c in COMPARISONS if c[0] == role)
    links = comparison_links(comparison_runs(tables.headers)).where(F.col("role") == role)
    links = broadcast_if_small(links.select(
        "plant", F.col("run_ts").alias("target_ts"), F.col("cmp_type").alias("run_type"),
        F.col("cmp_ts").alias("run_ts")))
    # Only the runs compared with are unpacked; opening balances need no unpacking.
    detail = detail_of(tables, links) if weekly else detail_of(tables)
    rows = detail.join(links, list(RUN)).where(_included(exclude))
    keys = ["plant", "target_ts", "item_id"] + (["week"] if weekly else [])
    return (rows.groupBy(*keys).agg(F.sum(f"qty_{measure}").alias(role))
                .withColumnRenamed("target_ts", "run_ts")
                .select("plant", "run_ts", "item_id", *(["week"] if weekly else []), role))


def previous_run_weekly(tables: DemandTables) -> DataFrame:
    """Weekly ZP8 per item in the previous SY run of the same plant, all classes."""
    return _comparison(tables, weekly_detail, "zp8_previous_run", True)


def previous_run_opening(tables: DemandTables) -> DataFrame:
    """Opening ZP8 per item in the previous SY run of the same plant, each carrier once."""
    return _comparison(tables, opening_detail, "zp8_previous_run", False)


def b3_weekly(tables: DemandTables) -> DataFrame:
    """Weekly RA per item in the latest earlier B3 run, special and NULL classes left out."""
    return _comparison(tables, weekly_detail, "qty_b3", True)


def b3_opening(tables: DemandTables) -> DataFrame:
    """Opening RA per item in the latest earlier B3 run, special and NULL classes left out."""
    return _comparison(tables, opening_detail, "qty_b3", False)


def b2_weekly(tables: DemandTables) -> DataFrame:
    """Weekly ZP8 per item in the latest earlier B2 run, special and NULL classes left out."""
    return _comparison(tables, weekly_detail, "qty_b2", True)


def b2_opening(tables: DemandTables) -> DataFrame:
    """Opening ZP8 per item in the latest earlier B2 run, special and NULL classes left out."""
    return _comparison(tables, opening_detail, "qty_b2", False)


# ---------------------------------------------------------------- the mart in one pass

def mart_rows(tables: DemandTables, targets: DataFrame | None = None) -> DataFrame:
    """Weekly and opening mart rows of the target SY runs (default: every SY run).

    ``targets`` holds (plant, run_ts) of the SY runs to build. Comparisons are
    still taken from every earlier run of the plant.
    """
    if targets is None:
        targets = sy_runs(tables.headers).select("plant", "run_ts")
    targets = targets.select("plant", "run_ts").distinct()
    links = comparison_links(comparison_runs(tables.headers, targets))
    stamps = runs_of(tables.headers).select(*RUN, "run_stamp")
    role_runs = small_broadcast(
        links.select("plant", F.col("run_ts").alias("target_ts"), "role",
                     F.col("cmp_type").alias("run_type"), F.col("cmp_ts").alias("run_ts"))
             .unionByName(targets.select("plant", F.col("run_ts").alias("target_ts"),
                                         F.lit("own").alias("role"),
                                         F.lit(WEEKLY_RUN).alias("run_type"), "run_ts"))
             .join(stamps, list(RUN)))

    # Every run any target needs, each tagged with the target it serves and its role.
    # The stamp lets stored tables prune to those runs' partitions.
    keys = [*RUN, "run_stamp"]
    needed = small_broadcast(role_runs.select(*keys).distinct())
    cruns = carrier_runs(replace(tables, headers=prune_to_runs(tables.headers, needed))).join(needed, keys, "left_semi")
    item = ("item_id", "usage", "part_no", "demand_class", *PARAMS)
    quantities = _quantities_of(tables, needed, keys)
    tasks, carrier_run = tasks_for(quantities), ["carrier_run_id", *RUN]
    join_tasks = join_tasks_for(quantities, tasks)
    header = cruns.select(*carrier_run, *item).repartition(join_tasks, *carrier_run)
    detail = (_packed_weeks(quantities).repartition(join_tasks, *carrier_run).join(header, carrier_run)
                                       .select(*keys, *item, F.lit(False).alias("_opening"), "monday", "weeks"))
    balances = F.array(F.struct(*[F.col(c).cast("long").alias(q) for c, q in zip(CUMULATIVES, QUANTITIES)]))
    opening = cruns.select(*keys, *item, F.lit(True).alias("_opening"), F.lit(None).cast("date").alias("monday"), balances.alias("weeks"))
    # All that follows is within an item, so its rows are dealt here and only once.
    rows = _unpack_weeks(detail.unionByName(opening).repartition(tasks, "plant", "item_id"))

    # Each run's carriers are added up before the run is copied to the targets it serves.
    cls = F.col("demand_class")
    aggs = [F.sum(F.col(q)).alias(t) for q, t in zip(QUANTITIES, TOTALS)]
    aggs += [F.sum(F.when(cls.isin(*codes), F.col("qty_zp8"))).alias(name)
             for name, codes in CLASS_GROUPS.items()]
    aggs += [F.sum(F.when(_included(exclude), F.col(f"qty_{measure}"))).alias(f"_cmp_{name}")
             for name, _, measure, exclude in COMPARISONS]
    per_run = (rows.groupBy(*keys, "item_id", "monday", "_opening", "usage", "part_no", *PARAMS).agg(*aggs)
                   .withColumn("week", F.when(F.col("_opening"), OPENING_WEEK).otherwise(iso_week("monday"))))
    grouped = per_run.join(role_runs.drop("run_stamp"), list(RUN))

    own = F.col("role") == "own"
    w = Window.partitionBy("plant", "target_ts", "item_id", "week", "_opening")
    side = {name: F.sum(F.when(own, F.col(name))).over(w) for name in CLASS_GROUPS}
    side.update({name: F.sum(F.when(F.col("role") == name, F.col(f"_cmp_{name}"))).over(w)
                 for name, _, _, _ in COMPARISONS})
    return grouped.withColumns(side).where(own).select(*MART_COLUMNS)


def mart_weekly_rows(tables: DemandTables) -> DataFrame:
    """The mart's weekly rows for every SY run."""
    return mart_rows(tables).where(F.col("week") != OPENING_WEEK)


def mart_opening_rows(tables: DemandTables) -> DataFrame:
    """The mart's opening rows (week 1900-01) for every SY run."""
    return mart_rows(tables).where(F.col("week") == OPENING_WEEK)


def mart_for_part(mart: DataFrame, plant: str, part_no: str) -> DataFrame:
    """Mart rows of one plant and part number; the part must match exactly, leading blanks too."""
    return mart.where((F.col("plant") == plant) & (F.col("part_no") == part_no))


def plant_weekly_demand(mart: DataFrame) -> DataFrame:
    """Plant-level totals per SY run and week (opening row included) and distinct items."""
    return (mart.groupBy("plant", "run_ts", "week")
                .agg(F.count_distinct("item_id").alias("items"),
                     *[F.sum(t).alias(t) for t in TOTALS]))

