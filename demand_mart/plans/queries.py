"""One function per query of the flow, each taking ``(spark, root)``.

``root`` is a folder holding the input tables as ``<name>.parquet``. Every
function reads whole tables and returns a lazy DataFrame; jobs that keep
state write to a fresh warehouse under the session's shared storage root.
Defaults for parameters (a load day, an as-of date, a plant and part) are
derived from the data itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.functions.columns import OPENING_WEEK, load_date
from demand_mart.functions.joins import broadcast_if_small
from demand_mart.operators import analytics as A
from demand_mart.operators import approx as AP
from demand_mart.operators import deliveries as D
from demand_mart.operators import history as H
from demand_mart.operators import learning as L
from demand_mart.operators import mart as M
from demand_mart.operators import planning as P
from demand_mart.operators import records as R
from demand_mart.operators import runs as RU
from demand_mart.operators import workdays as W
from demand_mart.plans import jobs as J
from demand_mart.schemas import CARRIER_SCHEMA
from demand_mart.sources import fixed_width as FW
from demand_mart.sources import storage as S
from demand_mart.sources.tables import (
    CALENDAR_LINES, INVENTORY_YEARS, KNOWN_CARRIERS, MART_LOADS, PLAN_RECORDS, PLANT_LINES, read_input, store_landing,
)
from demand_mart.sources.tables import read_delivery as read_load


class Inputs:
    """The input tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.root, name)

    @property
    def records(self) -> DataFrame:
        return self.read(PLAN_RECORDS)

    @property
    def known(self) -> DataFrame:
        return self.read(KNOWN_CARRIERS)

    @property
    def calendar_lines(self) -> DataFrame:
        return self.read(CALENDAR_LINES)

    @property
    def plant_lines(self) -> DataFrame:
        return self.read(PLANT_LINES)

    @property
    def inventory(self) -> DataFrame:
        return self.read(INVENTORY_YEARS)

    @property
    def mart_loads(self) -> DataFrame:
        return self.read(MART_LOADS)

    def typed(self) -> DataFrame:
        return R.typed_records(self.records)

    def tables(self) -> M.DemandTables:
        return M.tables_from_records(self.records, self.known)

    def workday_sources(self, as_of) -> W.WorkdaySources:
        return W.WorkdaySources(self.calendar_lines, self.plant_lines, self.inventory, as_of)

    def last_load_day(self) -> dt.date:
        """The latest landing day: the 'today' of the nightly job over these inputs."""
        return self.records.agg(F.max(load_date())).first()[0]


def _warehouse(spark: SparkSession, name: str) -> J.Warehouse:
    return J.Warehouse(S.new_workspace(spark, name))


# ---------------------------------------------------------------- records

def typed_records(spark, root):
    return Inputs(spark, root).typed()


def run_headers(spark, root):
    return R.run_headers(Inputs(spark, root).typed())


def daily_quantities(spark, root):
    return R.daily_quantities(Inputs(spark, root).typed())


def carriers_from_records(spark, root):
    return R.carriers_from_records(Inputs(spark, root).typed())


def merge_carriers(spark, root):
    """Merge the records' carriers into a stored copy of the known carriers, replaced in place."""
    inp = Inputs(spark, root)
    wh = _warehouse(spark, "merge_carriers")
    J.seed_carriers(spark, wh, inp.known)
    stored = S.read_current(spark, wh.carriers, CARRIER_SCHEMA)
    S.replace_table(spark, R.merge_carriers(R.carriers_from_records(inp.typed()), stored), wh.carriers)
    return S.read_current(spark, wh.carriers, CARRIER_SCHEMA)


def invalid_records(spark, root):
    """Defective records with reasons, written to a quarantine table and read back."""
    wh = _warehouse(spark, "invalid_records")
    path = wh.table("quarantine_records")
    R.record_defects(Inputs(spark, root).typed()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payload_field_errors(spark, root):
    return R.payload_field_errors(Inputs(spark, root).typed())


def repeated_records(spark, root):
    return R.repeated_records(Inputs(spark, root).records)


def load_control_totals(spark, root):
    return R.load_control_totals(Inputs(spark, root).typed())


# ---------------------------------------------------------------- ingest jobs

def read_delivery(spark, root, year: int | None = None, month: int | None = None, day: int | None = None):
    """Store all landing records by load day and read one delivery back; by default the latest load day."""
    records = Inputs(spark, root).records
    landing = _warehouse(spark, "read_delivery").table("landing")
    store_landing(records, landing)
    return read_load(spark, landing, records.schema, year, month, day)


def ingest_load_day(spark, root):
    """Ingest the first landing day into a fresh warehouse seeded with the known carriers."""
    inp = Inputs(spark, root)
    wh = _warehouse(spark, "ingest_load_day")
    J.seed_carriers(spark, wh, inp.known)
    first_day = J.load_days(inp.records)[0]
    return J.ingest_days(spark, wh, inp.records, [first_day])


def ingest_all_loads(spark, root):
    inp = Inputs(spark, root)
    wh = _warehouse(spark, "ingest_all_loads")
    J.seed_carriers(spark, wh, inp.known)
    return J.ingest_all_loads(spark, wh, inp.records)


# ---------------------------------------------------------------- runs

def sy_runs(spark, root):
    return RU.sy_runs(Inputs(spark, root).tables().headers)


def high_water_marks(spark, root):
    return RU.high_water_marks(Inputs(spark, root).mart_loads)


def pending_runs(spark, root):
    inp = Inputs(spark, root)
    return RU.pending_runs(RU.sy_runs(inp.tables().headers), RU.high_water_marks(inp.mart_loads))


def nth_pending_run(spark, root, n: int = 3):
    return RU.nth_pending_run(pending_runs(spark, root), n)


def comparison_runs(spark, root):
    return RU.comparison_runs(Inputs(spark, root).tables().headers)


def late_arriving_runs(spark, root):
    inp = Inputs(spark, root)
    return D.late_arriving_runs(inp.typed(), RU.high_water_marks(inp.mart_loads))


def run_load_lag(spark, root):
    return D.run_load_lag(Inputs(spark, root).typed())


def restated_partitions(spark, root):
    return D.restated_partitions(Inputs(spark, root).typed())


def carrier_lifespans(spark, root):
    inp = Inputs(spark, root)
    return D.carrier_lifespans(inp.tables().headers, inp.known)


# ---------------------------------------------------------------- mart pieces

def run_snapshot(spark, root):
    return M.run_snapshot(Inputs(spark, root).tables())


def weekly_demand(spark, root):
    return M.weekly_demand(Inputs(spark, root).tables())


def opening_balances(spark, root):
    return M.opening_balances(Inputs(spark, root).tables())


def weekly_totals(spark, root):
    return M.weekly_totals(Inputs(spark, root).tables())


def opening_totals(spark, root):
    return M.opening_totals(Inputs(spark, root).tables())


def weekly_class_split(spark, root):
    return M.weekly_class_split(Inputs(spark, root).tables())


def opening_class_split(spark, root):
    return M.opening_class_split(Inputs(spark, root).tables())


def previous_run_weekly(spark, root):
    return M.previous_run_weekly(Inputs(spark, root).tables())


def previous_run_opening(spark, root):
    return M.previous_run_opening(Inputs(spark, root).tables())


def b3_weekly(spark, root):
    return M.b3_weekly(Inputs(spark, root).tables())


def b3_opening(spark, root):
    return M.b3_opening(Inputs(spark, root).tables())


def b2_weekly(spark, root):
    return M.b2_weekly(Inputs(spark, root).tables())


def b2_opening(spark, root):
    return M.b2_opening(Inputs(spark, root).tables())


def mart_weekly_rows(spark, root):
    return M.mart_weekly_rows(Inputs(spark, root).tables())


def mart_opening_rows(spark, root):
    return M.mart_opening_rows(Inputs(spark, root).tables())


def all_runs_mart(spark, root) -> DataFrame:
    """The mart of every SY run, computed without storing it."""
    return M.mart_rows(Inputs(spark, root).tables())


# ---------------------------------------------------------------- mart jobs

def build_mart(spark, root):
    """Incremental build of the pending runs into a warehouse seeded with the load log."""
    inp = Inputs(spark, root)
    wh = _warehouse(spark, "build_mart")
    J.seed_mart_loads(spark, wh, inp.mart_loads)
    return J.build_mart(spark, wh, inp.tables())


def mart_repair(spark, root):
    """Rebuild the stored mart's runs that late or follow-up deliveries made stale, and those that were skipped."""
    inp = Inputs(spark, root)
    wh = _warehouse(spark, "mart_repair")
    J.seed_mart_loads(spark, wh, inp.mart_loads)
    return J.repair_mart(spark, wh, inp.tables(), R.load_times(R.current_records(inp.typed())))


def build_mart_all_runs(spark, root):
    """Rebuild the whole mart for every SY run and store it, replacing the table."""
    wh = _warehouse(spark, "build_mart_all_runs")
    return J.rebuild_mart(spark, wh, Inputs(spark, root).tables())


def build_mart_for_part(spark, root, plant: str | None = None, part_no: str | None = None):
    """One plant's and part's mart rows; defaults to the part with most records in its biggest plant."""
    inp = Inputs(spark, root)
    if plant is None or part_no is None:
        t = inp.typed().where(F.col("run_type") == "SY")
        top = t.groupBy("plant", "part_no").count().orderBy(F.desc("count"), "plant", "part_no").first()
        plant, part_no = top["plant"], top["part_no"]
    return M.mart_for_part(M.mart_rows(inp.tables()), plant, part_no)


def mart_parameter_sets(spark, root):
    """Store the mart with numbers for its parameter sets; what each number stands for, with its mart rows."""
    wh = _warehouse(spark, "mart_parameter_sets")
    return J.store_parameter_sets(spark, wh, build_mart_all_runs(spark, root))


def mart_catch_up(spark, root):
    inp = Inputs(spark, root)
    wh = _warehouse(spark, "mart_catch_up")
    J.seed_mart_loads(spark, wh, inp.mart_loads)
    J.seed_carriers(spark, wh, inp.known)
    J.ingest_all_loads(spark, wh, inp.records)
    return J.mart_catch_up(spark, wh, J.stored_tables(spark, wh))


def plant_weekly_demand(spark, root):
    return M.plant_weekly_demand(all_runs_mart(spark, root))


def nightly_refresh(spark, root):
    inp = Inputs(spark, root)
    wh = _warehouse(spark, "nightly_refresh")
    return J.nightly_refresh(spark, wh, inp.records, inp.known, inp.mart_loads, inp.calendar_lines,
                             inp.plant_lines, inp.inventory, inp.last_load_day())


# ---------------------------------------------------------------- calendar and working days

def plant_reference(spark, root):
    return FW.plant_reference(Inputs(spark, root).plant_lines)


def plant_reference_lookup(spark, root, calendar_plant=None, source_plant=None, usage=None):
    """Reference lines for one assignment; defaults to the first self-sourced line's codes."""
    ref = FW.plant_reference(Inputs(spark, root).plant_lines)
    if calendar_plant is None:
        first = (ref.where(F.trim("demand_plant") == F.trim("source_plant"))
                    .select(F.trim("calendar_plant").alias("c"), F.trim("source_plant").alias("s"),
                            F.trim("usage").alias("u"))
                    .orderBy("c", "s", "u").first())
        calendar_plant, source_plant, usage = first["c"], first["s"], first["u"]
    return W.plant_reference_lookup(ref, calendar_plant, source_plant, usage)


def calendar_fields(spark, root):
    return FW.calendar_fields(Inputs(spark, root).calendar_lines)


def factory_calendar(spark, root):
    return W.factory_calendar(Inputs(spark, root).calendar_lines)


def calendar_by_usage(spark, root):
    inp = Inputs(spark, root)
    return W.calendar_by_usage(W.factory_calendar(inp.calendar_lines), FW.plant_reference(inp.plant_lines))


def workdays_by_week(spark, root):
    return W.workdays_by_week(W.factory_calendar(Inputs(spark, root).calendar_lines))


def workdays_by_usage_week(spark, root):
    return calendar_by_usage(spark, root).transform(W.workdays_by_usage_week)


def current_inventory(spark, root):
    return W.current_inventory(Inputs(spark, root).inventory)


def workdays_since_inventory(spark, root, as_of=None):
    inp = Inputs(spark, root)
    as_of = as_of or inp.last_load_day()
    return W.workdays_since_inventory(W.factory_calendar(inp.calendar_lines), inp.inventory, as_of)


def workdays_since_inventory_by_usage(spark, root, as_of=None):
    inp = Inputs(spark, root)
    as_of = as_of or inp.last_load_day()
    return W.workdays_since_inventory_by_usage(calendar_by_usage(spark, root), inp.inventory, as_of)


def mart_workdays(spark, root, as_of=None):
    inp = Inputs(spark, root)
    as_of = as_of or inp.last_load_day()
    return W.mart_workdays(M.mart_rows(inp.tables()), inp.workday_sources(as_of))


def mart_rows_with_workdays(spark, root, as_of=None):
    inp = Inputs(spark, root)
    as_of = as_of or inp.last_load_day()
    return W.mart_rows_with_workdays(M.mart_rows(inp.tables()), inp.workday_sources(as_of))


def split_period_weeks(spark, root):
    return W.split_period_weeks(workdays_by_week(spark, root))


def invalid_calendar_lines(spark, root):
    """Defective calendar lines with reasons, written to a quarantine table and read back."""
    wh = _warehouse(spark, "invalid_calendar_lines")
    path = wh.table("quarantine_calendar")
    W.invalid_calendar_lines(Inputs(spark, root).calendar_lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def calendar_gaps(spark, root):
    return W.calendar_gaps(W.factory_calendar(Inputs(spark, root).calendar_lines))


def missing_inventory_plants(spark, root):
    inp = Inputs(spark, root)
    return W.missing_inventory_plants(M.mart_rows(inp.tables()), inp.inventory)


def demand_on_closed_days(spark, root):
    """Positive RA demand planned on days the plant's calendar marks closed."""
    inp = Inputs(spark, root)
    closed = W.closed_days(W.factory_calendar(inp.calendar_lines))
    daily = inp.tables().daily.where(F.col("qty_ra") > 0)
    hit = daily.join(broadcast_if_small(closed.withColumnRenamed("date", "demand_date")),
                     ["plant", "demand_date"], "left_semi")
    return (hit.groupBy("run_type", "plant", "run_ts", "demand_date")
               .agg(F.count_distinct("carrier_run_id").alias("carriers"),
                    F.sum(F.col("qty_ra").cast("long")).alias("qty_ra")))


def demand_per_workday(spark, root):
    inp = Inputs(spark, root)
    by_week = W.workdays_by_week(W.factory_calendar(inp.calendar_lines))
    return A.demand_per_workday(M.mart_rows(inp.tables()), by_week)


def load_calendar_exports(spark, root):
    """Deliver both calendar tables as text exports, then load these into one stored day calendar."""
    inp = Inputs(spark, root)
    wh = _warehouse(spark, "load_calendar_exports")
    exports = {name: wh.table(f"exports/{name}") for name in (CALENDAR_LINES, PLANT_LINES)}
    for name, path in exports.items():
        FW.write_text_lines(inp.read(name), path)
    return J.load_calendar(spark, wh, exports[CALENDAR_LINES], exports[PLANT_LINES])


def demand_by_delivery_day(spark, root):
    inp = Inputs(spark, root)
    return W.demand_by_delivery_day(M.item_weeks(inp.tables()), inp.calendar_lines)


# ---------------------------------------------------------------- analysis

def demand_history(spark, root):
    """The change history of weekly item demand, stored as a table and read back."""
    tables, wh = Inputs(spark, root).tables(), _warehouse(spark, "demand_history")
    history = H.demand_history(M.item_weeks(tables), tables.headers)
    S.replace_table(spark, history, wh.demand_history)
    return S.read_current(spark, wh.demand_history, history.schema)


def plan_accuracy(spark, root):
    tables = Inputs(spark, root).tables()
    return H.plan_accuracy(M.item_weeks(tables), tables.headers)


def stock_projection(spark, root):
    return H.stock_projection(A.item_week_totals(all_runs_mart(spark, root)), OPENING_WEEK)


def receipt_matching(spark, root):
    return P.receipt_matching(A.item_week_totals(all_runs_mart(spark, root)))


def item_classes(spark, root):
    return P.item_classes(M.item_weeks(Inputs(spark, root).tables()))


def order_dates(spark, root):
    inp = Inputs(spark, root)
    return P.order_dates(inp.tables(), W.factory_calendar(inp.calendar_lines))


def plan_against_actuals(spark, root):
    inp = Inputs(spark, root)
    return P.plan_against_actuals(inp.tables(), inp.inventory)


def carrier_weekly_changes(spark, root):
    return P.carrier_weekly_changes(Inputs(spark, root).tables())


def run_to_run_deviation(spark, root):
    return A.run_to_run_deviation(M.mart_weekly_rows(Inputs(spark, root).tables()))


def plan_nervousness(spark, root):
    return A.plan_nervousness(run_to_run_deviation(spark, root))


def top_items_by_change(spark, root):
    return A.top_items_by_change(run_to_run_deviation(spark, root))


def scenario_gap(spark, root):
    return A.scenario_gap(M.mart_weekly_rows(Inputs(spark, root).tables()))


def running_weekly_cumulative(spark, root):
    return A.running_weekly_cumulative(all_runs_mart(spark, root))


def monthly_demand(spark, root):
    return A.monthly_demand(Inputs(spark, root).tables())


def demand_class_mix(spark, root):
    return A.demand_class_mix(M.weekly_demand(Inputs(spark, root).tables()))


def customer_weekly_demand(spark, root):
    return A.customer_weekly_demand(M.weekly_detail(Inputs(spark, root).tables()))


def top_parts_by_demand(spark, root):
    tables = Inputs(spark, root).tables()
    return A.top_parts_by_demand(M.weekly_demand(tables), RU.sy_runs(tables.headers))


def new_and_dropped_carriers(spark, root):
    return A.new_and_dropped_carriers(Inputs(spark, root).tables())


def parameter_changes(spark, root):
    return A.parameter_changes(Inputs(spark, root).tables())


def conflicting_parameters(spark, root):
    return A.conflicting_parameters(Inputs(spark, root).tables())


def demand_as_of(spark, root, as_of=None):
    """Weekly demand valid at ``as_of``; defaults to midnight of the latest landing day."""
    inp = Inputs(spark, root)
    as_of = as_of or dt.datetime.combine(inp.last_load_day(), dt.time())
    tables = inp.tables()
    return A.demand_as_of(M.mart_rows(tables), RU.sy_runs(tables.headers), as_of)


def approx_distinct_carriers(spark, root):
    return AP.approx_distinct_carriers(Inputs(spark, root).tables().headers)


def approx_weekly_quantiles(spark, root):
    return AP.approx_weekly_quantiles(A.item_week_totals(all_runs_mart(spark, root)))


def approx_top_parts(spark, root):
    return AP.approx_top_parts(M.weekly_demand(Inputs(spark, root).tables()))



# ---------------------------------------------------------------- streams


# ---------------------------------------------------------------- learning

def forecast_sy_demand(spark, root):
    return L.forecast_sy_demand(M.mart_weekly_rows(Inputs(spark, root).tables()))


def carrier_dropout_risk(spark, root):
    tables = Inputs(spark, root).tables()
    return L.carrier_dropout_risk(tables, M.weekly_demand(tables))
