"""Table layouts, column lists and the planning constants of the demand mart."""

from __future__ import annotations

from pyspark.sql import types as T

# Days of demand in one planning record, and width of one quantity field.
HORIZON_DAYS = 217
FIELD_WIDTH = 7
# A day slot holds four fields: RA, EP, ZP8, WE.
MEASURES = ("ra", "ep", "zp8", "we")
SLOT_WIDTH = FIELD_WIDTH * len(MEASURES)
PAYLOAD_LENGTH = HORIZON_DAYS * SLOT_WIDTH  # 6,076 characters

RUN_TYPES = ("SY", "B2", "B3")
WEEKLY_RUN = "SY"

# Carrier identity, in the order the carrier key joins them.
IDENTITY = ("plant", "usage", "part_no", "zp8_plant", "customer_plant", "customer", "demand_class")

# The 17 planning parameters, in run-header order.
PARAMS = (
    "start_date", "run_flag", "week_index",
    "lead_inspection", "lead_operation", "lead_safety", "lead_ra",
    "min_days", "min_qty", "max_days",
    "qty_flag", "smm", "sve", "sva", "me", "be", "tol",
)
OPAQUE_PARAMS = ("run_flag", "week_index", "qty_flag", "smm", "sve", "sva", "me", "be", "tol")
LEAD_TIMES = ("lead_inspection", "lead_operation", "lead_safety", "lead_ra")
LIMITS = ("min_days", "min_qty", "max_days")
CUMULATIVES = ("cum_ra", "cum_ep", "cum_zp8", "cum_we")
QUANTITIES = tuple(f"qty_{m}" for m in MEASURES)
TOTALS = tuple(f"total_{m}" for m in MEASURES)

LOAD_COLUMNS = ("etl_year", "etl_month", "etl_day", "etl_time")

TYPED_COLUMNS = (
    "plant", "usage", "part_no", "zp8_plant", "customer_plant", "customer", "demand_class",
    "run_type", "run_stamp", "run_ts", "start_date", "run_flag", "week_index",
    *LEAD_TIMES, *LIMITS, "qty_flag", "smm", "sve", "sva", "me", "be", "tol",
    *CUMULATIVES, "carrier_id", "carrier_run_id", "item_id", "payload", *LOAD_COLUMNS,
)

HEADER_COLUMNS = (
    "carrier_id", "carrier_run_id", "run_type", "run_stamp", "run_ts", "plant",
    *PARAMS, *CUMULATIVES,
)

DAILY_COLUMNS = (
    "carrier_run_id", "daily_id", "run_type", "run_stamp", "run_ts", "plant",
    "demand_date", *QUANTITIES,
)

# The daily quantities of a record before they are unpacked.
PACKED_COLUMNS = ("carrier_run_id", "run_type", "run_stamp", "run_ts", "plant", "start_date", "payload")

CARRIER_COLUMNS = (*IDENTITY, "carrier_id", "run_ts")

# Partition columns of the stored run headers and daily quantities.
RUN_PARTITION = ("run_type", "run_stamp", "plant")
# Partition columns of the stored mart.
MART_PARTITION = ("plant", "run_stamp")

# Demand-class groups of the mart's class split (trimmed class codes).
CLASS_GROUPS = {
    "zp8_preseries": ("VS",),
    "zp8_ot": ("OT",),
    "zp8_ckd": ("CKD",),
    "zp8_scrap": ("ZM52", "ZM72"),
    "zp8_replacement": ("ZM54", "ZM74"),
}
# Special classes: every class of a class group. Scenario comparisons leave them out.
SPECIAL_CLASSES = ("VS", "OT", "CKD", "ZM52", "ZM72", "ZM54", "ZM74")

# Comparison measures: (output column, run type compared with, measure, special classes excluded).
COMPARISONS = (
    ("zp8_previous_run", "SY", "zp8", False),
    ("qty_b3", "B3", "ra", True),
    ("qty_b2", "B2", "zp8", True),
)
SIDE_MEASURES = (*CLASS_GROUPS, *(c[0] for c in COMPARISONS))

MART_KEY = ("item_id", "run_stamp", "run_ts", "plant", "usage", "part_no", *PARAMS, "week")
MART_COLUMNS = (*MART_KEY, *TOTALS, *SIDE_MEASURES)

# Fixed-width text layouts: (name, 1-based start, length).
PLANT_REFERENCE_LAYOUT = (
    ("card_type", 1, 2), ("description", 4, 30), ("source_plant", 35, 2), ("tma", 38, 4),
    ("planning_plant", 43, 2), ("pr_number", 46, 15), ("order_type", 62, 2),
    ("demand_plant", 65, 2), ("usage", 68, 1), ("calendar_plant", 71, 3),
    ("segment", 74, 2), ("group_code", 77, 2),
)
CALENDAR_LAYOUT = (
    ("plant", 1, 2), ("date", 4, 10), ("day_of_year", 15, 3), ("week_of_year", 19, 2),
    ("day_of_week", 22, 2), ("period", 25, 2), ("workday_of_period", 28, 2),
    ("week_of_period", 31, 2), ("workday_of_week", 34, 1), ("tma", 38, 3),
    ("shifts", 45, 2), ("early_shift", 48, 2), ("late_shift", 51, 2), ("night_shift", 54, 2),
    ("delivery_day", 57, 1), ("period_year", 61, 2),
)
CALENDAR_LINE_LENGTH = 62

# Last day of a version that is still current in a versioned dimension.
CURRENT_VALID_TO = "9999-12-31"


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_S, _I, _D, _TS, _DT, _L = (
    T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType(), T.DateType(), T.LongType()
)

_TYPES = {
    **{c: _S for c in (*IDENTITY, "run_type", "run_stamp", *OPAQUE_PARAMS, "carrier_id",
                       "carrier_run_id", "item_id", "daily_id", "payload", "etl_time", "week")},
    "run_ts": _TS, "start_date": _DT, "demand_date": _DT,
    **{c: _D for c in LEAD_TIMES}, **{c: _I for c in (*LIMITS, *CUMULATIVES, *QUANTITIES)},
    **{c: _I for c in ("etl_year", "etl_month", "etl_day")},
    **{c: _L for c in (*TOTALS, *SIDE_MEASURES)},
}

CARRIER_SCHEMA = _struct([(c, _TYPES[c]) for c in CARRIER_COLUMNS])
HEADER_SCHEMA = _struct([(c, _TYPES[c]) for c in HEADER_COLUMNS])
DAILY_SCHEMA = _struct([(c, _TYPES[c]) for c in DAILY_COLUMNS])
PACKED_SCHEMA = _struct([(c, _TYPES[c]) for c in PACKED_COLUMNS])
MART_SCHEMA = _struct([(c, _TYPES[c]) for c in MART_COLUMNS])
PARAMETER_SET_SCHEMA = _struct([("set_id", _L), *((c, _TYPES[c]) for c in PARAMS)])
MART_LOADS_SCHEMA = _struct([("plant", _S), ("run_stamp", _S), ("run_ts", _TS), ("loaded_at", _TS)])
# The load log with the folder that holds a run's rows; NULL for a run that another system has loaded.
MART_LOG_SCHEMA = _struct([*((f.name, f.dataType) for f in MART_LOADS_SCHEMA.fields), ("batch", _S)])
PARTITION_LOG_SCHEMA = _struct([("run_type", _S), ("run_stamp", _S), ("plant", _S), ("load_date", _DT), ("load_ts", _TS)])
APPLIED_LOADS_SCHEMA = _struct([("load_date", _DT), ("etl_time", _S), ("records", _L)])
LOAD_REPORT_SCHEMA = _struct([
    ("run_type", _S), ("run_stamp", _S), ("plant", _S), ("run_ts", _TS), ("load_date", _DT),
    ("records", _L), ("carriers", _L), ("daily_rows", _L),
    ("qty_ra", _L), ("qty_ep", _L), ("qty_zp8", _L), ("qty_we", _L),
])
