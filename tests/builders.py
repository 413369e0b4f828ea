"""Small landing records built by tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from demand_mart.schemas import HORIZON_DAYS

RECORD_FIELDS = (
    "plant", "usage", "part_no", "zp8_plant", "customer_plant", "customer", "demand_class", "run_type",
    "run_stamp", "start_date", "run_flag", "week_index", "lead_inspection", "lead_operation", "lead_safety",
    "lead_ra", "min_days", "min_qty", "max_days", "qty_flag", "smm", "sve", "sva", "me", "be", "tol",
    "cum_ra", "cum_ep", "cum_zp8", "cum_we", "payload", "filler",
)
RECORD_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in RECORD_FIELDS]
    + [T.StructField(n, T.IntegerType()) for n in ("etl_year", "etl_month", "etl_day")]
    + [T.StructField("etl_time", T.StringType())]
)
CARRIER_INPUT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ("carrier_id", "plant", "usage", "part_no", "zp8_plant", "customer_plant", "customer", "demand_class")]
    + [T.StructField("run_ts", T.TimestampNTZType())]
)


def field(v: int) -> str:
    return f"{v:07d}" if v >= 0 else "-" + f"{-v:06d}"


def payload(slots: dict[int, tuple[int, int, int, int]] | None = None) -> str:
    """A full 217-day payload; days not listed are zero."""
    slots = slots or {}
    return "".join("".join(field(v) for v in slots.get(i, (0, 0, 0, 0))) for i in range(HORIZON_DAYS))


def stamp(ts: dt.datetime) -> str:
    return ts.strftime("%d%m%Y%H%M%S")


def record(run_type="SY", run_ts=dt.datetime(2020, 12, 26, 2, 0), start=dt.date(2020, 12, 28),
           demand_class="A1  ", cums=(0, 0, 0, 0), slots=None, load=None, **over) -> dict:
    load = load or (run_ts + dt.timedelta(hours=5))
    row = {
        "plant": "08", "usage": "01", "part_no": " P100   ", "zp8_plant": "  ", "customer_plant": "08",
        "customer": "C01", "demand_class": demand_class, "run_type": run_type, "run_stamp": stamp(run_ts),
        "start_date": start.strftime("%d%m%Y"), "run_flag": "1", "week_index": "01",
        "lead_inspection": "010", "lead_operation": "020", "lead_safety": "005", "lead_ra": "025",
        "min_days": "002", "min_qty": "000010", "max_days": "009", "qty_flag": "S", "smm": "J", "sve": "00",
        "sva": "01", "me": "ST", "be": "E", "tol": "000",
        "cum_ra": f"{cums[0]:09d}", "cum_ep": f"{cums[1]:09d}", "cum_zp8": f"{cums[2]:09d}",
        "cum_we": f"{cums[3]:09d}", "payload": payload(slots), "filler": "    ",
        "etl_year": load.year, "etl_month": load.month, "etl_day": load.day, "etl_time": load.strftime("%H%M%S"),
    }
    row.update(over)
    return row


def records_frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RECORD_SCHEMA.fields) for r in rows], RECORD_SCHEMA)


def no_known_carriers(spark):
    return spark.createDataFrame([], CARRIER_INPUT_SCHEMA)
