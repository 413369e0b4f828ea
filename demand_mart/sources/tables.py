"""Input tables of the planning flow.

Every table is a Parquet dataset named ``<root>/<name>.parquet``. Reads are
lazy, so Spark prunes the columns and pushes filters down to each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demand_mart.sources.storage import write_partitions

PLAN_RECORDS = "plan_records"
KNOWN_CARRIERS = "known_carriers"
CALENDAR_LINES = "calendar_lines"
PLANT_LINES = "plant_lines"
INVENTORY_YEARS = "inventory_years"
MART_LOADS = "mart_loads"
LOAD_DAY = ("etl_year", "etl_month", "etl_day")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of ``root``."""
    return spark.read.parquet(table_path(root, name))


def store_landing(records: DataFrame, path: str) -> None:
    """Store landing records by load year, month and day; the days that ``records`` has replace those stored.

    All columns stay text as delivered. A busy day is written in several files.
    """
    write_partitions(records, path, LOAD_DAY)


def read_delivery(spark: SparkSession, path: str, schema: StructType, year: int | None = None,
                  month: int | None = None, day: int | None = None) -> DataFrame:
    """One delivery of a landing table: all rows of a load day, or of a month if no day is given.

    Without a year and month, the latest load day is read. Only the partitions
    asked for are listed in the scan. ``schema`` is that of the records, so
    codes keep their zeros and columns their order.
    """
    df = spark.read.schema(schema).parquet(path).select(*schema.names)
    if year is None or month is None:
        latest = df.agg(F.max(F.struct(*LOAD_DAY)).alias("d")).first()["d"]  # partition values only
        if latest is None:
            return df
        year, month, day = latest
    for name, value in zip(LOAD_DAY, (year, month, day), strict=True):
        if value is not None:
            df = df.where(F.col(name) == value)
    return df
