"""Fixed-width text exports: the plant reference and the factory calendar.

A line is cut into fields by 1-based (start, length) in one projection. Fields
are not trimmed; a field past the end of a line is '' and one cut by the end
is shorter, which is how Spark's ``substring`` behaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.schemas import CALENDAR_LAYOUT, PLANT_REFERENCE_LAYOUT


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain text export as one ``line`` per row."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as plain UTF-8 text, one value per line."""
    lines.select("line").write.text(path)


def cut_fields(lines: DataFrame, layout, line_col: str = "line") -> DataFrame:
    """Cut each line into the fields of ``layout`` ((name, start, length), 1-based)."""
    line = F.col(line_col)
    return lines.select(*[F.substring(line, start, length).alias(name) for name, start, length in layout])


def plant_reference(lines: DataFrame) -> DataFrame:
    """The 12 raw fields of the plant reference export, one row per line."""
    return cut_fields(lines, PLANT_REFERENCE_LAYOUT)


def calendar_fields(lines: DataFrame) -> DataFrame:
    """The 16 raw fields of the factory calendar export, one row per line."""
    return cut_fields(lines, CALENDAR_LAYOUT)
