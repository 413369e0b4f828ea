"""Column expressions shared by every job.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats of the planning export.
STAMP_FORMAT = "ddMMyyyyHHmmss"
START_FORMAT = "ddMMyyyy"
CALENDAR_DATE_FORMAT = "dd.MM.yyyy"

# Week label of the opening-balance row; it sorts before every real ISO week.
OPENING_WEEK = "1900-01"

# Timestamp a plant without any mart load is compared against.
NO_MARK = "1900-01-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: str | Column, width: int = 2) -> Column:
    """Trim a code and left-pad it with '0' to ``width`` characters ('3' -> '03').

    Longer codes are kept whole: ``lpad`` alone would cut them.
    """
    t = F.trim(col(c))
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def parse_number(c: str | Column) -> Column:
    """Read a trimmed text as an int when it is an optional '-' and digits.

    '-000012' is -12; '000012-', '+12', '1.5', blanks and values beyond
    int range are NULL.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("int"))


def parse_wallclock(c: str | Column, fmt: str = STAMP_FORMAT) -> Column:
    """Parse a stamp as wall-clock ``timestamp_ntz``: no zone shift, NULL when invalid."""
    c = col(c)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def parse_date(c: str | Column, fmt: str) -> Column:
    """Parse a date by pattern, NULL when invalid."""
    return F.try_to_date(col(c), fmt)


def iso_week(d: str | Column) -> Column:
    """ISO week-based year and two-digit ISO week, e.g. 2021-01-03 -> '2020-53'.

    A NULL date gives ''.
    """
    d = col(d)
    return F.concat_ws(
        "-",
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def blank_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def join_key(*parts: str | Column) -> Column:
    """Pipe-join key parts; NULL parts become '' so every part keeps its position."""
    return F.concat_ws("|", *[blank_if_null(p) for p in parts])


def load_date(year: str = "etl_year", month: str = "etl_month", day: str = "etl_day") -> Column:
    """The landing day of a row, from its load partition columns."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def load_time(year: str = "etl_year", month: str = "etl_month", day: str = "etl_day",
              time: str = "etl_time") -> Column:
    """The landing moment of a row: load day plus ``HHmmss`` load time."""
    t = F.lpad(F.trim(F.col(time)), 6, "0")
    return F.try_make_timestamp_ntz(
        F.col(year), F.col(month), F.col(day),
        F.substring(t, 1, 2).try_cast("int"),
        F.substring(t, 3, 2).try_cast("int"),
        F.substring(t, 5, 2).try_cast("decimal(8,6)"),
    )
