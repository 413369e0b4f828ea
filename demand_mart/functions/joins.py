"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_mart.sources.storage import shared_folder

# Row bound for small lookup sides (run lists, partition lists, calendars).
SMALL_ROWS = 500_000
# Packed records per task. Each unpacks to 217 days or about 32 weeks, which then fit the task's memory.
TASK_RECORDS = 8_000


def tasks_for(packed: DataFrame) -> int:
    """In how many tasks to unpack packed records, so that a task's work does not grow with the input.

    Sizes in bytes say little here: packed records shrink a lot in a shuffle.
    """
    n = packed.count()
    return max(2, n // TASK_RECORDS + 1, min(packed.sparkSession.sparkContext.defaultParallelism, n // 500))


def join_tasks_for(packed: DataFrame, tasks: int | None = None) -> int:
    """In how many tasks to deal both sides of a join; Spark would deal them once more if they were fewer than its own number.

    ``tasks`` is the result of :func:`tasks_for` where that is known, so that records aren't counted again.
    """
    return max(tasks or tasks_for(packed), int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def small_table(df: DataFrame) -> DataFrame:
    """Compute a small derived table (run lists, partition days) once, for the steps of one job.

    The rows are kept in the shared checkpoint folder, not in the session's
    cache. No later read can meet them, and they outlive a lost executor.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_broadcast(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Compute a small derived table once for one query, and mark it for broadcast when within bound."""
    df = small_table(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the side
    is returned unmarked, so Spark plans a shuffle join (and adaptive
    execution may still broadcast it when its measured size is small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
