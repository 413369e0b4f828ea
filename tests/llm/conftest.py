"""The Spark session and tables for tests of the text operators."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_root() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")


@pytest.fixture(scope="session")
def small_root() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up documents: nulls, repeated rows and ids, short and long texts, and columns named like the library's own."""
    rows = [
        (1, None, "en", "a"), (1, None, "en", "a"), (2, "", None, None), (3, " \n\t", "en", "a"), (None, "no id here at all", "en", "b"),
        (4, "one", "en", "a"), (5, "é 漢字 😀 \x1c\x00 ½", "xx", "b"), (6, "word " * 30_000, "en", "a"), (7, "a" * 5_000, "en", "a"),
        (8, "the same text twice over, long enough for shingles", "en", "a"), (8, "the same text twice over, long enough for shingles", "en", "a"),
        (8, "the same id with another text", "de", "a"),
    ]
    extra = ", ".join(f"{c} int" for c in ("text_key", "root", "hit", "first", "language_score", "clean", "held_out"))
    return spark.createDataFrame([(*r, *[0] * 7) for r in rows], f"doc_id long, text string, lang string, source string, {extra}")


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
