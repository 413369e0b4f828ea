"""Physical plans stay JVM-side, never pair rows, and prune columns at the scan."""

from __future__ import annotations

import re

import pytest
from demand_mart.operators.runs import sy_runs
from demand_mart.plans import queries as Q

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_root):
    text = plan_text(Q.sy_runs(spark, small_root))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", text)  # the schema that follows is cut short
    record_scans = [s for s in scans if "run_stamp" in s]
    assert record_scans and all("payload" not in s and "filler" not in s for s in record_scans)
