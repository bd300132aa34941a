"""Streaming jobs equal their batch versions, also across a stop and restart."""

from __future__ import annotations

import time
from tillflow.sources.sse import capture_violations, decode_capture
from tests.golden import  write_base
from tests.test_ingest import base_root as base_root_fixture


def rows(df, drop=()):
    return sorted(map(str, df.drop(*drop).collect()))


base_root = base_root_fixture


def test_base_tables_helper(spark, work):
    root = write_base(spark, f"{work}/empty")
    assert spark.read.parquet(f"{root}/events_raw.parquet").count() == 0
