"""Distributed sequence numbering equals a sorted enumeration."""

from __future__ import annotations

import random

from tillflow.operators.indexing import with_sequence


def test_sequence_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(f"file-{rnd.randrange(5)}", rnd.randrange(1000), rnd.randrange(3)) for _ in range(500)]
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "f string, line long, step int").repartition(7)
    numbered, handle = with_sequence(df, ["f", "line", "step"], "id", start=101)
    got = [(r["f"], r["line"], r["step"], r["id"]) for r in numbered.orderBy("id").collect()]
    handle.unpersist()
    want = [(f, line, step, 101 + i) for i, (f, line, step) in enumerate(sorted(rows))]
    assert got == want
