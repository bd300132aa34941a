"""The Merkle manifest against a plain loop over small trees."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillflow.llm import manifest
from tillflow.llm.manifest import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, at int, path string"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(leaves, fanout):
    """The root, and for each leaf the text of its siblings at every level."""
    paths, held = ["" for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + fanout, len(leaves))) for i in range(0, len(leaves), fanout)]
        for run in runs:
            for node in run:
                for i in held[node]:
                    paths[i] += "".join(leaves[k] for k in run if k != node)
        held = [[i for k in run for i in held[k]] for run in runs]
        leaves = [digest(*(leaves[k] for k in run)) for run in runs]
    return leaves[0], paths


def expected(rows, fanout):
    order = lambda v: (v is not None, v if v is not None else 0)
    groups = {}
    for row in sorted(rows, key=lambda r: (order(r[0]), leaf(r))):
        groups.setdefault(row[2], []).append(leaf(row))
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    subtrees = [tree(groups[g], fanout) for g in langs]
    root, above = tree([r for r, _ in subtrees], fanout)
    return sorted((x, sub, root, digest(p + top)) for g, (sub, paths), top in zip(langs, subtrees, above)
                  for x, p in zip(groups[g], paths))


@pytest.mark.parametrize("fanout,block", [(2, 4096), (2, 4), (3, 9)])
def test_manifest_equals_plain_trees(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_ROWS", block)
    rows = [(i, f"s{i % 3}", ["en", "é", "z"][i % 5 % 3], i, f"text {i} ✓", 1, "x") for i in range(37)]
    rows += [(50, None, None, None, None, None, None), (51, "", "", 0, "", 0, ""), (51, "", "", 0, "", 0, ""),
             (None, "s", "en", 1, "no id", 0, ""), (3, "s", "en", 1, "id again", 0, ""), (60, "s", "one", 1, "long " * 100000, 0, "")]
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), fanout=fanout).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows, fanout)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_altered_rows_do_not_verify(spark):
    rows = spark.createDataFrame([(i, "s", "en", i if i % 4 else None, "t", 0, "") for i in range(11)], SCHEMA)
    came = rows.withColumn("came", F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    got = {r.doc_id: r.verified for r in merkle_manifest(came, received={"n_chars": "came"}).collect()}
    assert got == {i: i % 3 != 0 or i % 4 == 0 for i in range(11)}


def test_small_tables(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
    one = merkle_manifest(spark.createDataFrame([(1, "s", "en", 1, "t", 0, "")], SCHEMA)).collect()
    assert [(r.leaf == r.subroot == r.root, r.proof_sha256, r.path) for r in one] == [(True, digest(), [])]
