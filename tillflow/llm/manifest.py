"""A Merkle manifest of a dataset: one digest vouches for all rows, and each row carries its proof.

Every row is hashed to a leaf.  The leaves of a group, in the order of their keys, are hashed
in runs of ``fanout`` until one digest is left, and the digests of the groups likewise.  A
level needs no join: the nodes below a block are rows of one window, where lag and lead at
the fixed distance of that level reach the other nodes of a run.  Columns that would reach
outside the run are masked, and the row of a run's first child hashes the parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tillflow.llm.tables import stored
from tillflow.operators.indexing import with_sequence

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_ROWS = 4096
NO_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (hex) of the values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _climbed(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with their ``path`` through the next ``levels`` levels; ``top`` is the last level's node, on its first row."""
    over = "OVER (PARTITION BY tree, block ORDER BY at"
    # A join before may have left each tree in one partition, which would do for the windows.
    rows = nodes.selectExpr("*", f"at div {fanout ** levels} AS block", "digest AS top").repartition("tree", "block")
    for level in range(levels):
        apart = fanout ** level
        slot = f"at div {apart} % {fanout}"
        left = [f"if({slot} >= {j}, lag(top, {j * apart}, '') {over}), '')" for j in range(fanout - 1, 0, -1)]
        right = [f"if({slot} + {j} < {fanout}, lead(top, {j * apart}, '') {over}), '')" for j in range(1, fanout)]
        siblings = f"struct(concat({', '.join(left)}) AS left, concat({', '.join(right)}) AS right)"
        rows = rows.selectExpr("*", f"if(count > {apart} AND top IS NOT NULL, {siblings}, NULL) AS step{level}")
        parent = f"CASE WHEN count <= {apart} THEN top WHEN {slot} = 0 THEN sha2(concat(top, step{level}.right), 256) END"
        rows = rows.selectExpr("* EXCEPT (top)", f"{parent} AS top")
    steps = ", ".join(f"last(step{level}, true) {over} ROWS UNBOUNDED PRECEDING)" for level in range(levels))
    return rows.selectExpr(*nodes.columns, "block", "top", f"array_compact(array({steps})) AS path")


def _rooted(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (``tree``, ``at`` from 0, ``count`` in the tree, ``digest``) with their ``path`` and ``root``."""
    most = nodes.agg(F.max("count")).first()[0] or 0
    if most <= 1:
        return nodes.withColumn("path", F.array().cast(NO_PATH)).withColumn("root", F.col("digest"))
    levels = 1
    while fanout ** levels < most and fanout ** (levels + 1) <= BLOCK_ROWS:
        levels += 1
    reach = fanout ** levels
    rows = stored(_climbed(nodes, fanout, levels), "merkle-levels")
    above = _rooted(rows.where(F.col("at") % reach == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("count") / reach).alias("count"), F.col("top").alias("digest")), fanout)
    return (rows.join(above.select("tree", F.col("at").alias("block"), F.col("path").alias("rest"), "root"), ["tree", "block"])
            .select(*nodes.columns, F.concat("path", "rest").alias("path"), "root"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    numbered, held = with_sequence(rows, order, "at", start=0)
    out = stored(numbered, "merkle-order")
    held.unpersist()
    return out


def merkle_manifest(rows: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, key: str = "doc_id", group: str = "lang",
                    received: Mapping[str, str] | None = None, fanout: int = 2) -> DataFrame:
    """The leaf, proof and roots of every row, and whether the row as received still gives the root.

    ``fields`` are hashed in that order.  ``received`` maps fields to the columns that hold
    them as they came in from elsewhere; without it, rows are checked as they are.  Returns
    the key and ``leaf``, ``subroot`` (of the row's group), ``root``, ``path`` (for each level
    the digests ``left`` and ``right`` of the node), ``proof_sha256`` (digest of all of them in
    order), ``folded_root`` and ``verified``.

    Groups are ordered by their text, null first, and rows by key, null first, then by leaf,
    so repeated keys and rows each keep a place of their own.  An empty table gives no rows.
    """
    came = dict(received or {})
    leaves = stored(rows.select(
        F.col(f"`{key}`").alias("key"), F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        leaf_digest([F.col(f"`{f}`") for f in fields]).alias("digest"),
        leaf_digest([F.col(f"`{came.get(f, f)}`") for f in fields]).alias("received")), "merkle-leaves")
    placed = _numbered(leaves, ["tree", "key", "digest", "received"])
    trees = placed.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("count"))
    nodes = placed.join(trees, "tree").withColumn("at", F.col("at") - F.col("first")).drop("first")
    below = _rooted(nodes, fanout)
    groups = _numbered(below.where("at = 0").select(F.col("tree").alias("group"), F.col("root").alias("digest")), ["group"])
    above = _rooted(groups.select("*", F.lit(groups.count()).alias("count"), F.lit("").alias("tree")), fanout)
    path = F.concat("path", "rest")
    return (below.withColumnRenamed("root", "subroot")
            .join(above.select(F.col("group").alias("tree"), F.col("path").alias("rest"), "root"), "tree")
            .select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", path.alias("path"), "received")
            .withColumn("proof_sha256", F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), ""), 256))
            .withColumn("folded_root", folded(F.col("received"), F.col("path")))
            .withColumn("verified", F.col("folded_root") == F.col("root")).drop("received"))
