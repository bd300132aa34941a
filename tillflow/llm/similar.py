"""Near-duplicate documents: an exact Jaccard join on word shingles.

Every document is the set of hashes of its runs of five words.  Hash order is the
global order of the shingles, and the join cuts it into fragments twice:

* **To find pairs.**  Two sets of at most ``h`` shingles that reach the
  similarity differ in at most ``d = 2h(1-s)/(1+s)`` shingles, so of more than
  ``d`` fragments at least one holds the same shingles in both.  A hash of each
  fragment's shingles is therefore a key on which every linked pair meets.  A
  key covers a handful of shingles from all over a text, so a passage or a line
  that many texts share brings no pairs together.
* **To count overlaps.**  Each candidate pair's overlap is counted fragment by
  fragment and the partial counts are summed per pair.

A set is known by the sum of its shingle hashes, so equal sets are one node from the
start, whatever ids their documents have.  Two different sets share a sum by chance
once in 2^64 pairs, as two shingles share a hash.

Large groups of copies never expand into all their pairs.  Every member of a key's group is compared with the group's smallest
member only, and the links found are joined into components.  What is left are
members of one group in different components; these are compared with each other
in blocks of bounded size, behind a bitmap bound that rules out nearly all pairs.  In large
groups only the likeliest pair of each component is tried first, which joins most near
copies; then all pairs that are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillflow.llm.tables import connected_components, forget, split_by_keys, stored
from tillflow.llm.text import mix, shingle_sets

PERCENT = 80
SMALL = 20          # sets below this size meet on single shingles
STEP = 1.5          # ratio of the size classes
FRAGMENTS = 8       # fragments in which overlaps are counted
BLOCK = 2048        # members of one group that a task compares at once
LARGE = 64          # members from which on a group tries its likeliest pairs first


def _least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` must share with any set it links to."""
    return -(-n * percent // 100)


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of a sorted shingle set; two sets that link have at least one in common.

    A set belongs to the class of its size, and also to the next one when a
    partner could be that large.  If so many fragments are empty that the equal
    one might be empty too, the set's smallest shingles serve as further keys:
    too few of them can be missing from a partner for all of them to be.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.uint64)
    prefix = shingles[:n - _least_overlap(n, percent) + 1]
    keys = []
    if n < SMALL * 100 / percent:
        keys.append(mix(prefix))
    level, top = 0, float(SMALL)
    while top * percent <= n * 100:
        level, top = level + 1, top * STEP
        if n >= top:
            continue
        differ = int(2 * top * (100 - percent) / (100 + percent))
        count = int(differ * 1.12) + 3
        fragment = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], fragment[1:] != fragment[:-1])))
        salt = np.uint64(level << 32)
        keys.append(mix(np.add.reduceat(mix(shingles), first) + mix(fragment[first] + salt)))
        if len(first) <= differ:
            keys.append(mix(prefix ^ mix(np.full(1, salt + np.uint64(1)))))
    return np.concatenate(keys)


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bitmap of at least two bits a shingle, each the parity of the shingles that fall on it."""
    size = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    hit = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(hit.astype(np.uint8), bitorder="little").tobytes()


def _folded(bits: bytes, words: int) -> np.ndarray:
    out = np.frombuffer(bits, np.uint64)
    while len(out) > words:
        half = len(out) // 2
        out = out[:half] ^ out[half:]
    return out


def _may_link(n: np.ndarray, m: int, unequal: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` shingles differing in at least ``unequal`` of them can link."""
    total = n + m
    return ((100 + percent) * unequal <= (100 - percent) * total) & (percent * np.maximum(n, m) <= 100 * np.minimum(n, m))


def _node(shingles: np.ndarray) -> int:
    """The number by which a shingle set is known."""
    return int(shingles.sum(dtype=np.uint64).view(np.int64))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), _node(s), parity_bits(s)) for s in shingle_sets(batch.column(1))]
        n, node, bits = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(bits, pa.binary())],
            ["doc_id", "text_hash", "n_shingles", "node", "bits"])


def _keyed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()      # a copy within the same split adds nothing
        for batch in batches:
            nodes, keys = [], []
            for s in shingle_sets(batch.column(0)):
                node = _node(s)
                if node not in seen:
                    seen.add(node)
                    keys.append(signatures(s, percent))
                    nodes.append(np.full(len(keys[-1]), node, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["key", "node"])
    return run


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in shingle_sets(batch.column(0)):
            cuts = np.searchsorted(s >> np.uint64(61), np.arange(FRAGMENTS + 1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(FRAGMENTS, _node(s), np.int64)), pa.array(np.arange(FRAGMENTS, dtype=np.int32)),
                 pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(s.view(np.int64)))],
                ["node", "fragment", "shingles"])


def _bounded_pairs(percent: int):
    """Keep the pairs whose bitmaps leave room for the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = (batch.column(k).to_numpy() for k in (2, 3))
            unequal = np.empty(len(n), np.int64)
            for i, (x, y) in enumerate(zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())):
                words = min(len(x), len(y)) // 8
                unequal[i] = np.bitwise_count(_folded(x, words) ^ _folded(y, words)).sum()
            keep = _may_link(n, m, unequal, percent)
            yield batch.select([0, 1]).filter(pa.array(keep))
    return run


def _across(percent: int, likeliest: bool):
    """Pairs of different components within each group, or only the likeliest of each component; rows come sorted by group."""
    def pairs(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(rows)
        node, n, comp, half = (group[k].to_numpy() for k in ("node", "n_shingles", "component", "half"))
        if len(node) < 2 or (comp == comp[0]).all():
            return
        maps = group["bits"].to_pylist()
        words = min(map(len, maps)) // 8
        flat = np.stack([_folded(x, words) for x in maps])
        left, right = [], []
        best: dict[int, tuple[float, int, int]] = {}
        for i in range(len(node)):
            unequal = np.bitwise_count(flat ^ flat[i]).sum(axis=1, dtype=np.int64)
            hit = _may_link(n, n[i], unequal, percent) & (comp != comp[i])
            if half.any():
                hit &= half != half[i]
            if likeliest:
                if hit.any():
                    apart = np.where(hit, unequal / (n + n[i]), np.inf)
                    k = int(apart.argmin())
                    pair = float(apart[k]), int(min(node[i], node[k])), int(max(node[i], node[k]))
                    best[int(comp[i])] = min(pair, best.get(int(comp[i]), pair))
                continue
            hit &= node > node[i]
            right.append(node[hit])
            left.append(np.full(len(right[-1]), node[i]))
        if likeliest:
            left, right = ([np.array([pair[k] for pair in best.values()], np.int64)] for k in (1, 2))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            group = np.stack([batch.column(k).to_numpy() for k in range(3)])
            cuts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                now = tuple(group[:, a].tolist()) if b > a else last
                if now != last and held:
                    yield from pairs(held)
                    held = []
                last = now
                held.append(batch.slice(a, b - a))
        if held:
            yield from pairs(held)
    return run


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the similarity: partial overlaps per fragment, summed per pair."""
    sides = [sets.select(F.col("node").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("bits").alias(f"bits_{k}"))
             for k in "ab"]
    pairs = stored(pairs.join(sides[0], "a").join(sides[1], "b")
                   .select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
                   .mapInArrow(_bounded_pairs(percent), "a long, b long"), "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    one_text = stored(sets.join(nodes, "node", "left_semi").select("text.*"), "texts")      # one document of each set
    key = ["doc_id", "text_hash"]
    segments = stored(split_by_keys(docs, one_text, key)[0].join(one_text, key, "left_semi").dropDuplicates(key)
                      .select("text").mapInArrow(_segments, "node long, fragment int, shingles array<long>"), "segments")
    one, two = (segments.select(F.col("node").alias(k), "fragment", F.col("shingles").alias(f"of_{k}")) for k in "ab")
    overlap = (pairs.join(one, "a").join(two, ["b", "fragment"])
               .groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("shared")))
    sizes = [x.drop(f"bits_{k}") for x, k in zip(sides, "ab")]
    links = stored(overlap.join(sizes[0], "a").join(sizes[1], "b")
                   .where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"), "links")
    forget(pairs, one_text, segments)
    return links


def _linked_sets(documents: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each row's set, the distinct sets with their first document, and the links between sets."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    made = stored(docs.mapInArrow(_summaries, "doc_id long, text_hash long, n_shingles long, node long, bits binary"), "sets")
    known = made.where("doc_id is not null and n_shingles > 0")
    sets = stored(known.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("text"),
                                            F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits")), "distinct-sets")

    by_key = Window.partitionBy("key")
    groups = stored(docs.where("doc_id is not null").select("text").mapInArrow(_keyed(percent), "key long, node long")
                    .select("key", "node", F.min("node").over(by_key).alias("least"), F.max("node").over(by_key).alias("most"))
                    .where("least < most").select("key", "node").distinct(), "groups")
    centre = groups.groupBy("key").agg(F.min("node").alias("a"), F.count("*").alias("members")).where("members > 1")
    stars = groups.join(centre, "key").select("a", F.col("node").alias("b")).where("a < b").distinct()
    links = _links(stars, docs, sets, percent)

    tried = stars
    for likeliest in (True, False):
        rest = stored(_unjoined(groups, centre.where(F.col("members") > (LARGE if likeliest else 2)), sets, links, percent, likeliest), "rest")
        links = stored(links.unionByName(_links(rest.join(tried, ["a", "b"], "left_anti"), docs, sets, percent)), "links-so-far")
        tried = tried.unionByName(rest)
    return made, sets, links


def _unjoined(groups: DataFrame, centre: DataFrame, sets: DataFrame, links: DataFrame, percent: int, likeliest: bool) -> DataFrame:
    """Pairs within a key's group that ``links`` do not join yet and that may link."""
    component = connected_components(links)
    placed = (groups.join(centre.select("key", "members"), "key").join(component, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    blocks = (placed.join(mixed.select("key"), "key").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("half"), "node", "component")
              .join(sets.select("node", "n_shingles", "bits"), "node")
              .select("key", "i", "j", "half", "node", "component", "n_shingles", "bits"))
    return (blocks.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(_across(percent, likeliest), "a long, b long").distinct())


def _first_of_linked(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The ``node`` of every set with the ``first`` document (``doc_id``, ``text_hash``) that links lead to."""
    own = sets.select("node", "text")
    linked = connected_components(links).join(own, "node")
    least = linked.groupBy("component").agg(F.min("text").alias("first"))
    return (own.join(linked.join(least, "component").select("node", "first"), "node", "left")
            .select("node", F.coalesce("first", "text").alias("first")))


def similar_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    and ``component_id``, the smallest ``doc_id`` that links lead to.  A null or
    wordless text has no shingles and stands alone; a text under five words is one
    shingle.  Rows that repeat a ``doc_id`` with other texts group with whatever
    any of them links to.  A row without a ``doc_id`` has no component.
    """
    made, sets, links = _linked_sets(documents, percent)
    member = made.where("doc_id is not null and n_shingles > 0").select("doc_id", "node").distinct()
    repeated = member.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("doc_id", "a")
    same_id = member.join(repeated, "doc_id").select("a", F.col("node").alias("b")).where("a < b")
    first = _first_of_linked(sets, links.unionByName(same_id))
    return (made.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node"))).join(first, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id")).alias("component_id")))


def without_similar(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one row of each group of near-duplicate texts, that with the smallest ``doc_id``.

    Texts are told apart by what they say, not by their ``doc_id``: of rows that share one,
    only those with a near-duplicate that stays are dropped.  Texts without words, and rows
    without a ``doc_id``, are all kept.  Columns stay as they are.
    """
    made, sets, links = _linked_sets(documents, percent)
    key = ["__doc_id", "__text_hash"]
    texts = (made.where("doc_id is not null and n_shingles > 0")
             .groupBy(F.col("doc_id").alias(key[0]), F.col("text_hash").alias(key[1])).agg(F.count("*").alias("rows")))
    kept = _first_of_linked(sets, links).select(F.col("first.doc_id").alias(key[0]), F.col("first.text_hash").alias(key[1])).distinct()
    dropped = stored(texts.join(kept, key, "left_anti").select(*key), "dropped")
    repeated = stored(texts.where("rows > 1").join(kept, key, "left_semi").select(*key), "repeated")
    named = documents.withColumns({key[0]: F.col("doc_id").cast("long"), key[1]: F.xxhash64("text")})
    some, others = split_by_keys(named, dropped.unionByName(repeated), key)
    rest = some.join(dropped, key, "left_anti")
    return (others.unionByName(rest.join(repeated, key, "left_anti"))
            .unionByName(rest.join(repeated, key, "left_semi").dropDuplicates(key)).drop(*key))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The groups of near-duplicate documents in ``<root>/documents.parquet``."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
