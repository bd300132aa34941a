"""Even and stable placement of rows on shards through a permutation-filled lookup table.

The shards take turns claiming slots of a table of prime size, each walking the
slots in an order of its own.  Shares differ by one slot at most, and when a shard
joins or leaves nearly all other slots keep their shard.  A row's slot is a hash of
its key, so placing it is one lookup in a table whose size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, functions as F

SLOTS = 65537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` must be prime and at least the number of shards."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("give different shard names, at most one a slot")
    if any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} is not prime")
    walk = []
    for name in shards:
        seed = blake2b(name.encode(), digest_size=16).digest()
        walk.append((int.from_bytes(seed[:8]) % slots, int.from_bytes(seed[8:]) % (slots - 1) + 1))
    turn = sorted(range(len(shards)), key=lambda i: shards[i])
    at, owner, free = [w[0] for w in walk], [-1] * slots, slots
    while free:
        for i in turn[:free]:
            while owner[at[i]] >= 0:
                at[i] = (at[i] + walk[i][1]) % slots
            owner[at[i]] = i
            free -= 1
    return owner


def place_on_shards(rows: DataFrame, key: str, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``rows`` with a last column: the name of the shard that the row's ``key`` belongs to.

    Equal keys share a shard, and so do all null keys.  The column is called
    ``shard``, with underscores added while ``rows`` has a column of that name.
    """
    taken = {c.lower() for c in rows.columns}
    free = (f"{n}{'_' * i}" for i in range(len(taken) + 2) for n in ["shard"])
    name = next(n for n in free if n not in taken)
    slot = next(n for i in range(len(taken) + 2) if (n := "slot" + "_" * i) not in taken)
    table = rows.sparkSession.createDataFrame(
        [(i, shards[s]) for i, s in enumerate(slot_table(shards, slots))], f"{slot} int, {name} string")
    return (rows.withColumn(slot, F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)).cast("int"))
            .join(F.broadcast(table), slot).select(*(F.col(f"`{c}`") for c in rows.columns), name))


def write_shards(rows: DataFrame, key: str, path: str, shards: Sequence[str] = SHARDS) -> None:
    """Write each shard to its own folder of ``path``; a large shard spreads over several files."""
    placed = place_on_shards(rows, key, shards)
    placed.write.partitionBy(placed.columns[-1]).parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents, whole, each with its shard by its id."""
    return place_on_shards(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
