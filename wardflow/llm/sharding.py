"""Place rows on shards through a lookup table filled by shard preferences.

Each shard has its own order of preference over a prime number of slots (a start and a
step, both hashed from its name).  The shards take turns; each claims the first free
slot of its order, and a shard of weight 2 claims twice as often.  A row's key hashes to
a slot, so placement is one lookup in a table of fixed size, which is broadcast.  Shares
differ by at most one slot, and adding or removing a shard moves few other rows.

A null key hashes like any other value; repeated keys land together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import table_path

SLOTS = 65_537
SHARDS = 256


def _preference(name: str, slots: int) -> tuple[int, int]:
    digest = hashlib.sha256(name.encode()).digest()
    return (int.from_bytes(digest[:8], "big") % slots,
            int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)


def lookup_table(shards: Mapping[str, int], slots: int = SLOTS) -> list[str]:
    """The shard of every slot.  ``shards`` maps names to positive whole weights; ``slots`` is prime."""
    if not shards or sum(shards.values()) > slots or min(shards.values()) < 1:
        raise ValueError("need shards of positive weight, and no more turns than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    table: list[str | None] = [None] * slots
    next_slot = {name: _preference(name, slots) for name in sorted(shards)}
    left = slots
    while True:
        for name, (at, step) in next_slot.items():
            for _ in range(shards[name]):
                while table[at] is not None:
                    at = (at + step) % slots
                table[at] = name
                left -= 1
                if not left:
                    return table
            next_slot[name] = at, step


def place(df: DataFrame, key: str, shards: Mapping[str, int], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row (replacing columns of those names)."""
    names = lookup_table(shards, slots)
    table = df.sparkSession.createDataFrame(pa.table({"slot": pa.array(range(slots), pa.int64()), "shard": names}))
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots))
    return df.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot") \
        .select(*[c for c in df.columns if c not in ("slot", "shard")], "slot", "shard")


def run_shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with all its columns and its shard, among 256 equal shards."""
    shards = {f"shard-{i:05d}": 1 for i in range(SHARDS)}
    return place(spark.read.parquet(table_path(sf_dir, "documents")), "doc_id", shards)
