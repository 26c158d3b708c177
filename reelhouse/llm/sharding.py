"""Place rows on shards through a permutation-filled lookup table.

Every shard prefers the table's slots in an order of its own: a start and a
step derived from the shard's name.  Shards take turns, each claiming the next
free slot of its order, until the table is full.  A row hashes to a slot and
goes to the shard that owns it.  Shards thus own equal shares of the slots (to
within one), and adding or removing a shard moves few other slots.

The table size is a prime, so every step visits all slots.  It is a parameter
of the layout, not of the data: the table has ``slots`` rows however large the
input is, which is why it may be broadcast.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = 64
SLOTS = 65537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The owning shard's index for every slot."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and no more than there are slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    digests = [sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    free = slots
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    rows = [(slot, owner, shards[owner]) for slot, owner in enumerate(fill_table(shards, slots))]
    return spark.createDataFrame(rows, "slot long, shard int, shard_name string")


def assign_shards(df: DataFrame, keys: list[str], shards: list[str] | None = None,
                  slots: int = SLOTS) -> DataFrame:
    """``df`` plus ``slot``, ``shard`` and ``shard_name``, without a shuffle.

    ``keys`` decide the place: rows equal in all of them share a shard, NULLs
    included.  To spread a key that holds a large share of the rows, name a
    second column that tells its rows apart.  An input column named like one of
    the three new ones is replaced.  An empty table gives an empty table.
    """
    names = shards or [f"shard-{n:05d}" for n in range(SHARDS)]
    table = lookup_table(df.sparkSession, names, slots)
    # The null flags keep (NULL, x) and (x, NULL) apart, as the hash skips NULLs.
    parts = [part for key in keys for part in (F.col(key), F.col(key).isNull())]
    keep = [c for c in df.columns if c not in table.columns]
    placed = df.select(F.struct(*keep).alias("row"), F.pmod(F.xxhash64(*parts), F.lit(slots)).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("row.*", "slot", "shard", "shard_name")
