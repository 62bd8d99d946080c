"""Place documents on shards through a lookup table that hardly changes when shards do.

Every shard has its own order of preference over the slots of a table of prime size. The
shards take turns, each claiming the first slot it prefers that is still free, until the
table is full. So all shards hold equally many slots but for one, and when a shard is
added or removed few slots change hands. A document's slot is a hash of its id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537
SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot the place of its shard in ``shards``; ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    draws = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    place = [int.from_bytes(draw[:8]) % slots for draw in draws]
    step = [int.from_bytes(draw[8:]) % (slots - 1) + 1 for draw in draws]
    table, taken = np.full(slots, -1), 0
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            taken += 1
            if taken == slots:
                return table


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``slot`` and ``shard`` of every row of ``docs``.

    The table has ``slots`` short rows whatever the documents, so it is sent to every task
    and no document moves. Equal ids get equal shards; rows without an id share one slot.
    """
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, slots).tolist())], "slot long, shard string"
    )
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")
    return docs.select("doc_id", slot).join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")
