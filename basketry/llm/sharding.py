"""Shards of near equal bytes through a fixed set of virtual slots.

Records are hashed into thousands of slots once and for all.  A small table maps
slots to shards; rebalancing edits that table under a new version and moves
whole slots, so it never looks at single records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

N_SLOTS = 8192
MAP_SCHEMA = "version int, slot int, shard int"


def in_slots(records: DataFrame, key: str = "doc_id", text: str = "text", n_slots: int = N_SLOTS) -> DataFrame:
    """Add virtual_slot, by hash of ``key`` (of the text where the key is null), and size: UTF-8 bytes plus 8.

    Columns of ``records`` with these two names are replaced.  Equal texts get slots of
    their own keys, so copies spread over the shards.
    """
    slot = F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.col(text), F.lit(""))), F.lit(n_slots))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
    return records.withColumns({"virtual_slot": slot.cast("int"), "size": size})


def slot_loads(slotted: DataFrame) -> dict[int, int]:
    """Bytes in every used slot; as many entries as slots at most, whatever the number of records."""
    rows = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect()
    return {r["virtual_slot"]: r["size"] for r in rows}


def first_map(n_shards: int, n_slots: int = N_SLOTS) -> dict[int, int]:
    """Version 0: slots dealt to shards in turn."""
    return {slot: slot % n_shards for slot in range(n_slots)}


def rebalanced(slot_map: dict[int, int], loads: dict[int, int], n_shards: int) -> dict[int, int]:
    """Edit a slot map until no move or swap found between the fullest and emptiest shard evens them out.

    Slots of shards that no longer exist are placed first, the largest to the
    emptiest shard.  Then the fullest shard hands a slot to the emptiest one, or
    exchanges two, choosing what brings both closest to their mean.
    """
    members: dict[int, set[int]] = {shard: set() for shard in range(n_shards)}
    homeless = []
    for slot, shard in slot_map.items():
        (members[shard].add if shard in members else homeless.append)(slot)
    bytes_in = {shard: sum(loads.get(s, 0) for s in slots) for shard, slots in members.items()}
    emptiest = [(total, shard) for shard, total in bytes_in.items()]
    heapq.heapify(emptiest)
    for slot in sorted(homeless, key=lambda s: (-loads.get(s, 0), s)):
        total, shard = heapq.heappop(emptiest)
        members[shard].add(slot)
        bytes_in[shard] = total + loads.get(slot, 0)
        heapq.heappush(emptiest, (bytes_in[shard], shard))

    while True:
        full = max(bytes_in, key=lambda s: (bytes_in[s], s))
        low = min(bytes_in, key=lambda s: (bytes_in[s], s))
        gap = bytes_in[full] - bytes_in[low]
        shifts = _best_exchange(members[full], members[low], loads, gap)
        if shifts is None:
            break
        away, back, moved = shifts
        members[full].remove(away)
        members[low].add(away)
        if back is not None:
            members[low].remove(back)
            members[full].add(back)
        bytes_in[full] -= moved
        bytes_in[low] += moved
    return {slot: shard for shard, slots in members.items() for slot in slots}


def _best_exchange(full: set[int], low: set[int], loads: dict[int, int], gap: int) -> tuple[int, int | None, int] | None:
    """(slot to move, slot to take back or None, bytes moved) nearest to half the gap; None if nothing narrows it."""
    back = sorted((loads.get(s, 0), s) for s in low)
    choices = [(0, None), *back]
    best = None
    for away in sorted(full):
        size, lo, hi = loads.get(away, 0), 0, len(choices)
        while lo < hi:  # the first slot to take back that moves half the gap or less
            mid = (lo + hi) // 2
            lo, hi = (lo, mid) if size - choices[mid][0] <= gap / 2 else (mid + 1, hi)
        for i in (lo - 1, lo):
            if 0 <= i < len(choices):
                moved = size - choices[i][0]
                if 0 < moved < gap and (best is None or abs(2 * moved - gap) < abs(2 * best[2] - gap)):
                    best = (away, choices[i][1], moved)
    return best


def write_map(spark: SparkSession, path: str, version: int, slot_map: dict[int, int]) -> None:
    """Store a slot map as a new version beside the earlier ones."""
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path.rstrip('/')}/v{version:06d}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of a stored slot map."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path.rstrip('/')}/v{version:06d}")


def in_shards(slotted: DataFrame, slot_map: DataFrame, order: str = "doc_id") -> DataFrame:
    """Add shard and position, each record's gapless place in its shard from 0.

    Positions follow (virtual slot, ``order``).  Records are numbered inside
    their slot and start where the slots before it end, so no task sorts a shard.
    """
    counts = slotted.groupBy("virtual_slot").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slot: a fixed number, small enough to broadcast.
    starts = counts.join(slot_map.withColumnRenamed("slot", "virtual_slot"), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("virtual_slot").orderBy(order)
    numbered = slotted.withColumn("_at", F.row_number().over(within) - 1)
    placed = numbered.join(F.broadcast(starts), "virtual_slot")
    return placed.withColumn("position", (F.col("_start") + F.col("_at")).cast("long")).drop("_start", "_at")
