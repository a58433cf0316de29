"""Frequent itemsets by pattern growth: conditional baskets, dealt out by item.

Every basket is put in order from its most to its least frequent item.  The
conditional baskets of an item are what stands before it in the baskets that hold it,
so each frequent set is found exactly once, with its least frequent item.  The
conditional baskets of one item are independent of all others: one shuffle deals them
out, and a task then grows all sets of that item on its own.

A frequent item has many conditional baskets but few items before it, so equal ones
merge; a rare item has few baskets.  Where an item still has more than a task should
hold, its baskets are dealt out again by a second item, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from basketry.session import materialize

# Items that the conditional baskets of one task hold at most; about 100 MB while they are mined.
TASK_ITEMS = 4_000_000
# Found sets that a task gathers before it hands them on.
SETS_AT_ONCE = 50_000


def _conditional_parts(
    common: tuple[int, ...], items: np.ndarray, basket: np.ndarray, weights: np.ndarray, frequent: np.ndarray, least: int
) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]]:
    """The conditional baskets of every frequent item, made one item at a time."""
    kept = frequent[items]
    items, basket = items[kept], basket[kept]
    places = np.arange(len(items))
    first = np.maximum.accumulate(np.where(np.diff(basket, prepend=-1) > 0, places, 0))
    # The baskets of each item that hold another one before it, item by item.
    longer = np.flatnonzero(places > first)
    longer = longer[np.argsort(items[longer], kind="stable")]
    found = np.flatnonzero(frequent)
    bounds = np.searchsorted(items[longer], np.append(found, found[-1] + 1))
    for item, start, end in zip(found.tolist(), bounds[:-1], bounds[1:]):
        at = longer[start:end]
        own = weights[basket[at]]
        if own.sum() < least:
            continue
        lengths = at - first[at]
        ends = np.cumsum(lengths)
        before = np.arange(ends[-1]) + np.repeat(first[at] - ends + lengths, lengths)
        yield (*common, item), items[before], np.repeat(np.arange(len(at)), lengths), own


def grown_sets(
    items: np.ndarray, sizes: np.ndarray, weights: np.ndarray, least: int, room: int
) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray]]:
    """All sets of at most ``room`` items with a summed weight of ``least`` or more.

    ``items`` holds the baskets one after the other, each in ascending order, ``sizes``
    and ``weights`` belong to the baskets.  Yields a common part, the items that
    complete it to a frequent set each, and the supports of these sets.  The conditional
    baskets of one item only are held at each length.
    """
    waiting = [iter([((), items, np.repeat(np.arange(len(sizes)), sizes), weights)])]
    while waiting:
        part = next(waiting[-1], None)
        if part is None:
            waiting.pop()
            continue
        common, items, basket, weights = part
        support = np.bincount(items, weights[basket])
        frequent = support >= least
        found = np.flatnonzero(frequent)
        if not len(found):
            continue
        yield common, found, support[found].astype(np.int64)
        if len(found) > 1 and len(common) + 1 < room:
            waiting.append(_conditional_parts(common, items, basket, weights, frequent, least))


def _grow(group_cols: list[str], max_length: int, schema: StructType):
    """A function that mines the conditional baskets of one set of chosen items."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        lists = rows.column("basket").combine_chunks()
        codes = lists.flatten().dictionary_encode()
        names, items = codes.dictionary, codes.indices.to_numpy()
        sizes, weights = lists.value_lengths().to_numpy(), rows.column("weight").to_numpy()
        chosen = rows.column("chosen")[0].values
        # Items are numbered from the most frequent one; baskets are sorted by these numbers.
        by_support = np.argsort(-np.bincount(items, np.repeat(weights, sizes)), kind="stable")
        number = np.empty(len(names), np.int64)
        number[by_support] = np.arange(len(names))
        basket = np.repeat(np.arange(len(sizes)), sizes)
        numbered = number[items]
        numbered = numbered[np.lexsort((numbered, basket))]

        every = pa.concat_arrays([names.take(pa.array(by_support)), chosen])
        place = np.empty(len(every), np.int64)  # of each item in ascending order
        place[pc.sort_indices(every).to_numpy()] = np.arange(len(every))
        ascending = every.take(pc.sort_indices(every))
        fixed = np.arange(len(names), len(every))
        group = [(rows.column(c)[0].as_py(), rows.schema.field(c).type) for c in group_cols]
        least, room = rows.column("threshold")[0].as_py(), max_length - len(chosen)

        def batch(sets: list[np.ndarray], lengths: list[np.ndarray], supports: list[np.ndarray]) -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(offsets), ascending.take(pa.array(np.concatenate(sets))))
            same = [pa.array([value] * len(found), kind) for value, kind in group]
            return pa.RecordBatch.from_arrays([*same, found, pa.array(np.concatenate(supports))], names=schema.names)

        sets, lengths, supports, held = [], [], [], 0
        for common, last, support in grown_sets(numbered, sizes, weights, least, room):
            rest = np.concatenate([fixed, np.array(common, np.int64)])
            whole = np.column_stack([np.tile(rest, (len(last), 1)), last])
            sets.append(np.sort(place[whole], axis=1).ravel())
            lengths.append(np.full(len(last), whole.shape[1]))
            supports.append(support)
            held += len(last)
            if held >= SETS_AT_ONCE:
                yield batch(sets, lengths, supports)
                sets, lengths, supports, held = [], [], [], 0
        if held:
            yield batch(sets, lengths, supports)

    return grow


def _conditional(baskets: DataFrame, key: list[str]) -> DataFrame:
    """The conditional baskets of every item of ``basket``, added to ``chosen``; equal ones are merged."""
    rows = baskets.select(*key, "threshold", "weight", "chosen", "basket", F.posexplode("basket").alias("pos", "item"))
    shorter = rows.where("pos > 0").select(
        *key, "threshold", "weight", F.concat("chosen", F.array("item")).alias("chosen"),
        F.slice("basket", F.lit(1), F.col("pos")).alias("basket"),
    )
    return shorter.groupBy(*key, "threshold", "chosen", "basket").agg(F.sum("weight").alias("weight"))


def order_baskets(baskets: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """The frequent items (key..., item, support), and the baskets of these items only.

    ``basket`` holds the items of a basket from the most to the least frequent one.
    """
    numbered = baskets.withColumn("_basket", F.monotonically_increasing_id())
    tokens = numbered.select(*key, "_basket", "weight", "threshold", F.explode("items").alias("item"))
    singles = materialize(
        tokens.groupBy(*key, "threshold", "item").agg(F.sum("weight").cast("long").alias("support"))
        .where("support >= threshold")
        .drop("threshold")
    )
    placed = tokens.join(singles, [*key, "item"]).groupBy(*key, "_basket", "weight", "threshold").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("support")).alias("rare"), "item"))).alias("basket")
    )
    return singles, placed.select(*key, "weight", "threshold", F.col("basket.item").alias("basket"))


def grow_itemsets(
    baskets: DataFrame, max_length: int, group_cols: Sequence[str] = (), task_items: int = TASK_ITEMS
) -> DataFrame:
    """Every frequent itemset of ``baskets``: (group..., items ascending, support).

    ``baskets`` has ``items`` (distinct), ``weight`` and ``threshold``, which is the same
    in a whole group.  ``task_items`` bounds what one task mines; it changes the work,
    never the result.
    """
    key = list(group_cols)
    singles, placed = order_baskets(baskets, key)
    found = [singles.select(*key, F.array("item").alias("items"), "support")]
    if max_length == 1:
        return found[0]
    ordered = placed.withColumn("chosen", F.array().cast(baskets.schema["items"].dataType))
    schema = StructType([baskets.schema[c] for c in key])
    schema = schema.add("items", ArrayType(baskets.schema["items"].dataType.elementType)).add("support", LongType())
    grow = _grow(key, max_length, schema)

    waiting = materialize(_conditional(ordered, key))
    length = 1
    while True:
        loads = waiting.groupBy(*key, "chosen").agg(F.sum(F.size("basket")).alias("load"))
        heavy = materialize(loads.where(F.col("load") > task_items).drop("load"))
        if heavy.isEmpty():
            found.append(waiting.groupBy(*key, "chosen").applyInArrow(grow, schema))
            break
        light = waiting.join(heavy, [*key, "chosen"], "left_anti")
        found.append(light.groupBy(*key, "chosen").applyInArrow(grow, schema))
        split = waiting.join(heavy, [*key, "chosen"], "left_semi")
        items = split.select(*key, "chosen", "threshold", "weight", F.explode("basket").alias("item"))
        frequent = materialize(
            items.groupBy(*key, "chosen", "threshold", "item").agg(F.sum("weight").cast("long").alias("support"))
            .where("support >= threshold")
        )
        length += 1
        found.append(frequent.select(*key, F.sort_array(F.concat("chosen", F.array("item"))).alias("items"), "support"))
        if length == max_length:
            break
        waiting = materialize(
            _conditional(split, key).join(
                frequent.select(*key, F.concat("chosen", F.array("item")).alias("chosen")), [*key, "chosen"], "left_semi"
            )
        )
    return reduce(DataFrame.unionByName, found)
