"""Candidate generation and the pair-hash filter.

Apriori's candidate step unites two frequent k-itemsets that share k - 1
items, then prunes every union that has an infrequent k-subset.  Both are
equi-joins on a "leave one item out" key, so Spark can hash-partition them; no
nested loop over pairs of itemsets is needed.  Where all sets have one known size, each
candidate is made once only and pruned without being taken apart.

Candidates are counted where the baskets of their last item are: baskets are dealt out
by item once (:func:`deal_baskets`), and each level's candidates follow them.

The pair-hash filter (Park, Chen and Yu, SIGMOD 1995) counts item pairs per
hash bucket first; a pair can only be frequent when its bucket is.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from basketry.operators.counting import k_subsets

# Baskets and candidates of one item that a task holds at most; those of a more popular item are dealt to several.
TASK_BASKETS = 400_000
TASK_SETS = 1_000_000
# Bytes of the tables that are compared at once inside a task.
BLOCK_BYTES = 1 << 26


def leave_one_out(itemsets: DataFrame, items: str = "items", keep: Sequence[str] = ()) -> DataFrame:
    """One row per itemset and position: ``rest`` (the set without it) and ``left_out``."""
    return itemsets.select(*keep, F.col(items).alias("_set"), F.posexplode(items).alias("_pos", "left_out")).select(
        *keep,
        F.col("_set").alias(items),
        F.filter("_set", lambda x, i: i != F.col("_pos")).alias("rest"),
        "left_out",
    )


def candidate_join(
    level: DataFrame, items: str = "items", group_cols: Sequence[str] = (), size: int | None = None
) -> DataFrame:
    """Distinct (k+1)-sets that are the union of two k-itemsets sharing k - 1 items.

    ``level`` holds sorted itemsets of one size k per group.  For k = 1 every
    two distinct items unite.  The join key is (group, rest): two itemsets meet
    exactly when they are equal apart from one item.

    ``size`` tells that the unions are pruned next and that ``level`` holds distinct sets of
    that size.  A union that survives is then made once, from the two sets that lack its
    first or its second item; other pairs of sets do not meet.  Few sets share all but their
    first item when items ascend from popular to rare ones, as first-seen ids mostly do.
    """
    group_cols = list(group_cols)
    if size is not None:
        rest = F.slice(items, 2, max(size - 1, 1)).alias("_rest")
        left = level.select(*group_cols, rest, F.col(items)[0].alias("_a"))
        right = level.select(*group_cols, rest, F.col(items)[0].alias("_b"))
        pairs = left.join(right, [*group_cols, "_rest"]).where(F.col("_a") < F.col("_b"))
        return pairs.select(*group_cols, F.concat(F.array("_a", "_b"), "_rest").alias(items))
    sides = leave_one_out(level.select(*group_cols, items).distinct(), items, keep=group_cols)
    left = sides.select(*group_cols, "rest", F.col("left_out").alias("_a"))
    right = sides.select(*group_cols, "rest", F.col("left_out").alias("_b"))
    pairs = left.join(right, [*group_cols, "rest"]).where(F.col("_a") < F.col("_b"))
    unions = pairs.select(*group_cols, F.sort_array(F.concat("rest", F.array("_a", "_b"))).alias(items))
    return unions.distinct()


def candidate_prune(
    candidates: DataFrame,
    level: DataFrame,
    items: str = "items",
    group_cols: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Keep the candidates whose every one-smaller subset is in ``level``.

    A candidate of k + 1 items has k + 1 such subsets; each is looked up with
    an equi-join, and the candidate survives when all k + 1 are found.  With ``size``, the
    size k of the sets that :func:`candidate_join` united, the two subsets it started from are
    known, and each further one is looked up only for the candidates still left.
    """
    group_cols = list(group_cols)
    if size is not None:
        known = level.select(*group_cols, F.col(items).alias("_part"))
        for place in range(3, size + 2):
            part = F.concat(F.slice(items, 1, place - 1), F.slice(items, place + 1, size + 1))
            candidates = candidates.withColumn("_part", part).join(known, [*group_cols, "_part"], "left_semi")
        return candidates.select(*group_cols, items)
    subsets = leave_one_out(candidates.select(*group_cols, items).distinct(), items, keep=group_cols)
    known = level.select(*group_cols, F.col(items).alias("rest")).distinct()
    found = subsets.join(known, [*group_cols, "rest"])
    counted = found.groupBy(*group_cols, items).agg(F.count(F.lit(1)).alias("_found"))
    return counted.where(F.col("_found") == F.size(items)).select(*group_cols, items)


def prefix_tables(candidates: DataFrame, size: int, items: str = "items", group_cols: Sequence[str] = ()) -> dict:
    """The distinct j-prefixes of the candidates, for j = 1 .. size - 1."""
    return {
        j: candidates.select(*group_cols, F.slice(items, 1, j).alias("items")).distinct()
        for j in range(1, size)
    }


def deal_baskets(
    baskets: DataFrame, items: str = "items", weight: str = "weight", group_cols: Sequence[str] = ()
) -> DataFrame:
    """What stands before each item in the sorted baskets: (group..., last, rest, weight), equal rows merged."""
    placed = baskets.select(*group_cols, F.col(items).alias("_basket"), weight, F.posexplode(items).alias("_pos", "last"))
    before = placed.where("_pos > 0").select(
        *group_cols, "last", F.slice("_basket", F.lit(1), F.col("_pos")).alias("rest"), F.col(weight).alias("weight")
    )
    return before.groupBy(*group_cols, "last", "rest").agg(F.sum("weight").cast("long").alias("weight"))


def set_weights(baskets: pa.Array, weights: np.ndarray, sets: pa.Array) -> np.ndarray:
    """The summed weight of the baskets that hold each set; all sets have the same size.

    Every item has a row of bits, one per basket, and so has every binary digit of the
    weights.  Baskets are ordered by weight, so the rows of higher digits are short.
    """
    codes = sets.flatten().dictionary_encode()
    names, wanted = codes.dictionary, codes.indices.to_numpy().reshape(len(sets), -1)
    item = pc.index_in(baskets.flatten(), value_set=names)
    basket = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())[item.is_valid().to_numpy(False)]
    item = item.drop_null().to_numpy()
    heaviest = np.argsort(-weights, kind="stable")
    place = np.empty(len(weights), np.int64)
    place[heaviest] = np.arange(len(weights))
    by_place = np.argsort(place[basket], kind="stable")
    item, basket, weights = item[by_place], place[basket][by_place], weights[heaviest]

    found = np.zeros(len(sets), np.int64)
    width = max(BLOCK_BYTES // len(names) // 64, 1) * 64
    for start in range(0, len(weights), width):
        own = weights[start:start + width]
        first, end = np.searchsorted(basket, [start, start + width])
        held = np.zeros((len(names), -(-len(own) // 64) * 64), bool)
        held[item[first:end], basket[first:end] - start] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        digits = []
        for digit in range(int(own[0]).bit_length()):
            reach = -(-int(np.count_nonzero(own >> digit)) // 64) * 64
            ones = np.zeros(reach, bool)
            ones[:len(own)] = (own[:reach] >> digit) & 1
            digits.append(np.packbits(ones).view(np.uint64))
        at_once = max(BLOCK_BYTES // (8 * bits.shape[1]), 1)
        for at in range(0, len(sets), at_once):
            some = wanted[at:at + at_once]
            common = bits[some[:, 0]]
            for column in some.T[1:]:
                common &= bits[column]
            for digit, ones in enumerate(digits):
                both = np.bitwise_count(common[:, :len(ones)] & ones)
                found[at:at + at_once] += both.sum(axis=1, dtype=np.int64) << digit
    return found


def count_dealt(
    dealt: DataFrame, candidates: DataFrame, items: str = "items", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Summed weight of each candidate that occurs in some basket of :func:`deal_baskets`.

    ``candidates`` holds distinct sorted sets of one size, at least 2.  Candidates meet the
    baskets of their last item.  Where one item has too many of either for a task, both are
    cut into parts, every part meets every other and the weights are added up.
    """
    key = [*group_cols, "last"]
    wanted = candidates.select(
        *group_cols, F.element_at(items, -1).alias("last"), F.slice(items, F.lit(1), F.size(items) - 1).alias("rest")
    )

    def cut(rows: DataFrame, most: int, parts: str) -> DataFrame:
        counted = rows.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(parts))
        return counted.where(F.col(parts) > 1)  # at most one row per ``most`` rows

    basket_cut, set_cut = cut(dealt, TASK_BASKETS, "_baskets"), cut(wanted, TASK_SETS, "_sets")

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        both = rows.join(F.broadcast(basket_cut), key, "left").join(F.broadcast(set_cut), key, "left")
        mine = F.pmod(F.xxhash64("rest"), F.coalesce(own, F.lit(1))).cast("int").alias(own)
        # Fresh aliases, as both sides may carry the same group column.
        return both.select(*[F.col(c).alias(c) for c in rows.columns], mine, F.coalesce(other, F.lit(1)).alias("_n")).select(
            *rows.columns, own, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias(other)
        )

    schema = StructType([dealt.schema[c] for c in key]).add(dealt.schema["rest"]).add("weight", LongType())

    def count(baskets: pa.Table, sets: pa.Table) -> pa.Table:
        found = np.zeros(len(sets), np.int64)
        if len(baskets) and len(sets):
            lists = [table.column("rest").combine_chunks() for table in (baskets, sets)]
            found = set_weights(lists[0], baskets.column("weight").to_numpy(), lists[1])
        return sets.select([*key, "rest"]).append_column("weight", pa.array(found)).filter(pa.array(found > 0))

    ends = [*key, "_baskets", "_sets"]
    counted = (
        placed(dealt, "_baskets", "_sets").groupBy(*ends)
        .cogroup(placed(wanted, "_sets", "_baskets").groupBy(*ends))
        .applyInArrow(count, schema)
    )
    whole = counted.select(*group_cols, F.concat("rest", F.array("last")).alias(items), "weight")
    return whole.groupBy(*group_cols, items).agg(F.sum("weight").cast("long").alias("support"))


def count_candidates(
    baskets: DataFrame,
    candidates: DataFrame,
    size: int,
    items: str = "items",
    weight: str | None = "weight",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Summed basket weight of each candidate that occurs in some basket.

    Subsets are generated only along candidate prefixes, and the full subsets
    are semi-joined with the candidate list, so a candidate seen nowhere gives
    no row and nothing else is counted.
    """
    group_cols = list(group_cols)
    w = F.col(weight) if weight else F.lit(1)
    source = baskets.withColumn("_w", w)
    subsets = k_subsets(
        source,
        size,
        items=items,
        keep=[*group_cols, "_w"],
        prefixes=prefix_tables(candidates, size, items, group_cols),
        prefix_key=group_cols,
    )
    wanted = subsets.join(candidates.select(*group_cols, items).distinct(), [*group_cols, "items"], "left_semi")
    return wanted.groupBy(*group_cols, "items").agg(F.sum("_w").cast("long").alias("support"))


def pair_bucket(pair: str = "items", buckets: int = 100):
    """The bucket of a pair of integer ids: (a + b) mod buckets."""
    return F.pmod(F.col(pair)[0] + F.col(pair)[1], F.lit(buckets)).cast("int")


def pair_bucket_counts(
    baskets: DataFrame,
    buckets: int = 100,
    items: str = "items",
    weight: str | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Summed weight of the (basket, pair) placements per hash bucket.

    Every unordered pair of two positions of a canonical basket counts once;
    there are no self-pairs.
    """
    w = F.col(weight) if weight else F.lit(1)
    pairs = k_subsets(baskets.withColumn("_w", w), 2, items=items, keep=[*group_cols, "_w"])
    return pairs.groupBy(*group_cols, pair_bucket("items", buckets).alias("bucket")).agg(
        F.sum("_w").cast("long").alias("support")
    )


def frequent_bucket_pairs(
    baskets: DataFrame,
    buckets: int,
    min_count: int,
    items: str = "items",
    weight: str | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Second pass of the pair-hash filter: count only pairs in frequent buckets.

    Without groups the frequent-bucket table has at most ``buckets`` rows and
    is broadcast to the pair counting; with groups the optimiser decides from
    its measured size.  Returns (group, items, bucket, support)
    for the pairs reaching ``min_count``.
    """
    group_cols = list(group_cols)
    counts = pair_bucket_counts(baskets, buckets, items, weight, group_cols)
    hot = counts.where(F.col("support") >= min_count).select(*group_cols, "bucket")
    w = F.col(weight) if weight else F.lit(1)
    pairs = k_subsets(baskets.withColumn("_w", w), 2, items=items, keep=[*group_cols, "_w"])
    placed = pairs.withColumn("bucket", pair_bucket("items", buckets))
    # Without groups the table has at most ``buckets`` rows, a proven bound.
    lookup = hot if group_cols else F.broadcast(hot)
    kept = placed.join(lookup, [*group_cols, "bucket"], "left_semi")
    summed = kept.groupBy(*group_cols, "items", "bucket").agg(F.sum("_w").cast("long").alias("support"))
    return summed.where(F.col("support") >= min_count)
