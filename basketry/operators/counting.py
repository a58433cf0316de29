"""Support counting: k-subset enumeration, sums and thresholds.

A basket of n items holds C(n, k) subsets of size k.  Spark has no
combinations generator, so :func:`k_subsets` builds them in k steps: each step
explodes the items that may follow the last chosen position, leaving enough
items for the steps still to come.  Generation is streamed through whole-stage
codegen and a subset array is never held beside all its siblings.

Optional ``prefixes`` stop dead branches early: after step j the partial
subsets are semi-joined with a table of allowed j-prefixes (the frequent
j-itemsets, or the prefixes of a candidate list).  A subset whose prefix is not
allowed can never complete into a counted set, so long baskets emit only the
subsets that can matter.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _next_choice(rows: DataFrame, keep: Sequence[str], still_needed: int) -> DataFrame:
    """One row per item ``_x`` of ``_basket`` that may be chosen next, at position ``_q``.

    ``_basket`` becomes the items after the chosen one; at least ``still_needed`` of them are left.
    """
    room = F.size("_basket") - F.lit(still_needed)
    chosen = rows.where(room > 0).select(
        *keep, "_basket", F.posexplode(F.slice("_basket", F.lit(1), room)).alias("_q", "_x")
    )
    return chosen.withColumn("_basket", F.slice("_basket", F.col("_q") + 2, F.size("_basket")))


def k_subsets(
    baskets: DataFrame,
    k: int,
    items: str = "items",
    keep: Sequence[str] = (),
    prefixes: Mapping[int, DataFrame] | None = None,
    prefix_key: Sequence[str] = (),
    out: str = "items",
) -> DataFrame:
    """One row per choice of k positions of each basket, in position order.

    Items must be sorted when the result is grouped as sets.  ``keep`` columns
    (weights, group keys) are carried to every row.  With repeated items every
    choice of positions is a separate row, so ``a,a,b`` gives ``[a,a]`` once and
    ``[a,b]`` twice.  ``prefixes[j]`` is a table with ``prefix_key`` columns
    and an ``items`` column of allowed j-prefixes, applied after step j < k.
    A basket shorter than k gives no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keep = list(keep)
    element = baskets.schema[items].dataType.elementType.simpleString()
    rows = baskets.select(
        *keep,
        F.col(items).alias("_basket"),
        F.array().cast(f"array<{element}>").alias("_prefix"),
    ).where(F.size("_basket") >= k)
    for step in range(1, k + 1):
        rows = _next_choice(rows, [*keep, "_prefix"], k - step).select(
            *keep,
            *(["_basket"] if step < k else []),
            F.concat("_prefix", F.array("_x")).alias("_prefix"),
        )
        if prefixes and step < k and step in prefixes:
            allowed = prefixes[step].select(*prefix_key, F.col("items").alias("_prefix"))
            rows = rows.join(allowed, [*prefix_key, "_prefix"], "left_semi")
    return rows.select(*keep, F.col("_prefix").alias(out))


def k_multisets(
    baskets: DataFrame, k: int, items: str = "items", weight: str = "weight", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per distinct multiset of k items of each basket with repeated items.

    ``weight`` is multiplied by the number of position choices that give the
    multiset, so ``a,a,a,b`` of weight 1 gives ``[a,a]`` with 3 and ``[a,b]`` with
    3.  Sums per multiset equal those over :func:`k_subsets`, whose rows multiply
    with every repeat.  Items must be sorted.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element = baskets.schema[items].dataType.elementType.simpleString()
    marked = F.transform(
        items,
        lambda x, at: F.struct(
            x.alias("item"),
            (at + 2 - F.array_position(items, x)).alias("nth"),
            F.size(F.filter(items, lambda y: y == x)).alias("copies"),
        ),
    )
    rows = baskets.where(F.size(items) >= k).select(
        *keep,
        F.col(weight).cast("long").alias("_weight"),
        marked.alias("_basket"),
        F.array().cast(f"array<{element}>").alias("_prefix"),
    )
    for step in range(1, k + 1):
        # Of equal items the first ones are taken: a later copy only right after the one before it.
        # C(copies, nth) = C(copies, nth - 1) * (copies - nth + 1) / nth; the division is exact.
        rows = (
            _next_choice(rows, [*keep, "_weight", "_prefix"], k - step)
            .where((F.col("_q") == 0) | (F.col("_x.nth") == 1))
            .select(
                *keep,
                F.expr("_weight * (_x.copies - _x.nth + 1) div _x.nth").alias("_weight"),
                *(["_basket"] if step < k else []),
                F.concat("_prefix", F.array("_x.item")).alias("_prefix"),
            )
        )
    return rows.select(*keep, F.col("_weight").alias(weight), F.col("_prefix").alias("items"))


def subsets_emitted(items: str, k: int) -> Column:
    """C(n, k) for the item count n of each basket, in exact long arithmetic."""
    n = f"size(`{items}`)"
    value = "CAST(1 AS BIGINT)"
    for j in range(k):
        # C(n, j + 1) = C(n, j) * (n - j) / (j + 1); the division is exact.
        value = f"(({value}) * ({n} - {j})) div {j + 1}"
    return F.when(F.size(items) >= k, F.expr(value)).otherwise(F.lit(0)).cast("long")


def item_support(
    baskets: DataFrame,
    items: str = "items",
    weight: str | None = None,
    group_cols: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Level 1: the summed weight of the baskets holding each item.

    Baskets should be canonical (no repeats) for basket counts; with repeats
    every occurrence adds.  Partial sums run before the shuffle, so a very
    popular item costs one row per partition, not one per basket.
    """
    w = F.col(weight) if weight else F.lit(1)
    exploded = baskets.select(*group_cols, *carry, w.alias("_w"), F.explode(items).alias("item"))
    aggs = [F.sum("_w").cast("long").alias("support")] + [F.max(c).alias(c) for c in carry]
    return exploded.groupBy(*group_cols, "item").agg(*aggs)


def itemset_support(
    baskets: DataFrame,
    k: int,
    items: str = "items",
    weight: str | None = "weight",
    group_cols: Sequence[str] = (),
    carry: Sequence[str] = (),
    prefixes: Mapping[int, DataFrame] | None = None,
) -> DataFrame:
    """Level k: the summed weight of the baskets holding each k-subset."""
    w = F.col(weight) if weight else F.lit(1)
    source = baskets.withColumn("_w", w)
    subsets = k_subsets(
        source, k, items=items, keep=[*group_cols, *carry, "_w"], prefixes=prefixes, prefix_key=group_cols
    )
    aggs = [F.sum("_w").cast("long").alias("support")] + [F.max(c).alias(c) for c in carry]
    return subsets.groupBy(*group_cols, "items").agg(*aggs)


def filter_min_count(counts: DataFrame, min_count: int | Column | str) -> DataFrame:
    """Keep the rows whose support reaches the count (inclusive)."""
    bound = F.col(min_count) if isinstance(min_count, str) else (
        min_count if isinstance(min_count, Column) else F.lit(int(min_count))
    )
    return counts.where(F.col("support") >= bound)


def with_group_values(rows: DataFrame, values: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add to every row the values of its group; without groups ``values`` has a single row, for all."""
    return rows.join(values, list(group_cols)) if group_cols else rows.crossJoin(F.broadcast(values))


def relative_threshold(n: int, fraction: float) -> int:
    """``ceil(n * fraction)`` in double arithmetic, so 100 baskets at 0.07 give 8."""
    return int(math.ceil(float(n) * float(fraction)))


def threshold_column(n: Column | str, fraction: float) -> Column:
    """The relative threshold as a column: ``ceil(n * fraction)`` in doubles."""
    col = F.col(n) if isinstance(n, str) else n
    return F.ceil(col.cast("double") * F.lit(float(fraction)).cast("double")).cast("long")


def filter_min_support(
    counts: DataFrame, n: int | DataFrame, fraction: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows whose support reaches ``ceil(N * fraction)``.

    ``n`` is the basket count: an int, or a table with one row per group and
    column ``n``.  The threshold is added as column ``threshold``.
    """
    if isinstance(n, DataFrame):
        bounds = n.select(*group_cols, threshold_column("n", fraction).alias("threshold"))
        joined = with_group_values(counts, bounds, group_cols)
    else:
        joined = counts.withColumn("threshold", F.lit(relative_threshold(n, fraction)).cast("long"))
    return joined.where(F.col("support") >= F.col("threshold"))


def surviving_items(itemsets: DataFrame, items: str = "items", group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct items of one level's itemsets, per group."""
    return itemsets.select(*group_cols, F.explode(items).alias("item")).distinct()
