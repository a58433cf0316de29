"""Frequent itemset mining on DataFrames.

Plain itemsets grow from conditional baskets (see :mod:`basketry.operators.growth`):
one shuffle deals the baskets out by item, and every task finds all sizes at once.

Two variants go level by level (Apriori) instead.  Candidate counting, with its pair-hash
filter, deals the baskets out by item once and then counts the candidates of each level
there.  Baskets with repeated items, whose counts can rise with the size of a set, are
shaped anew for each level k:

1. count the k-subsets of the weighted baskets B_k (partial sums before the
   shuffle) and keep those reaching the threshold: L_k;
2. trim every basket to the items of L_k, drop baskets shorter than k + 1 and
   merge equal baskets, adding their weights: B_k+1.

Both are materialised before the next level reads them, so the lineage stays
short and a lost executor costs one level at most.

Thresholds may differ per group (per region, per saved run, per month): every
basket row carries its group's threshold, so counting and filtering need no
extra join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import canonical_baskets, collapse_baskets, drop_short_baskets, trim_baskets
from basketry.operators.candidates import candidate_join, candidate_prune, count_dealt, deal_baskets, pair_bucket
from basketry.operators.counting import item_support, k_multisets, k_subsets, surviving_items, with_group_values
from basketry.operators.growth import grow_itemsets
from basketry.operators.rule_growth import grow_rules
from basketry.operators.rules import RULE_COLUMNS, empty_antecedent_rules, filter_min_confidence, with_confidence
from basketry.session import materialize

THRESHOLD = "_threshold"
# Small jobs that handle one level each, such as writing it, run side by side.
LEVELS_AT_ONCE = 6


@dataclass
class Level:
    """One mining level: its frequent itemsets and the baskets counted for it."""

    k: int
    itemsets: DataFrame
    baskets: DataFrame
    empty: bool


@dataclass
class MiningResult:
    """All frequent itemsets (group..., items, size, support) and the levels behind them."""

    itemsets: DataFrame
    find_levels: Callable[[], list[Level]]

    @cached_property
    def levels(self) -> list[Level]:
        """One entry per size from 1, up to the first size without itemsets or the length cap."""
        return self.find_levels()


def _with_threshold(baskets: DataFrame, threshold: int | DataFrame, group_cols: list[str]) -> DataFrame:
    if isinstance(threshold, DataFrame):
        bounds = threshold.select(*group_cols, F.col("threshold").cast("long").alias(THRESHOLD))
        return with_group_values(baskets, bounds, group_cols)
    return baskets.withColumn(THRESHOLD, F.lit(int(threshold)).cast("long"))


def _levels_of(baskets: DataFrame, itemsets: DataFrame, max_length: int, group_cols: list[str]) -> list[Level]:
    """The levels of itemsets that were found all at once.

    An item belongs to the baskets of level k as long as it is in some frequent set of
    k - 1 items, so the largest set around each item tells the baskets of every level.
    """
    sizes = [row["size"] for row in itemsets.select("size").distinct().collect()]
    last = min(max(sizes, default=0) + 1, max_length)
    reach = itemsets.select(*group_cols, F.explode("items").alias("item"), "size")
    reach = reach.groupBy(*group_cols, "item").agg(F.max("size").alias("reach"))
    tokens = baskets.withColumn("_basket", F.monotonically_increasing_id()).select(
        *group_cols, "_basket", "weight", F.explode("items").alias("item")
    )
    marked = tokens.join(reach, [*group_cols, "item"]).groupBy(*group_cols, "_basket", "weight").agg(
        F.sort_array(F.collect_list(F.struct("item", "reach"))).alias("items")
    )
    sized = marked.withColumn("k", F.explode(F.sequence(F.lit(2), F.lit(max(last, 2)))))
    entering = sized.select(
        *group_cols, "weight", "k", F.filter("items", lambda x: x["reach"] >= F.col("k") - 1)["item"].alias("items")
    ).where(F.size("items") >= F.col("k"))
    inputs = materialize(collapse_baskets(entering, "items", "weight", [*group_cols, "k"]))
    levels = [Level(1, itemsets.where("size = 1"), baskets.drop(THRESHOLD), 1 not in sizes)]
    for k in range(2, last + 1):
        levels.append(Level(k, itemsets.where(F.col("size") == k), inputs.where(F.col("k") == k).drop("k"), k not in sizes))
    return levels


def _keep_frequent(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    return counts.where(F.col("support") >= F.col(THRESHOLD)).select(*group_cols, "items", "support")


def _count_pairs(baskets: DataFrame, group_cols: list[str], hash_buckets: int | None) -> DataFrame:
    pairs = k_subsets(baskets, 2, items="items", keep=[*group_cols, "weight", THRESHOLD])
    if hash_buckets:
        placed = pairs.withColumn("_bucket", pair_bucket("items", hash_buckets))
        buckets = placed.groupBy(*group_cols, "_bucket").agg(
            F.sum("weight").alias("_bucket_support"), F.max(THRESHOLD).alias(THRESHOLD)
        )
        hot = buckets.where(F.col("_bucket_support") >= F.col(THRESHOLD)).select(*group_cols, "_bucket")
        # Without groups the table has at most ``hash_buckets`` rows.
        hot = hot if group_cols else F.broadcast(hot)
        pairs = placed.join(hot, [*group_cols, "_bucket"], "left_semi").drop("_bucket")
    return _sum_sets(pairs, group_cols)


def _sum_sets(subsets: DataFrame, group_cols: list[str]) -> DataFrame:
    counts = subsets.groupBy(*group_cols, "items").agg(
        F.sum("weight").cast("long").alias("support"), F.max(THRESHOLD).alias(THRESHOLD)
    )
    return _keep_frequent(counts, group_cols)


def _trimmed(baskets: DataFrame, itemsets: DataFrame, size: int, group_cols: list[str]) -> DataFrame:
    """The baskets cut down to the items of ``itemsets``, those of at least ``size`` items, equal ones merged."""
    trimmed = trim_baskets(baskets, surviving_items(itemsets, "items", group_cols), "items", group_cols)
    return materialize(
        collapse_baskets(drop_short_baskets(trimmed, size, "items"), "items", "weight", group_cols, carry=[THRESHOLD])
    )


def _mine_candidates(
    baskets: DataFrame,
    singles: DataFrame,
    threshold: int | DataFrame,
    max_length: int,
    group_cols: list[str],
    hash_buckets: int | None,
) -> list[DataFrame]:
    """The frequent itemsets of each size, from 1, counting pruned candidates only above size 2."""
    found = [singles]
    if max_length == 1 or singles.isEmpty():
        return found
    baskets = _trimmed(baskets, singles, 2, group_cols)
    found.append(materialize(_count_pairs(baskets, group_cols, hash_buckets)))
    if max_length == 2 or found[-1].isEmpty():
        return found
    dealt = materialize(deal_baskets(_trimmed(baskets, found[-1], 3, group_cols), group_cols=group_cols))
    while len(found) < max_length:
        size, last = len(found), found[-1]
        candidates = candidate_prune(candidate_join(last, "items", group_cols, size), last, "items", group_cols, size)
        candidates = materialize(candidates)
        if candidates.isEmpty():
            break
        counts = _with_threshold(count_dealt(dealt, candidates, group_cols=group_cols), threshold, group_cols)
        found.append(materialize(_keep_frequent(counts, group_cols)))
    return found


def frequent_itemsets(
    baskets: DataFrame,
    threshold: int | DataFrame,
    max_length: int = 15,
    items: str = "items",
    weight: str | None = None,
    group_cols: Sequence[str] = (),
    duplicates: str = "drop",
    use_candidates: bool = False,
    hash_buckets: int | None = None,
    on_level: Callable[[Level], None] | None = None,
) -> MiningResult:
    """Find every itemset with support >= threshold and at most ``max_length`` items.

    ``baskets`` has an array column ``items`` (any orderable element type), an
    optional ``weight`` column and the ``group_cols``; groups are mined
    independently.  ``threshold`` is an absolute count, or a table with the
    group columns and ``threshold``.  ``duplicates='keep'`` counts every choice
    of positions in baskets that repeat an item.  ``use_candidates`` counts
    only generated and pruned candidates above size 2 and ``hash_buckets``
    does so too, with the pair-hash filter at size 2; neither changes the result.
    ``on_level`` is called with every level, including the final empty one, and
    may be called for several levels at once.
    """
    group_cols = list(group_cols)
    if duplicates not in ("drop", "keep"):
        raise ValueError("duplicates must be 'drop' or 'keep'")
    if duplicates == "keep" and (use_candidates or hash_buckets):
        raise ValueError("candidate counting and the pair-hash filter need distinct items")
    if max_length < 1:
        raise ValueError("max_length must be at least 1")

    shaped = canonical_baskets(
        baskets.select(*group_cols, F.col(items).alias("items"), *([weight] if weight else [])),
        "items",
        duplicates=duplicates,
    )
    shaped = _with_threshold(shaped, threshold, group_cols)
    current = materialize(
        collapse_baskets(shaped.where(F.size("items") > 0), "items", weight, group_cols, carry=[THRESHOLD])
    )

    plain = duplicates == "drop" and not use_candidates and not hash_buckets
    if not plain:
        singles = item_support(current, "items", "weight", group_cols, carry=[THRESHOLD])
        first = singles.select(*group_cols, F.array("item").alias("items"), "support", THRESHOLD)
        level_sets = materialize(_keep_frequent(first, group_cols))
    if duplicates == "drop":
        if plain:
            found = grow_itemsets(current.withColumnRenamed(THRESHOLD, "threshold"), max_length, group_cols)
        else:
            by_size = _mine_candidates(current, level_sets, threshold, max_length, group_cols, hash_buckets)
            found = reduce(DataFrame.unionByName, by_size)
        sized = found.select(*group_cols, "items", F.size("items").alias("size"), "support")
        itemsets = materialize(sized) if plain else sized
        result = MiningResult(itemsets, lambda: _levels_of(current, itemsets, max_length, group_cols))
        if on_level:
            with ThreadPoolExecutor(LEVELS_AT_ONCE) as pool:
                list(pool.map(on_level, result.levels))
        return result

    levels = [Level(1, level_sets, current, level_sets.isEmpty())]
    if on_level:
        on_level(levels[0])

    while not levels[-1].empty and levels[-1].k < max_length:
        size = levels[-1].k + 1
        current = _trimmed(levels[-1].baskets, levels[-1].itemsets, size, group_cols)
        subsets = k_multisets(current, size, keep=[*group_cols, THRESHOLD])
        level_sets = materialize(_sum_sets(subsets, group_cols))
        level = Level(size, level_sets, current, level_sets.isEmpty())
        levels.append(level)
        if on_level:
            on_level(level)

    found = [
        lv.itemsets.select(*group_cols, "items", F.size("items").alias("size"), "support")
        for lv in levels
    ]
    return MiningResult(reduce(DataFrame.unionByName, found), lambda: levels)


def frequent_rules(
    baskets: DataFrame, threshold: int, n: int, min_confidence: float | None = 0.5, max_length: int = 15, items: str = "items"
) -> DataFrame:
    """The association rules of ``baskets``, found without storing their itemsets.

    The same rules as :func:`basketry.operators.rules.association_rules` gives for the
    itemsets of :func:`frequent_itemsets`, those with an empty antecedent against ``n`` included.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    shaped = canonical_baskets(baskets.select(F.col(items).alias("items")), "items")
    merged = materialize(collapse_baskets(shaped.where(F.size("items") > 0), "items"))
    singles, rules = grow_rules(merged.withColumn("threshold", F.lit(int(threshold)).cast("long")), max_length, min_confidence)
    always = empty_antecedent_rules(singles.select(F.array("item").alias("items"), "support"), n)
    if min_confidence is not None:
        always = filter_min_confidence(always, min_confidence)
    return with_confidence(rules).select(*RULE_COLUMNS).unionByName(always.select(*RULE_COLUMNS))
