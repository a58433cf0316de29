"""Basket-shaping operators: canonical form, counting, trimming and merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonical_baskets(
    baskets: DataFrame, items: str = "items", out: str | None = None, duplicates: str = "drop"
) -> DataFrame:
    """Give every basket a canonical form: its distinct items in ascending order.

    Equal sets get equal arrays, so they can be grouped and joined on.  A null
    basket becomes [] and null items are dropped.
    """
    out = out or items
    element = baskets.schema[items].dataType.simpleString()
    col = F.coalesce(F.col(items), F.array().cast(element))
    present = F.filter(col, lambda x: x.isNotNull())
    if duplicates == "drop":
        shaped = F.sort_array(F.array_distinct(present))
    elif duplicates == "keep":
        shaped = F.sort_array(present)
    else:
        raise ValueError("duplicates must be 'drop' or 'keep'")
    return baskets.withColumn(out, shaped)


def basket_count(baskets: DataFrame, weight: str | None = None, group_cols: Sequence[str] = ()) -> DataFrame:
    """The number of baskets N (or their total weight), per group if asked."""
    total = F.sum(weight) if weight else F.count(F.lit(1))
    return baskets.groupBy(*group_cols).agg(total.cast("long").alias("n"))


def drop_short_baskets(baskets: DataFrame, min_size: int, items: str = "items") -> DataFrame:
    """Keep baskets with at least ``min_size`` items."""
    return baskets.where(F.size(items) >= min_size)


def collapse_baskets(
    baskets: DataFrame,
    items: str = "items",
    weight: str | None = None,
    group_cols: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Merge identical baskets into one row whose weight is the sum of theirs.

    ``carry`` names columns that are constant within a group (a threshold, for
    instance) and are kept.
    """
    total = F.sum(weight) if weight else F.count(F.lit(1))
    return baskets.groupBy(*group_cols, items, *carry).agg(total.cast("long").alias("weight"))


def trim_baskets(
    baskets: DataFrame,
    keep: DataFrame,
    items: str = "items",
    group_cols: Sequence[str] = (),
    item: str = "item",
) -> DataFrame:
    """Remove from each basket the items that are not in ``keep``.

    ``keep`` holds one row per (group, ``item``) to keep.  Baskets must be
    unique per (group, items) (collapse them first); the other columns are
    carried.  Item order is kept, so sorted baskets stay sorted.  This is a
    semi join on the exploded items followed by a regroup per basket; the
    optimiser broadcasts ``keep`` when it is small.
    """
    group_cols = list(group_cols)
    carried = [c for c in baskets.columns if c not in group_cols and c != items]
    exploded = baskets.select(
        *group_cols, F.col(items).alias("_basket"), *carried, F.posexplode(items).alias("_pos", "_item")
    )
    kept = exploded.join(
        keep.select(*group_cols, F.col(item).alias("_item")).distinct(), [*group_cols, "_item"], "left_semi"
    )
    regrouped = kept.groupBy(*group_cols, "_basket", *carried).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_pos", "_item"))), lambda s: s["_item"]).alias(items)
    )
    return regrouped.drop("_basket")


def baskets_from_rows(rows: DataFrame, keys: list[str], item: str, duplicates: str = "drop") -> DataFrame:
    """One basket per distinct value of ``keys`` from a table with one row per item.

    ``items`` holds the non-null values of ``item`` in ascending order: distinct
    ones, or one per row with ``duplicates="keep"``.  Null keys are values like
    any other, and a key without items keeps an empty basket.
    """
    if duplicates not in ("drop", "keep"):
        raise ValueError("duplicates must be 'drop' or 'keep'")
    gather = F.collect_set if duplicates == "drop" else F.collect_list
    return rows.groupBy(*keys).agg(F.sort_array(gather(item)).alias("items"))
