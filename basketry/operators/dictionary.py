"""Item dictionary: dense integer ids for labels, and encoding both ways.

Mining runs on integer ids: they hash and compare faster than strings and make
the k-subset arrays compact.  Ids number the distinct labels from 1 in the
order they are first seen, so decoded itemsets list labels in first-seen order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.numbering import number_rows

# Characters of labels that are handed to every task as a lookup table; more are joined with a shuffle.
LOOKUP_CHARACTERS = 50_000_000


def item_dictionary(
    baskets: DataFrame,
    order_by: Sequence[str],
    items: str = "items",
) -> DataFrame:
    """One row per distinct label: ``item``, ``item_id`` and where it was first seen.

    A label's first sighting is its smallest (``order_by``..., position in the
    basket).  The result carries ``first_<c>`` for each ordering column and
    ``first_pos``.  Exact strings: case, blanks and Unicode form separate labels.
    """
    order_by = list(order_by)
    tokens = baskets.select(*order_by, F.posexplode(items).alias("pos", "item"))
    first = tokens.groupBy("item").agg(F.min(F.struct(*order_by, "pos")).alias("first"))
    flat = first.select(
        "item",
        *[F.col(f"first.{c}").alias(f"first_{c}") for c in order_by],
        F.col("first.pos").alias("first_pos"),
    )
    return number_rows(flat, [f"first_{c}" for c in order_by] + ["first_pos"], name="item_id")


def encode_baskets(
    baskets: DataFrame,
    dictionary: DataFrame,
    key: Sequence[str],
    items: str = "items",
    out: str = "item_ids",
) -> DataFrame:
    """Replace each label with its id, keeping line order and repeats.

    ``key`` must identify a basket.  Empty baskets stay empty.  Labels missing
    from the dictionary give null ids.
    """
    key = list(key)
    tokens = baskets.select(*key, F.posexplode_outer(items).alias("_pos", "item"))
    coded = tokens.join(dictionary.select("item", "item_id"), "item", "left")
    placed = F.when(F.col("_pos").isNotNull(), F.struct(F.col("_pos"), F.col("item_id")))
    return coded.groupBy(*key).agg(
        F.transform(F.sort_array(F.collect_list(placed)), lambda s: s["item_id"]).alias(out)
    )


def decode_sets(
    sets: DataFrame,
    dictionary: DataFrame,
    key: Sequence[str],
    ids: str = "items",
    out: str = "items",
) -> DataFrame:
    """Replace the ids of an array column with labels, keeping the array order.

    ``key`` (which should include ``ids``) must identify a row; the other
    columns of ``sets`` are carried along.  Empty arrays stay empty, never
    ``[null]``.
    """
    key = list(key)
    carried = [c for c in sets.columns if c not in key]
    exploded = sets.select(*key, *carried, F.posexplode_outer(ids).alias("_pos", "_id"))
    labels = dictionary.select(F.col("item_id").alias("_id"), F.col("item").alias("_label"))
    joined = exploded.join(labels, "_id", "left")
    placed = F.when(F.col("_pos").isNotNull(), F.struct(F.col("_pos"), F.col("_label")))
    decoded = joined.groupBy(*key, *carried).agg(
        F.transform(F.sort_array(F.collect_list(placed)), lambda s: s["_label"]).alias("_labels")
    )
    if out in key:
        decoded = decoded.drop(out)
    return decoded.withColumnRenamed("_labels", out)


def decode_short_sets(sets: DataFrame, dictionary: DataFrame, longest: int, items: str = "items") -> DataFrame:
    """Replace the ids of an array column of at most ``longest`` items with labels, keeping the array order.

    Every position is looked up on its own in a broadcast copy of the dictionary, so no set
    is taken apart, shuffled and put together again.  Rows need no key.  ``dictionary``
    should be stored, as its size is measured first; a very large one is joined without the broadcast.
    """
    size = dictionary.agg(F.sum(F.length("item") + 16)).first()[0] or 0
    labels = dictionary.select("item_id", "item")
    placed = sets
    for place in range(longest):
        at = labels.select(F.col("item_id").alias(f"_id{place}"), F.col("item").alias(f"_label{place}"))
        found = F.get(items, F.lit(place)) == F.col(f"_id{place}")
        placed = placed.join(F.broadcast(at) if size <= LOOKUP_CHARACTERS else at, found, "left").drop(f"_id{place}")
    named = F.array(*[f"_label{place}" for place in range(longest)]).cast("array<string>")
    named = F.slice(named, F.lit(1), F.size(items))
    return placed.select(*[named.alias(c) if c == items else F.col(c) for c in sets.columns])
