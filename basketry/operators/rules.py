"""Association rules ``{antecedent} => consequent`` with one consequent item.

Every frequent itemset of two or more items gives one rule candidate per item,
with that item as consequent and the rest as antecedent.  The antecedent's own
support comes from an equi-join with the itemsets (every subset of a frequent
set is frequent, so it is there).  Single frequent items also give the rule
``{} => c`` scored against the number of baskets N, when N is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.counting import with_group_values
from basketry.session import materialize

RULE_COLUMNS = ["antecedent", "consequent", "support", "antecedent_support", "confidence"]


def rule_candidates(itemsets: DataFrame, items: str = "items", group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per itemset of size >= 2 and item of it: (antecedent, consequent, support).

    The antecedent keeps the itemset's item order.
    """
    multi = itemsets.where(F.size(items) >= 2)
    exploded = multi.select(
        *group_cols, F.col(items).alias("_set"), "support", F.posexplode(items).alias("_pos", "consequent")
    )
    return exploded.select(
        *group_cols,
        F.filter("_set", lambda x, i: i != F.col("_pos")).alias("antecedent"),
        "consequent",
        "support",
    )


def with_confidence(rules: DataFrame) -> DataFrame:
    """Add confidence = support / antecedent_support."""
    return rules.withColumn(
        "confidence", F.col("support").cast("double") / F.col("antecedent_support").cast("double")
    )


def rule_confidence(
    candidates: DataFrame, itemsets: DataFrame, items: str = "items", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Attach the antecedent's support and confidence = support / antecedent_support.

    An inner join: a candidate whose antecedent is not among ``itemsets`` gives
    no rule rather than a guessed count.
    """
    group_cols = list(group_cols)
    antecedents = itemsets.select(
        *group_cols, F.col(items).alias("antecedent"), F.col("support").alias("antecedent_support")
    )
    joined = candidates.join(antecedents, [*group_cols, "antecedent"])
    return with_confidence(joined)


def empty_antecedent_rules(
    itemsets: DataFrame, n: int | DataFrame, items: str = "items", group_cols: Sequence[str] = ()
) -> DataFrame:
    """The rule ``{} => c`` for every frequent single item, scored against N.

    ``n`` is the basket count, or a table with one row per group and column
    ``n``.  The antecedent is the empty array, never ``[null]``.
    """
    group_cols = list(group_cols)
    element = itemsets.schema[items].dataType.elementType.simpleString()
    singles = itemsets.where(F.size(items) == 1).select(
        *group_cols,
        F.array().cast(f"array<{element}>").alias("antecedent"),
        F.col(items)[0].alias("consequent"),
        "support",
    )
    if isinstance(n, DataFrame):
        with_n = with_group_values(singles, n.select(*group_cols, F.col("n").alias("antecedent_support")), group_cols)
    else:
        with_n = singles.withColumn("antecedent_support", F.lit(int(n)).cast("long"))
    return with_confidence(with_n)


def filter_min_confidence(rules: DataFrame, min_confidence: float) -> DataFrame:
    """Keep rules whose confidence reaches the threshold (inclusive, unrounded)."""
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def association_rules(
    itemsets: DataFrame,
    n: int | DataFrame | None = None,
    min_confidence: float | None = 0.5,
    items: str = "items",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Rules from an itemset table (items, support), fresh or saved.

    With ``n=None`` the number of baskets is unknown and empty antecedents are
    left out.  ``min_confidence=None`` keeps every rule.
    """
    group_cols = list(group_cols)
    scored = rule_confidence(rule_candidates(itemsets, items, group_cols), itemsets, items, group_cols)
    columns = [*group_cols, *RULE_COLUMNS]
    rules = scored.select(*columns)
    if n is not None:
        rules = rules.unionByName(empty_antecedent_rules(itemsets, n, items, group_cols).select(*columns))
    if min_confidence is not None:
        rules = filter_min_confidence(rules, min_confidence)
    return rules


def format_rules(rules: DataFrame) -> DataFrame:
    """Add ``rule``: ``{a,b} => c`` with labels exactly as stored."""
    return rules.withColumn(
        "rule",
        F.concat(
            F.lit("{"), F.array_join(F.col("antecedent"), ","), F.lit("} => "), F.col("consequent").cast("string")
        ),
    )


def held_rules(baskets: DataFrame, rules: DataFrame, supports: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every basket with every rule whose whole antecedent it holds.

    ``baskets`` has ``items`` and the columns ``keep``; ``supports`` has one row per single
    item.  Rules are looked up by the rarest item of their antecedent, so a popular item
    brings up only the rules that have nothing rarer.  Rules with an empty antecedent
    hold for every basket and are left out.  All columns of ``rules`` are returned.
    """
    numbered = rules.where(F.size("antecedent") > 0).withColumn("_rule", F.struct("antecedent", "consequent"))
    rarest = (
        numbered.select("_rule", F.explode("antecedent").alias("item"))
        .join(supports.select("item", "support"), "item")
        .groupBy("_rule")
        .agg(F.min(F.struct("support", "item"))["item"].alias("_rarest"))
    )
    indexed = numbered.join(rarest, "_rule").drop("_rule")
    held = baskets.select(*keep, "items", F.explode("items").alias("_rarest"))
    found = held.join(indexed, "_rarest").where(F.size(F.array_except("antecedent", "items")) == 0)
    return found.drop("_rarest")


def with_shorter_confidence(rules: DataFrame) -> DataFrame:
    """Add ``shorter_confidence``: the best confidence of a rule with the same consequent and a part of the antecedent.

    ``rules`` must hold every rule of its itemsets, whatever its confidence.  The best value is
    passed on from each antecedent to those with one more item, so no two rules are
    compared unless they differ by one item.  Null for empty antecedents.
    """
    rules = materialize(rules)
    sizes = sorted(row["size"] for row in rules.select(F.size("antecedent").alias("size")).distinct().collect())
    level = rules.where(F.size("antecedent") == 0).withColumn("shorter_confidence", F.lit(None).cast("double"))
    found = [level]
    for size in sizes:
        if size == 0:
            continue
        longer = rules.where(F.size("antecedent") == size)
        parts = longer.select("antecedent", "consequent", F.explode("antecedent").alias("_item")).withColumn(
            "_part", F.array_remove("antecedent", F.col("_item"))
        )
        best = level.select(
            F.col("antecedent").alias("_part"), "consequent", F.greatest("confidence", "shorter_confidence").alias("_best")
        )
        passed = parts.join(best, ["_part", "consequent"]).groupBy("antecedent", "consequent").agg(
            F.max("_best").alias("shorter_confidence")
        )
        level = materialize(longer.join(passed, ["antecedent", "consequent"], "left"))
        found.append(level.select(*rules.columns, "shorter_confidence"))
    return reduce(DataFrame.unionByName, found)
