"""Writers for itemsets, weighted baskets and rules.

Text output uses the plain line formats of the mining job: ``ids<TAB>count`` for itemsets
and weighted baskets, one folder per level, and ``{a,b} => c<TAB>confidence``
for rules under ``Association_Rules``.  Parquet is the typed alternative.  An
existing output is never replaced unless the caller asks for 'overwrite'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import java_double_text
from basketry.operators.rules import format_rules
from basketry.session import check_output

UNSAFE_LABEL = r"[,\t\r\n]"


def counted_set_text(items: str = "items", count: str = "support") -> Column:
    """``ids<TAB>count``: the ids in array order joined by commas, a tab, the count."""
    return F.concat(F.array_join(F.col(items).cast("array<string>"), ","), F.lit("\t"), F.col(count).cast("string"))


def counted_set_lines(df: DataFrame, items: str = "items", count: str = "support") -> DataFrame:
    """One ``ids<TAB>count`` text line per row, in column ``value``."""
    return df.select(counted_set_text(items, count).alias("value"))


def write_counted_sets(df: DataFrame, path: str, items: str = "items", count: str = "support", mode: str = "error",
                       fmt: str = "text") -> None:
    """Save itemsets or weighted baskets as ``ids<TAB>count`` lines or as Parquet."""
    check_output(df.sparkSession, path, mode)
    writer_mode = "overwrite" if mode == "overwrite" else "errorifexists"
    if fmt == "text":
        counted_set_lines(df, items, count).write.mode(writer_mode).text(path)
    elif fmt == "parquet":
        df.select(items, count).write.mode(writer_mode).parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def with_rule_lines(rules: DataFrame) -> DataFrame:
    """Add ``line``: ``{a,b} => c<TAB>confidence``, confidence in Java's shortest form."""
    line = F.concat(F.col("rule"), F.lit("\t"), java_double_text(F.col("confidence")))
    return format_rules(rules).withColumn("line", line).drop("rule")


def rule_lines(rules: DataFrame) -> DataFrame:
    """The text line of every rule."""
    return with_rule_lines(rules).select("line")


def check_text_labels(rules: DataFrame) -> None:
    """Raise when a label would make the rule text ambiguous (comma, tab, CR, LF)."""
    bad = rules.where(
        F.exists("antecedent", lambda x: x.cast("string").rlike(UNSAFE_LABEL))
        | F.col("consequent").cast("string").rlike(UNSAFE_LABEL)
    )
    if not bad.isEmpty():
        raise ValueError("a rule label holds a comma, tab, carriage return or newline; write Parquet instead")


def write_rules(rules: DataFrame, path: str, mode: str = "error", fmt: str = "text") -> str:
    """Save rules under ``<path>/Association_Rules``; returns that folder."""
    target = f"{path.rstrip('/')}/Association_Rules"
    check_output(rules.sparkSession, target, mode)
    writer_mode = "overwrite" if mode == "overwrite" else "errorifexists"
    if fmt == "text":
        check_text_labels(rules)
        rule_lines(rules).write.mode(writer_mode).text(target)
    elif fmt == "parquet":
        rules.write.mode(writer_mode).parquet(target)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return target


def write_table(df: DataFrame, path: str, mode: str = "error", sort_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table, range-clustered on ``sort_by``; returns it read back."""
    check_output(df.sparkSession, path, mode)
    writer_mode = "overwrite" if mode == "overwrite" else "errorifexists"
    shaped = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by) if sort_by else df
    shaped.write.mode(writer_mode).parquet(path)
    return df.sparkSession.read.parquet(path)
