"""Raw basket text: one basket per line, labels joined by commas.

The format has no header, id, quoting or escape, and rows are ragged, so lines
are read as untyped text and split with :func:`basket_tokens` rather than the
CSV reader.  The same parsing applies to a table of lines (path, line_no, line)
and to text files on storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.text import basket_body, basket_tokens


def parse_basket_lines(
    lines: DataFrame, line: str = "line", keep: Sequence[str] = ("path", "line_no")
) -> DataFrame:
    """One basket per line: ``items`` (tokens in line order, repeats kept) and ``n_items``."""
    tokens = basket_tokens(line)
    return lines.select(*keep, tokens.alias("items")).withColumn("n_items", F.size("items"))


def read_basket_text(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read a file or folder of basket text into (path, line_no, line).

    Sub-folders are read recursively and folder names are not taken for
    partition columns.  ``path`` is the file's URI; ``line_no`` counts the
    lines of each file from 1.  Every file split is numbered by the scan task
    that reads it, and a running sum over the per-split line counts (one row
    per split) turns that into line numbers, so no file is read by one task
    only to be numbered.  With ``numbered=False`` the text is not joined with these
    sums: ``line_no`` is then a pair that puts the lines of a file in the same order.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("line"),
        )
    )
    if not numbered:
        return raw.select("path", F.struct("_block", "_seq").alias("line_no"), "line")
    splits = raw.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    numbered = raw.join(splits, ["path", "_block"])
    line_no = F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(1)
    return numbered.select("path", line_no.cast("long").alias("line_no"), "line")


def basket_line_audit(lines: DataFrame) -> DataFrame:
    """Per file: how many lines the parser has to repair or interpret, and how.

    Counts lines ending in a carriage return, holding a tab, blank after
    cleaning, made only of commas, ending in a comma, and holding an empty
    token (a leading comma or two commas in a row), plus the line-number
    range.  One aggregation pass with partial sums.
    """
    body = basket_body("line")
    separator_only = (body != "") & (F.regexp_replace(body, ",", "") == "")
    without_trailing = F.regexp_replace(body, r",+\z", "")
    empty_token = (~separator_only) & (body != "") & (
        without_trailing.startswith(",") | without_trailing.contains(",,")
    )

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return lines.groupBy("path").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        flag(F.col("line").endswith("\r")).alias("cr_lines"),
        flag(F.col("line").contains("\t")).alias("tab_lines"),
        flag(body == "").alias("blank_lines"),
        flag(separator_only).alias("separator_only_lines"),
        flag(body.endswith(",") & ~separator_only).alias("trailing_comma_lines"),
        flag(empty_token).alias("empty_token_lines"),
        F.min("line_no").cast("long").alias("min_line_no"),
        F.max("line_no").cast("long").alias("max_line_no"),
    )

