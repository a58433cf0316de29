"""Baskets from order lines, a table with one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import baskets_from_rows
from basketry.sources.tables import read_table

ORDER_BASKETS_SQL = """
SELECT l_orderkey, l_linestatus,
       coalesce(list_sort(list(DISTINCT l_partkey) FILTER (WHERE l_partkey IS NOT NULL)), []::BIGINT[]) AS items,
       coalesce(list_sort(list(l_partkey) FILTER (WHERE l_partkey IS NOT NULL)), []::BIGINT[]) AS items_kept
FROM lineitem GROUP BY l_orderkey, l_linestatus
"""


def order_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts bought per order and line status, with and without repeats, in one grouping."""
    lines = read_table(spark, tables_dir, "lineitem")
    kept = baskets_from_rows(lines, ["l_orderkey", "l_linestatus"], "l_partkey", duplicates="keep")
    return kept.select(
        "l_orderkey", "l_linestatus", F.array_distinct("items").alias("items"), F.col("items").alias("items_kept")
    )
