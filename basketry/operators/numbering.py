"""Dense row numbering that does not funnel all rows through one task.

``row_number()`` over a window without ``partitionBy`` moves every row to a
single partition.  Here the rows are range-partitioned and sorted instead, each
partition counts its rows per group, and a running sum over those few counts
gives every partition its starting offset.  Only the small table of counts is
windowed; a group larger than a partition is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order_by`` order within each ``partition_by`` group.

    The ordering columns should make rows unique within a group; ties get
    distinct numbers in an arbitrary order.
    """
    groups = list(partition_by)
    keys = groups + list(order_by)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = materialize(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn(
            "_seq", F.monotonically_increasing_id()
        )
    )
    blocks = tagged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = tagged.join(blocks.drop("_rows"), ["_part", *groups])
    position = F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(1)
    return numbered.withColumn(name, position.cast("int")).drop("_part", "_seq", "_first", "_offset")
