"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.session import work_path


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once as Parquet in shared storage and return the stored rows.

    This cuts the lineage: later steps read the files, also after executors
    are lost, and steps that would not repeat exactly run only once.
    ``options`` are those of Spark's Parquet writer.
    """
    path = work_path(df.sparkSession, f"llm/{name}")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
