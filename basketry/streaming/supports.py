"""Structured Streaming jobs that keep item supports and rules current.

Every job reads files as they arrive in a folder (Parquet till lines, or
basket text files) and keeps its progress in a checkpoint, so a restart
resumes where it stopped and no file is read twice.  At most one stateful
operator runs per stream: a deduplication on the key that must count once.
Counts leave each micro-batch as increments through ``foreachBatch``; a
batch's increments are written under its batch id with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
The current result is the sum of all increments.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.functions.dates import utc_date
from basketry.functions.text import basket_tokens
from basketry.operators.counting import relative_threshold
from basketry.operators.dictionary import decode_short_sets
from basketry.operators.mining import frequent_itemsets
from basketry.operators.numbering import number_rows
from basketry.operators.rules import RULE_COLUMNS, association_rules
from basketry.session import materialize, path_exists
from basketry.sources.till import LINE_COLUMNS, baskets_from_dealt_rows, is_sale

LATE_AFTER = "7 days"
MAX_LENGTH = 15
# Parts that the landed till lines of a rule refresh are stored in.  Stored lines rely on it: never change it.
LINE_BUCKETS = 128
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on local disk and saves changes only; the default holds and copies all of it in memory for every batch.
DISK_STATE = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session names a state store itself."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    if "HDFSBacked" not in (before[STATE_STORE] or "HDFSBacked"):
        yield
        return
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _increment_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


def _run(stream: DataFrame, sink, checkpoint: str, name: str, once: bool = True) -> None:
    query = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode("append")
    query = query.foreachBatch(sink)
    query = query.trigger(availableNow=True) if once else query.trigger(processingTime="1 minute")
    with _disk_state(stream.sparkSession):
        handle = query.start()
    if once:
        handle.awaitTermination()


def till_stream(spark: SparkSession, source: str, schema: StructType, max_files: int = 31) -> DataFrame:
    """Till lines read from Parquet files arriving in ``source``, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", "true")
        .parquet(source)
        .select(*LINE_COLUMNS)
    )


def stream_item_support(spark: SparkSession, source: str, out: str, schema: StructType, max_files: int = 31) -> DataFrame:
    """Receipt supports of every product over the till stream, robust to resends and restarts.

    Each line yields a receipt key and, for sale lines, a (receipt, product)
    key; one deduplication over both keeps every pair once however late its
    copies arrive.  Returns (sku, support, receipts_seen).
    """
    lines = till_stream(spark, source, schema, max_files)
    marks = lines.select(
        "txn_id",
        F.explode(
            F.array(
                F.struct(F.lit("receipt").alias("kind"), F.lit(None).cast("string").alias("sku")),
                F.when(is_sale(), F.struct(F.lit("sku").alias("kind"), F.col("sku").alias("sku"))),
            )
        ).alias("mark"),
    ).where(F.col("mark").isNotNull()).select("txn_id", "mark.kind", "mark.sku")
    unique = marks.dropDuplicates(["txn_id", "kind", "sku"])
    increments = f"{out}/increments"

    def sink(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("kind", "sku").agg(F.count(F.lit(1)).cast("long").alias("n"))
        _increment_writer(increments)(counted, batch_id)

    _run(unique, sink, f"{out}/checkpoint", "item_support")
    return item_support_result(spark, out)


def item_support_result(spark: SparkSession, out: str) -> DataFrame:
    totals = spark.read.parquet(f"{out}/increments").groupBy("kind", "sku").agg(F.sum("n").alias("n"))
    receipts = totals.where(F.col("kind") == "receipt").agg(F.sum("n")).first()[0] or 0
    supports = totals.where(F.col("kind") == "sku").select("sku", F.col("n").cast("long").alias("support"))
    return supports.withColumn("receipts_seen", F.lit(int(receipts)).cast("long"))


def stream_daily_item_support(
    spark: SparkSession, source: str, out: str, schema: StructType, max_files: int = 31
) -> DataFrame:
    """Daily receipt supports per product, ignoring lines loaded over 7 days after the sale.

    Late lines are dropped by rule, never by arrival order.  The watermark on
    sold_at (7 days, as for lateness) bounds the deduplication state: with
    files arriving in load order it never passes an in-time line.  Returns
    (day, sku, support).
    """
    lines = till_stream(spark, source, schema, max_files)
    in_time = lines.where(F.col("loaded_at") <= F.col("sold_at") + F.expr(f"INTERVAL {LATE_AFTER}"))
    sales = in_time.where(is_sale()).select("txn_id", "sku", "sold_at", utc_date("sold_at").alias("day"))
    unique = sales.withWatermark("sold_at", LATE_AFTER).dropDuplicatesWithinWatermark(["txn_id", "sku", "day"])
    increments = f"{out}/increments"

    def sink(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("day", "sku").agg(F.count(F.lit(1)).cast("long").alias("n"))
        _increment_writer(increments)(counted, batch_id)

    _run(unique, sink, f"{out}/checkpoint", "daily_item_support")
    return spark.read.parquet(increments).groupBy("day", "sku").agg(F.sum("n").cast("long").alias("support"))


def stream_basket_file_support(
    spark: SparkSession, source: str, out: str, max_files: int | None = None, max_bytes: int = 1 << 30
) -> DataFrame:
    """Label supports over basket text files as they arrive; each file is read once.

    Every line adds one to each distinct label on it and one to the line
    count.  A micro-batch takes files of ``max_bytes`` together, however small they
    are, or ``max_files`` files when that is given.  Returns (item, support, lines_seen).
    """
    limit = ("maxBytesPerTrigger", max_bytes) if max_files is None else ("maxFilesPerTrigger", max_files)
    lines = (
        spark.readStream.option(*limit)
        .option("recursiveFileLookup", "true")
        .text(source)
    )
    marks = lines.select(
        F.explode(
            F.concat(
                F.transform(
                    F.array_distinct(basket_tokens("value")),
                    lambda x: F.struct(F.lit("item").alias("kind"), x.alias("item")),
                ),
                F.array(F.struct(F.lit("line").alias("kind"), F.lit(None).cast("string").alias("item"))),
            )
        ).alias("mark")
    ).select("mark.kind", "mark.item")
    increments = f"{out}/increments"

    def sink(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("kind", "item").agg(F.count(F.lit(1)).cast("long").alias("n"))
        _increment_writer(increments)(counted, batch_id)

    _run(marks, sink, f"{out}/checkpoint", "basket_file_support")
    totals = spark.read.parquet(increments).groupBy("kind", "item").agg(F.sum("n").alias("n"))
    seen = totals.where(F.col("kind") == "line").agg(F.sum("n")).first()[0] or 0
    supports = totals.where(F.col("kind") == "item").select("item", F.col("n").cast("long").alias("support"))
    return supports.withColumn("lines_seen", F.lit(int(seen)).cast("long"))


def _last_refresh(spark: SparkSession, out: str) -> int:
    """The last micro-batch whose rules are complete, -1 before the first."""
    log = f"{out}/refreshed"
    if not path_exists(spark, log):
        return -1
    last = spark.read.schema("batch_id long").parquet(log).agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def current_rules(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete rule table that ``stream_rules_refresh`` wrote under ``out``."""
    return spark.read.parquet(f"{out}/rules/v={_last_refresh(spark, out)}")


@contextmanager
def _line_table(spark: SparkSession, path: str, schema: StructType) -> Iterator[str]:
    """A name for the till lines under ``path``, which are stored in buckets of receipts.

    Only the name goes away at the end; the lines stay for the next start.
    """
    name = f"basketry_lines_{uuid.uuid4().hex}"
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (txn_id) INTO {LINE_BUCKETS} BUCKETS "
        f"LOCATION '{quoted}'"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def _landed_rules(lines: DataFrame, fraction: float, min_confidence: float) -> DataFrame:
    """The rules of till lines that are dealt out by receipt.

    Baskets are cut down to the frequent products, and these to short numbers, where the
    receipts lie; only then are they shuffled for mining.
    """
    baskets = baskets_from_dealt_rows(lines).select("txn_id", "items").persist(StorageLevel.MEMORY_AND_DISK)
    n = baskets.count()  # receipts without a sale line are empty baskets
    threshold = relative_threshold(n, fraction)
    tokens = baskets.select("txn_id", F.explode("items").alias("item"))
    frequent = tokens.groupBy("item").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= threshold)
    # Numbered in ascending order, so that sets of numbers are in the order of their products.
    products = materialize(number_rows(frequent.select("item"), ["item"], name="item_id"))
    # A share of all receipts is reached by few products, however many receipts there are.
    numbered = tokens.join(F.broadcast(products), "item").groupBy("txn_id").agg(
        F.collect_list(F.col("item_id").cast("int")).alias("items")
    )
    found = frequent_itemsets(numbered.select("items"), threshold).itemsets
    baskets.unpersist()
    itemsets = materialize(decode_short_sets(found, products, MAX_LENGTH))
    return association_rules(itemsets, n=n, min_confidence=min_confidence).select(*RULE_COLUMNS)


def stream_rules_refresh(
    spark: SparkSession,
    source: str,
    out: str,
    schema: StructType,
    fraction: float = 0.001,
    min_confidence: float = 0.5,
    max_files: int = 200,
) -> DataFrame:
    """Keep the till rules current: each micro-batch lands its lines, then the rules are re-derived.

    Lines land in ``out/lines``, dealt out by receipt once, so that a refresh builds the
    baskets of all landed lines without shuffling any line again.  A batch replayed after
    a failure adds copies of its lines, which never count twice.  After every batch the
    rules of all landed lines are written as a new version ``out/rules/v=<n>`` and then
    named in ``out/refreshed``, so readers of ``current_rules`` see a whole table at any
    time and rules that stopped holding disappear.  Returns the final rules.
    """
    stream = till_stream(spark, source, schema, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _last_refresh(spark, out):
            return  # a replay of a batch whose rules are complete
        batch.repartition(LINE_BUCKETS, "txn_id").write.insertInto(landed)
        spark.catalog.refreshTable(landed)  # the batch was written by the stream's own session
        rules = _landed_rules(spark.table(landed), fraction, min_confidence)
        rules.write.mode("overwrite").parquet(f"{out}/rules/v={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{out}/refreshed")

    with _line_table(spark, f"{out}/lines", stream.schema) as landed:
        _run(stream, sink, f"{out}/checkpoint", "rules_refresh")
    return current_rules(spark, out)
