"""Jobs over the till feed: clean lines, receipt baskets, mining and reports.

A receipt (txn_id) is one basket of distinct product codes (sku) from its sale
lines.  N, the basket count behind relative thresholds and empty-antecedent
rules, counts every receipt, also those without a sale line.  Copies and
resends of a line never add support.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.counting import k_subsets, relative_threshold, threshold_column
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rules import (
    RULE_COLUMNS,
    association_rules,
    filter_min_confidence,
    held_rules,
    with_shorter_confidence,
)
from basketry.session import materialize, work_path
from basketry.sources.sinks import write_table
from basketry.sources.tables import read_table
from basketry.sources.till import (
    LINE_COLUMNS,
    baskets_from_till_rows,
    clean_till_lines,
    is_sale,
    merge_load_batches,
)

MAX_LENGTH = 15
MIN_CONFIDENCE = 0.5


def till_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "till_rows").select(*LINE_COLUMNS)


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_directory")


def receipts(rows: DataFrame) -> int:
    """N: the number of distinct receipts in the feed."""
    return rows.select("txn_id").distinct().count()


def clean_lines(spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "overwrite") -> DataFrame:
    """One row per receipt line (latest load wins), written as a table clustered by key.

    Writing is idempotent: the same feed always gives the same table.
    """
    out = out or work_path(spark, "clean-lines")
    cleaned = clean_till_lines(till_rows(spark, tables_dir))
    return write_table(cleaned, out, mode, sort_by=["txn_id", "line_no"])


def merged_lines(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The till feed upserted into a line table in daily load batches, resumable after a stop."""
    target = target or work_path(spark, "merged-lines")
    return merge_load_batches(till_rows(spark, tables_dir), target)


def receipt_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket of distinct sale product codes per receipt."""
    return baskets_from_till_rows(till_rows(spark, tables_dir))


def basket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N of both basket sources: export lines (every line) and distinct receipts."""
    lines = read_table(spark, tables_dir, "basket_exports")
    line_n = lines.agg(F.lit("basket_exports").alias("source"), F.count(F.lit(1)).cast("long").alias("n"))
    receipt_n = till_rows(spark, tables_dir).select("txn_id").distinct().agg(
        F.lit("till_rows").alias("source"), F.count(F.lit(1)).cast("long").alias("n")
    )
    return line_n.unionByName(receipt_n)


def _mined_receipts(rows: DataFrame, fraction: float, max_length: int = MAX_LENGTH, baskets: DataFrame | None = None):
    # One basket row per receipt, empty ones included, so N is their count.
    baskets = baskets if baskets is not None else materialize(baskets_from_till_rows(rows))
    n = baskets.count()
    threshold = relative_threshold(n, fraction)
    result = frequent_itemsets(baskets.select("items"), threshold, max_length)
    return materialize(result.itemsets.select("items", F.col("size").cast("int").alias("size"), "support")), n


def receipt_itemsets(
    spark: SparkSession, tables_dir: str, fraction: float = 0.001, out: str | None = None, mode: str = "error"
) -> DataFrame:
    """Frequent product sets at ceil(N * fraction) receipts, written as a table."""
    out = out or work_path(spark, "receipt-itemsets")
    itemsets, _ = _mined_receipts(till_rows(spark, tables_dir), fraction)
    return write_table(itemsets, out, mode, sort_by=["size", "items"])


def _receipt_rules(
    rows: DataFrame, fraction: float, min_confidence: float, baskets: DataFrame | None = None
) -> DataFrame:
    itemsets, n = _mined_receipts(rows, fraction, baskets=baskets)
    return association_rules(itemsets, n=n, min_confidence=min_confidence).select(*RULE_COLUMNS)


def receipt_rules(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.001,
    min_confidence: float = MIN_CONFIDENCE,
    out: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Rules 'these products, therefore that one', written as a table."""
    out = out or work_path(spark, "receipt-rules")
    rules = _receipt_rules(till_rows(spark, tables_dir), fraction, min_confidence)
    return write_table(rules, out, mode, sort_by=["consequent"])


def _attribute_baskets(rows: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Receipt baskets of a catalog attribute (brand, department); unknown codes dropped."""
    sales = clean_till_lines(rows.repartition("txn_id")).where(is_sale()).select("txn_id", "sku")
    named = sales.join(products.select("sku", F.col(attribute).alias("value")), "sku")
    return named.groupBy("txn_id").agg(F.collect_set("value").alias("items"))


def brand_itemsets(spark: SparkSession, tables_dir: str, fraction: float = 0.005) -> DataFrame:
    """Frequent sets of brands bought together in one receipt."""
    rows = till_rows(spark, tables_dir)
    threshold = relative_threshold(receipts(rows), fraction)
    baskets = _attribute_baskets(rows, catalog(spark, tables_dir), "brand")
    result = frequent_itemsets(baskets, threshold, MAX_LENGTH)
    return result.itemsets.select("items", F.col("size").cast("int").alias("size"), "support")


def department_rules(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules between store departments, empty antecedents against N included."""
    rows = till_rows(spark, tables_dir)
    n = receipts(rows)
    baskets = _attribute_baskets(rows, catalog(spark, tables_dir), "department")
    result = frequent_itemsets(baskets, relative_threshold(n, fraction), MAX_LENGTH)
    itemsets = materialize(result.itemsets)
    return association_rules(itemsets, n=n, min_confidence=min_confidence).select(*RULE_COLUMNS)


def region_rules(
    spark: SparkSession, tables_dir: str, fraction: float = 0.002, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Product rules mined separately per store region, each against its own N."""
    rows = till_rows(spark, tables_dir)
    regions = stores(spark, tables_dir).select("store_id", "region")
    baskets = baskets_from_till_rows(rows).join(regions, "store_id")
    counts = materialize(baskets.groupBy("region").agg(F.count(F.lit(1)).cast("long").alias("n")))
    thresholds = counts.select("region", threshold_column("n", fraction).alias("threshold"))
    result = frequent_itemsets(baskets.select("region", "items"), thresholds, MAX_LENGTH, group_cols=["region"])
    itemsets = materialize(result.itemsets)
    rules = association_rules(itemsets, n=counts, min_confidence=min_confidence, group_cols=["region"])
    return rules.select("region", *RULE_COLUMNS)


def card_history_itemsets(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, max_length: int = 3
) -> DataFrame:
    """Product sets held by many loyalty cards over each card's whole history.

    A card's basket is every product it ever bought, so a shared card makes one
    very long basket; subsets are generated only along frequent prefixes.
    """
    lines = clean_till_lines(till_rows(spark, tables_dir))
    sales = lines.where(is_sale() & F.col("card_id").isNotNull())
    baskets = materialize(sales.groupBy("card_id").agg(F.collect_set("sku").alias("items")))
    threshold = relative_threshold(baskets.count(), fraction)
    result = frequent_itemsets(baskets.select("items"), threshold, max_length)
    return result.itemsets.select("items", F.col("size").cast("int").alias("size"), "support")


def monthly_frequent_pairs(spark: SparkSession, tables_dir: str, fraction: float = 0.002) -> DataFrame:
    """Frequent product pairs per sale month, each month against its own receipt count."""
    baskets = baskets_from_till_rows(till_rows(spark, tables_dir)).withColumn("month", F.trunc("sold_on", "month"))
    counts = materialize(baskets.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("baskets")))
    thresholds = counts.select("month", threshold_column("baskets", fraction).alias("threshold"))
    result = frequent_itemsets(baskets.select("month", "items"), thresholds, 2, group_cols=["month"])
    pairs = result.itemsets.where(F.col("size") == 2)
    return pairs.join(counts, "month").select("month", "items", "support", "baskets")


def _single_supports(itemsets: DataFrame) -> DataFrame:
    return itemsets.where("size = 1").select(F.col("items")[0].alias("item"), "support")


def rule_recommendations(spark: SparkSession, tables_dir: str, fraction: float = 0.001) -> DataFrame:
    """Products to suggest per receipt: consequents of rules whose antecedent it holds.

    The best confidence per receipt and product decides.
    """
    baskets = materialize(baskets_from_till_rows(till_rows(spark, tables_dir)).select("txn_id", "items"))
    itemsets, n = _mined_receipts(baskets, fraction, baskets=baskets)
    rules = materialize(association_rules(itemsets, n=n, min_confidence=MIN_CONFIDENCE))
    held = held_rules(baskets, rules, _single_supports(itemsets), ["txn_id"])
    return held.where(~F.array_contains("items", F.col("consequent"))).groupBy(
        "txn_id", F.col("consequent").alias("sku")
    ).agg(F.max("confidence").alias("confidence"), F.count(F.lit(1)).cast("long").alias("rules"))


def rule_scores(spark: SparkSession, tables_dir: str, fraction: float = 0.001) -> DataFrame:
    """The receipt rules with lift and conviction, those that a shorter rule already covers marked.

    A rule is redundant when a part of its antecedent predicts the same product with at
    least the same confidence.
    """
    itemsets, n = _mined_receipts(till_rows(spark, tables_dir), fraction)
    scored = with_shorter_confidence(association_rules(itemsets, n=n, min_confidence=None))
    rules = filter_min_confidence(scored, MIN_CONFIDENCE)
    singles = _single_supports(itemsets).select(F.col("item").alias("consequent"), F.col("support").alias("consequent_support"))
    share = F.col("consequent_support") / F.lit(float(n))
    return rules.join(singles, "consequent").select(
        "antecedent",
        "consequent",
        "support",
        "confidence",
        "consequent_support",
        (F.col("confidence") / share).alias("lift"),
        F.when(F.col("confidence") < 1, (1 - share) / (1 - F.col("confidence"))).alias("conviction"),
        F.coalesce(F.col("shorter_confidence") >= F.col("confidence"), F.lit(False)).alias("redundant"),
    )


def rule_holdout(
    spark: SparkSession, tables_dir: str, first_test_day: str = "2026-01-01", fraction: float = 0.002
) -> DataFrame:
    """Rules of the receipts before ``first_test_day`` and how they do on the later ones."""
    baskets = materialize(baskets_from_till_rows(till_rows(spark, tables_dir)).select("txn_id", "sold_on", "items"))
    is_test = F.col("sold_on") >= F.lit(first_test_day).cast("date")
    train, test = baskets.where(~is_test), baskets.where(is_test)
    itemsets, n = _mined_receipts(train, fraction, baskets=train)
    rules = materialize(association_rules(itemsets, n=n, min_confidence=MIN_CONFIDENCE))
    held = held_rules(test, rules, _single_supports(itemsets), ["txn_id"]).groupBy("antecedent", "consequent").agg(
        F.count("*").alias("held"), F.sum(F.array_contains("items", F.col("consequent")).cast("long")).alias("kept")
    )
    # An empty antecedent is in every receipt, so its rule holds wherever the product was bought.
    bought = test.select(F.explode("items").alias("consequent")).groupBy("consequent").agg(F.count("*").alias("kept"))
    always = bought.select(F.array().cast("array<string>").alias("antecedent"), "consequent", F.lit(0).alias("held"), "kept")
    tested = rules.join(held.unionByName(always), ["antecedent", "consequent"], "left").fillna(0, ["held", "kept"])
    tested = tested.withColumn("held", F.when(F.size("antecedent") == 0, F.lit(test.count())).otherwise(F.col("held")).cast("long"))
    return tested.select(
        "antecedent",
        "consequent",
        F.col("confidence").alias("train_confidence"),
        F.col("held").alias("test_antecedent_support"),
        F.col("kept").alias("test_support"),
        F.when(F.col("held") > 0, F.col("kept") / F.col("held")).alias("test_confidence"),
    )


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product code: how receipt labels deviate from the catalog label."""
    lines = clean_till_lines(till_rows(spark, tables_dir)).where(F.col("sku").isNotNull())
    named = lines.join(catalog(spark, tables_dir).select("sku", F.col("label").alias("catalog_label")), "sku", "left")
    off = F.col("label").isNotNull() & (F.col("catalog_label").isNull() | (F.col("label") != F.col("catalog_label")))
    return named.groupBy("sku", "catalog_label").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count("label").cast("long").alias("labelled_lines"),
        F.countDistinct("label").cast("long").alias("variants"),
        F.sum(F.when(off, 1).otherwise(0)).cast("long").alias("off_catalog_lines"),
    )


def unknown_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes of till lines that the catalog does not list."""
    lines = clean_till_lines(till_rows(spark, tables_dir)).where(F.col("sku").isNotNull())
    unknown = lines.join(catalog(spark, tables_dir).select("sku"), "sku", "left_anti")
    return unknown.groupBy("sku").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(F.when(F.col("status") == "sale", 1).otherwise(0)).cast("long").alias("sale_lines"),
        F.countDistinct("txn_id").cast("long").alias("receipts"),
        F.countDistinct("store_id").cast("long").alias("stores"),
    )


# Approximate reports --------------------------------------------------------------------

# Relative standard error of the HyperLogLog++ sketches behind the estimates.
SKETCH_RSD = 0.005
# Sketches per product have 2 ** 16 registers (standard error 0.4 %) and stay small for rare products.
PRODUCT_SKETCH_BITS = 16


def _sketched_receipts() -> Column:
    """Estimated number of distinct receipts of a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("txn_id", PRODUCT_SKETCH_BITS))


def approx_item_support(
    spark: SparkSession, tables_dir: str, report: float = 0.005, floor: float = 0.004
) -> DataFrame:
    """Estimated receipt supports of the popular products, without building baskets.

    Each product's distinct receipts are counted with a HyperLogLog sketch over its
    sale lines, as last loaded, so a hot product costs one sketch per partition.  Products are reported
    when the estimate clears the midpoint between ``floor`` and ``report``,
    which the sketch error keeps on the right side of both bounds.
    """
    rows = clean_till_lines(till_rows(spark, tables_dir))
    n = rows.agg(F.approx_count_distinct("txn_id", SKETCH_RSD).alias("n")).first()["n"]
    cut = (report + floor) / 2.0 * n
    supports = rows.where(is_sale()).groupBy("sku").agg(_sketched_receipts().cast("double").alias("support"))
    return supports.where(F.col("support") >= F.lit(cut))


def approx_frequent_pairs(
    spark: SparkSession, tables_dir: str, report: float = 0.002, floor: float = 0.0015
) -> DataFrame:
    """Frequent product pairs, pruned by sketched item supports before any basket is built.

    A pair can only reach ``floor`` when both products do, so products are
    first screened with HyperLogLog supports (with a safety margin for the
    sketch error), only their sale lines are grouped into receipts, and the
    pairs of those short baskets are counted exactly.  Pairs are reported at
    the midpoint between ``floor`` and ``report``.
    """
    rows = clean_till_lines(till_rows(spark, tables_dir))
    n = receipts(rows)
    margin = 1.0 - 6 * SKETCH_RSD
    supports = rows.where(is_sale()).groupBy("sku").agg(_sketched_receipts().alias("est"))
    screened = supports.where(F.col("est") >= F.lit(floor * n * margin)).select("sku")
    sales = rows.where(is_sale()).select("txn_id", "sku").join(screened, "sku", "left_semi")
    baskets = sales.groupBy("txn_id").agg(F.sort_array(F.collect_set("sku")).alias("items"))
    pairs = k_subsets(baskets, 2, keep=[])
    counted = pairs.groupBy("items").agg(F.count(F.lit(1)).cast("double").alias("support"))
    return counted.where(F.col("support") >= F.lit((report + floor) / 2.0 * n))


def approx_distinct_items_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: distinct products sold (HyperLogLog++ estimate) and exact receipts.

    The two are counted apart: beside an exact distinct count, Spark would keep
    one sketch for every receipt instead of one for every store.
    """
    sales = till_rows(spark, tables_dir).where(is_sale())
    products = sales.groupBy("store_id").agg(
        F.approx_count_distinct("sku", SKETCH_RSD).cast("double").alias("distinct_skus")
    )
    receipts_of = sales.select("store_id", "txn_id").distinct().groupBy("store_id").agg(F.count("*").alias("receipts"))
    return products.join(receipts_of, "store_id")
