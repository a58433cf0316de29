"""Jobs over basket export lines.

Input is a table of raw lines ``(path, line_no, line)`` (``basket_exports``
in a tables folder) or, for :func:`mine_rules`, basket text files on storage.
Each line is one basket in the comma-separated text format.  Labels get dense
ids in first-seen order (smallest path, line_no, position); mining runs on the
ids and results are decoded back to labels, which then list in first-seen
order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import normalize_labels
from basketry.operators.baskets import canonical_baskets, collapse_baskets
from basketry.operators.candidates import frequent_bucket_pairs, pair_bucket_counts
from basketry.operators.counting import k_subsets, relative_threshold, subsets_emitted
from basketry.operators.dictionary import decode_sets, decode_short_sets, encode_baskets, item_dictionary
from basketry.operators.labels import join_split_labels
from basketry.operators.mining import Level, MiningResult, frequent_itemsets, frequent_rules
from basketry.operators.rules import RULE_COLUMNS, association_rules, empty_antecedent_rules, format_rules
from basketry.session import check_output, materialize, path_exists, store, work_path
from basketry.sources.basket_text import basket_line_audit, parse_basket_lines, read_basket_text
from basketry.sources.saved_levels import BASKETS, ITEMSETS
from basketry.sources.sinks import write_counted_sets, write_rules
from basketry.sources.tables import read_table

LINE_KEY = ["path", "line_no"]
MIN_COUNT = 10
MIN_CONFIDENCE = 0.5
MAX_LENGTH = 15
HASH_BUCKETS = 100


@dataclass
class EncodedLines:
    """Parsed lines, the first-seen dictionary and the canonical id baskets."""

    lines: DataFrame
    parsed: DataFrame
    dictionary: DataFrame
    encoded: DataFrame
    canonical: DataFrame


def encode_lines(lines: DataFrame) -> EncodedLines:
    """Parse lines, number their labels in first-seen order and encode them."""
    return encode_parsed(lines, parse_basket_lines(lines))


def encode_parsed(lines: DataFrame, parsed: DataFrame) -> EncodedLines:
    """Number the labels of parsed lines in first-seen order and encode them."""
    dictionary = materialize(item_dictionary(parsed, LINE_KEY))
    encoded = encode_baskets(parsed, dictionary, LINE_KEY)
    canonical = canonical_baskets(encoded, "item_ids").withColumn("n_items", F.size("item_ids"))
    return EncodedLines(lines, parsed, dictionary, encoded, canonical)


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "basket_exports").select(*LINE_KEY, "line")


def _labelled(result: DataFrame, dictionary: DataFrame, longest: int = MAX_LENGTH) -> DataFrame:
    """Decode an id itemset table (items, ...) into labels in first-seen order."""
    return decode_short_sets(result, dictionary, longest)


def _labelled_rules(rules: DataFrame, dictionary: DataFrame, longest: int = MAX_LENGTH) -> DataFrame:
    """Decode id rules into labels; the antecedent stays in first-seen order.

    The consequent is looked up like the antecedent's items, so no rule is shuffled with its labels.
    """
    whole = rules.withColumn("_set", F.concat("antecedent", F.array("consequent"))).drop("antecedent", "consequent")
    named = decode_short_sets(whole, dictionary, longest, "_set")
    antecedent = F.slice("_set", F.lit(1), F.size("_set") - 1)
    return named.withColumns({"antecedent": antecedent, "consequent": F.element_at("_set", -1)}).drop("_set")


def _empty_levels(spark: SparkSession, out: str) -> None:
    """Overwrite every level of an earlier run with no lines, as the new run may end at an earlier one."""
    nothing = spark.createDataFrame([], "value string")
    k = 1
    while path_exists(spark, f"{out.rstrip('/')}/{k}"):
        for kind in ("2_frequent_itemsets", "1_input"):
            if path_exists(spark, f"{out.rstrip('/')}/{k}/{kind}"):
                nothing.write.mode("overwrite").text(f"{out.rstrip('/')}/{k}/{kind}")
        k += 1


def _write_level(out: str, mode: str):
    writer_mode = "overwrite" if mode == "overwrite" else "error"

    def write(level: Level) -> None:
        base = f"{out.rstrip('/')}/{level.k}"
        write_counted_sets(level.itemsets, f"{base}/2_frequent_itemsets", "items", "support", writer_mode)
        if level.k > 1:
            write_counted_sets(level.baskets, f"{base}/1_input", "items", "weight", writer_mode)

    return write


def mine_encoded(
    encoded: EncodedLines,
    threshold: int,
    max_length: int = MAX_LENGTH,
    duplicates: str = "drop",
    use_candidates: bool = False,
    hash_buckets: int | None = None,
    out: str | None = None,
    mode: str = "error",
) -> MiningResult:
    """Mine id baskets; with ``out``, write every level as ``ids<TAB>count`` lines."""
    if out is not None:
        check_output(encoded.lines.sparkSession, out, mode)
        if mode == "overwrite":
            _empty_levels(encoded.lines.sparkSession, out)
    baskets = encoded.encoded if duplicates == "keep" else encoded.canonical
    return frequent_itemsets(
        baskets.select(F.col("item_ids").alias("items")),
        threshold,
        max_length=max_length,
        duplicates=duplicates,
        use_candidates=use_candidates,
        hash_buckets=hash_buckets,
        on_level=_write_level(out, mode) if out is not None else None,
    )


def encoded_rules(
    encoded: EncodedLines, threshold: int, n: int, min_confidence: float | None, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Labelled rules found straight from the id baskets, so that no itemset or rule is shuffled."""
    baskets = encoded.canonical.select(F.col("item_ids").alias("items"))
    rules = frequent_rules(baskets, threshold, n, min_confidence, max_length)
    return _labelled_rules(rules, encoded.dictionary, max_length).select(*RULE_COLUMNS)


def mine_lines(
    lines: DataFrame,
    min_count: int | None = MIN_COUNT,
    min_support: float | None = None,
    min_confidence: float | None = MIN_CONFIDENCE,
    max_length: int = MAX_LENGTH,
    duplicates: str = "drop",
    use_candidates: bool = False,
    hash_buckets: int | None = None,
    out: str | None = None,
    mode: str = "error",
):
    """The mining job over a line table: labelled itemsets and rules.

    ``min_support`` (a fraction of all lines, blank ones included) replaces
    ``min_count`` when given.  Returns (itemsets, rules, n, threshold, result).
    """
    encoded = encode_lines(lines)
    n = lines.count()
    threshold = relative_threshold(n, min_support) if min_support is not None else int(min_count)
    result = mine_encoded(encoded, threshold, max_length, duplicates, use_candidates, hash_buckets, out, mode)
    itemsets = _labelled(result.itemsets, encoded.dictionary, max_length)
    rules = association_rules(result.itemsets, n=n, min_confidence=min_confidence)
    rules = _labelled_rules(rules, encoded.dictionary, max_length)
    rules = rules.select(*RULE_COLUMNS)
    return itemsets, rules, n, threshold, result, encoded


def mine_rules(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_count: int = MIN_COUNT,
    min_support: float | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    max_length: int = MAX_LENGTH,
    duplicates: str = "drop",
    use_candidates: bool = False,
    hash_buckets: int | None = None,
    mode: str = "error",
) -> DataFrame:
    """The whole job: basket text files in, labelled association rules out.

    Reads every file under ``input_path`` as raw basket text, builds the
    first-seen dictionary, mines all levels, writes each level under
    ``output_path/<k>/`` and the rules under ``output_path/Association_Rules``,
    and returns the rules (antecedent, consequent, support,
    antecedent_support, confidence).  Fails when ``output_path`` exists unless
    ``mode='overwrite'``.
    """
    check_output(spark, output_path, mode)
    lines = read_basket_text(spark, input_path, numbered=False)
    _, rules, n, threshold, _, encoded = mine_lines(
        lines, min_count, min_support, min_confidence, max_length, duplicates, use_candidates, hash_buckets,
        out=output_path, mode=mode,
    )
    if duplicates == "drop" and not use_candidates and not hash_buckets:
        rules = encoded_rules(encoded, threshold, n, min_confidence, max_length)
    rules = store(rules, "rules")
    write_rules(rules, output_path, mode="overwrite" if mode == "overwrite" else "error")
    return rules


# Jobs over a folder of tables -------------------------------------------------------------


def parse_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line as a raw basket: tokens exactly as written, in line order."""
    return parse_basket_lines(basket_lines(spark, tables_dir))


def audit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines the parser has to repair or interpret."""
    return basket_line_audit(basket_lines(spark, tables_dir))


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct label numbered from 1 in first-seen order."""
    encoded = encode_lines(basket_lines(spark, tables_dir))
    return encoded.dictionary.select(
        "item", "item_id", "first_path", F.col("first_line_no").cast("long").alias("first_line_no")
    )


def encoded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its labels replaced by dictionary ids, in line order."""
    return encode_lines(basket_lines(spark, tables_dir)).encoded.select(*LINE_KEY, "item_ids")


def canonical_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as its distinct ids in ascending order."""
    return encode_lines(basket_lines(spark, tables_dir)).canonical.select(*LINE_KEY, "item_ids", "n_items")


def collapsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal canonical baskets merged into one weighted basket."""
    canonical = encode_lines(basket_lines(spark, tables_dir)).canonical
    return collapse_baskets(canonical, "item_ids").select("item_ids", "weight")


def line_count(spark: SparkSession, tables_dir: str) -> int:
    return basket_lines(spark, tables_dir).count()


def label_support(lines: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Lines holding each label (repeats on a line count once), with its id."""
    parsed = parse_basket_lines(lines)
    counted = (
        parsed.select(F.explode(F.array_distinct("items")).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).cast("long").alias("support"))
    )
    if dictionary is None:
        return counted
    return counted.join(dictionary.select("item", "item_id"), "item")


def item_support_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support of every label: the number of lines that contain it."""
    encoded = encode_lines(basket_lines(spark, tables_dir))
    return label_support(encoded.lines, encoded.dictionary).select("item", "item_id", "support")


def frequent_items_relative(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """Labels whose support reaches ceil(N * fraction) of all lines."""
    encoded = encode_lines(basket_lines(spark, tables_dir))
    threshold = relative_threshold(encoded.lines.count(), fraction)
    supports = label_support(encoded.lines, encoded.dictionary)
    return supports.where(F.col("support") >= threshold).select(
        "item", "item_id", "support", F.lit(threshold).cast("long").alias("threshold")
    )


def pairs_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered pair of distinct ids of every line, however long the line."""
    canonical = encode_lines(basket_lines(spark, tables_dir)).canonical
    return k_subsets(canonical, 2, items="item_ids", keep=LINE_KEY, out="pair")


def frequent_label_pairs(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Label pairs found together on at least ``min_count`` lines, in first-seen order."""
    encoded = encode_lines(basket_lines(spark, tables_dir))
    result = mine_encoded(encoded, min_count, max_length=2)
    pairs = result.itemsets.where(F.col("size") == 2).select("items", "support")
    return _labelled(pairs, encoded.dictionary).select("items", "support")


def items_in_frequent_pairs(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Items taking part in a frequent pair, with the number of such pairs."""
    encoded = encode_lines(basket_lines(spark, tables_dir))
    result = mine_encoded(encoded, min_count, max_length=2)
    pairs = result.itemsets.where(F.col("size") == 2)
    members = pairs.select(F.explode("items").alias("item_id")).groupBy("item_id").agg(
        F.count(F.lit(1)).cast("long").alias("pairs")
    )
    return members.join(encoded.dictionary.select("item_id", "item"), "item_id").select("item_id", "item", "pairs")


def level2_baskets(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Baskets entering level 2: trimmed to frequent items, short ones dropped, equal ones merged."""
    encoded = encode_lines(basket_lines(spark, tables_dir))
    result = mine_encoded(encoded, min_count, max_length=2)
    if len(result.levels) < 2:
        return encoded.canonical.limit(0).select("item_ids", F.lit(0).cast("long").alias("weight"))
    return result.levels[1].baskets.select(F.col("items").alias("item_ids"), "weight")


def bucket_counts(spark: SparkSession, tables_dir: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Pairs of every canonical line hashed into buckets by (a + b) mod buckets."""
    canonical = encode_lines(basket_lines(spark, tables_dir)).canonical
    return pair_bucket_counts(canonical, buckets, items="item_ids").select("bucket", "support")


def bucket_filtered_pairs(
    spark: SparkSession, tables_dir: str, buckets: int = HASH_BUCKETS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Frequent pairs counted only in frequent hash buckets."""
    canonical = encode_lines(basket_lines(spark, tables_dir)).canonical
    found = frequent_bucket_pairs(canonical, buckets, min_count, items="item_ids")
    return found.select(F.col("items").alias("pair"), "bucket", "support")


def occurrence_counts(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Levels 1 and 2 counted over lines with repeats: every choice of positions counts."""
    encoded = encode_lines(basket_lines(spark, tables_dir))
    result = mine_encoded(encoded, min_count, max_length=2, duplicates="keep")
    labelled = _labelled(result.itemsets, encoded.dictionary)
    return labelled.select(F.col("size").cast("int").alias("k"), "items", "support")


def _itemsets(spark, tables_dir, **options) -> DataFrame:
    itemsets, *_ = mine_lines(basket_lines(spark, tables_dir), min_confidence=None, **options)
    return itemsets.select("items", "size", "support")


def itemsets_of_lines(
    spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "error"
) -> DataFrame:
    """All frequent label sets at count 10, every level written as ``ids<TAB>count`` lines."""
    out = out or work_path(spark, "itemsets")
    return _itemsets(spark, tables_dir, out=out, mode=mode)


def itemsets_length_capped(spark: SparkSession, tables_dir: str, max_length: int = 2) -> DataFrame:
    """Frequent label sets of at most ``max_length`` items."""
    return _itemsets(spark, tables_dir, max_length=max_length)


def itemsets_relative(spark: SparkSession, tables_dir: str, fraction: float = 0.002) -> DataFrame:
    """Frequent label sets at ceil(N * fraction) of all lines; the threshold is a column."""
    itemsets, _, _, threshold, *_ = mine_lines(
        basket_lines(spark, tables_dir), min_support=fraction, min_confidence=None
    )
    return itemsets.select("items", "size", "support", F.lit(threshold).cast("long").alias("threshold"))


def itemsets_candidate_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent label sets counting only pruned candidates, with the pair-hash filter."""
    return _itemsets(spark, tables_dir, use_candidates=True, hash_buckets=HASH_BUCKETS)


def itemsets_keep_repeats(spark: SparkSession, tables_dir: str, fraction: float = 0.05) -> DataFrame:
    """Frequent label multisets of every size with repeated labels kept: every choice of positions counts.

    The threshold is ceil(N * fraction) of all lines.  Occurrence counts are not
    anti-monotone, so the multisets of one long line of popular labels multiply
    with every size; a lower fraction needs shorter lines.
    """
    return _itemsets(spark, tables_dir, min_support=fraction, duplicates="keep")


def rules_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules of the export lines at count 10 and confidence 0.5."""
    lines = basket_lines(spark, tables_dir)
    return encoded_rules(encode_lines(lines), MIN_COUNT, lines.count(), MIN_CONFIDENCE)


def empty_antecedent_rules_of_lines(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """``{} => c`` for every label on at least ``min_count`` lines, scored against all lines."""
    lines = basket_lines(spark, tables_dir)
    n = lines.count()
    singles = label_support(lines).where(F.col("support") >= min_count)
    itemsets = singles.select(F.array("item").alias("items"), "support")
    return empty_antecedent_rules(itemsets, n).select(*RULE_COLUMNS)


def formatted_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mined rules rendered as ``{a,b} => c`` text."""
    return format_rules(rules_of_lines(spark, tables_dir)).select("antecedent", "consequent", "rule", "confidence")


def rules_text(spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "error") -> DataFrame:
    """Write the mined rules as text under OUT/Association_Rules and return the lines."""
    out = out or work_path(spark, "rules")
    rules = store(rules_of_lines(spark, tables_dir), "labelled-rules")
    target = write_rules(rules, out, mode)
    return spark.read.text(target).select(F.col("value").alias("line"))


def itemsets_text(spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "error") -> DataFrame:
    """Write every frequent level as ``ids<TAB>count`` lines under OUT/k/ and return them."""
    out = out or work_path(spark, "levels")
    _, _, _, _, result, _ = mine_lines(basket_lines(spark, tables_dir), min_confidence=None, out=out, mode=mode)
    written = spark.read.option("recursiveFileLookup", "true").text(out)
    level = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/2_frequent_itemsets/", 1)
    return written.where(level != "").select(level.cast("int").alias("k"), F.col("value").alias("line"))


def levels_with_whole_labels(
    spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "error", min_count: int = MIN_COUNT
) -> DataFrame:
    """Mine with catalog labels that hold commas kept whole; every level is written as typed Parquet.

    ``OUT/k=<k>/kind=2_frequent_itemsets`` holds the frequent sets of k labels with their
    supports and, from k = 2, ``OUT/k=<k>/kind=1_input`` the weighted baskets they were
    counted in.  Returns the written rows (k, kind, items, count).
    """
    out = out or work_path(spark, "typed-levels")
    check_output(spark, out, mode)
    lines = basket_lines(spark, tables_dir)
    whole = join_split_labels(parse_basket_lines(lines), read_table(spark, tables_dir, "product_catalog"), LINE_KEY)
    encoded = encode_parsed(lines, materialize(whole))
    result = mine_encoded(encoded, min_count)

    def counted(sets: DataFrame, k: Column, kind: str, count: str) -> DataFrame:
        return sets.select(k.cast("int").alias("k"), F.lit(kind).alias("kind"), "items", F.col(count).alias("count"))

    labelled = _labelled(counted(result.itemsets, F.col("size"), ITEMSETS, "support"), encoded.dictionary)
    inputs = [counted(level.baskets, F.lit(level.k), BASKETS, "weight") for level in result.levels[1:]]
    if inputs:
        # Baskets can be far longer than the sets found in them.
        baskets = decode_sets(reduce(DataFrame.unionByName, inputs), encoded.dictionary, key=["k", "kind", "items"])
        labelled = labelled.unionByName(baskets)
    labelled.write.mode("overwrite" if mode == "overwrite" else "error").partitionBy("k", "kind").parquet(out)
    return spark.read.schema(labelled.schema).parquet(out).select(*labelled.columns)


def level_profile(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Per level: frequent sets found, and rows, weight and subsets of the baskets counted."""
    encoded = encode_lines(basket_lines(spark, tables_dir))
    result = mine_encoded(encoded, min_count)
    first = encoded.canonical.agg(
        F.lit(1).alias("k"),
        F.count(F.lit(1)).cast("long").alias("basket_rows"),
        F.count(F.lit(1)).cast("long").alias("total_weight"),
        F.sum(subsets_emitted("item_ids", 1)).cast("long").alias("subsets_emitted"),
    )
    rows = [first.withColumn("itemsets", F.lit(result.levels[0].itemsets.count()).cast("long"))]
    for level in result.levels[1:]:
        stats = level.baskets.agg(
            F.lit(level.k).alias("k"),
            F.count(F.lit(1)).cast("long").alias("basket_rows"),
            F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("total_weight"),
            F.coalesce(F.sum(subsets_emitted("items", level.k)), F.lit(0))
            .cast("long")
            .alias("subsets_emitted"),
        )
        rows.append(stats.withColumn("itemsets", F.lit(level.itemsets.count()).cast("long")))
    profile = rows[0]
    for row in rows[1:]:
        profile = profile.unionByName(row)
    return profile.select(F.col("k").cast("int").alias("k"), "itemsets", "basket_rows", "total_weight", "subsets_emitted")


def rule_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mined rules summarised by antecedent size."""
    rules = rules_of_lines(spark, tables_dir)
    return rules.groupBy(F.size("antecedent").alias("antecedent_size")).agg(
        F.count(F.lit(1)).cast("long").alias("rules"),
        F.sum(F.when(F.col("confidence") == 0.5, 1).otherwise(0)).cast("long").alias("at_threshold"),
        F.sum(F.when(F.col("confidence") == 1.0, 1).otherwise(0)).cast("long").alias("certain"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )


def normalized_itemsets(spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Frequent sets after folding label spellings (NFC, lower case, single blanks).

    Only distinct labels go through the Python folding helper; lines are then
    re-expressed in folded labels with a join and a regroup per line.
    """
    parsed = parse_basket_lines(basket_lines(spark, tables_dir))
    tokens = parsed.select(*LINE_KEY, F.explode("items").alias("item"))
    folded = materialize(
        tokens.select("item").distinct().select("item", normalize_labels("item").alias("label"))
    )
    relabelled = tokens.join(folded, "item").where(F.col("label") != "")
    baskets = relabelled.groupBy(*LINE_KEY).agg(F.collect_set("label").alias("items"))
    result = frequent_itemsets(baskets, min_count)
    return result.itemsets.select("items", "size", "support")
