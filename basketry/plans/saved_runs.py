"""Jobs over the saved level files of earlier mining runs.

Input is a table of raw lines ``(path, line_no, line)`` (``mining_runs`` in a
tables folder) from paths ``runs/<run>/<k>/<kind>/part-*``.  Ids mean nothing
outside their run, so every job groups by ``run_id`` and runs never mix.  All
part files of a level form one level.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import canonical_baskets, collapse_baskets, trim_baskets
from basketry.operators.candidates import candidate_join, candidate_prune, count_candidates
from basketry.operators.counting import itemset_support
from basketry.operators.mining import frequent_itemsets
from basketry.operators.numbering import number_rows
from basketry.operators.rules import RULE_COLUMNS, association_rules, rule_candidates, rule_confidence
from basketry.session import check_output, materialize, work_path
from basketry.sources.saved_levels import BASKETS, ITEMSETS, load_saved_levels, quarantine_saved_levels
from basketry.sources.sinks import UNSAFE_LABEL, counted_set_text, with_rule_lines, write_table
from basketry.sources.tables import read_table

MIN_COUNT = 10
MIN_CONFIDENCE = 0.5
MAX_LENGTH = 15
RUN = ["run_id"]
# Small jobs that write the rules of one run each run side by side.
RUNS_AT_ONCE = 6


def run_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mining_runs").select("path", "line_no", "line")


def saved_itemsets(levels: DataFrame) -> DataFrame:
    """Frequent itemsets per (run_id, k) as sorted id sets; a set listed twice keeps its larger count."""
    sets = canonical_baskets(levels.where(F.col("kind") == ITEMSETS), "items")
    return sets.groupBy("run_id", "k", "items").agg(F.max("count").alias("support"))


def saved_baskets(levels: DataFrame) -> DataFrame:
    """Weighted baskets per (run_id, k) as sorted id sets; every line adds its weight."""
    lines = canonical_baskets(levels.where(F.col("kind") == BASKETS), "items")
    return lines.select("run_id", "k", "items", F.col("count").alias("weight"))


def _levels_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_saved_levels(run_lines(spark, tables_dir))


def load_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable saved line as typed ids and a count."""
    return _levels_of(spark, tables_dir)


def quarantine(spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "error") -> DataFrame:
    """Saved lines that cannot be read, with the reason; written as their own table."""
    out = out or work_path(spark, "quarantine")
    rejected = quarantine_saved_levels(run_lines(spark, tables_dir))
    return write_table(rejected, out, mode, sort_by=["path", "line_no"])


def joined_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate (k+1)-sets of every saved level: unions of two k-sets sharing k - 1 ids."""
    sets = saved_itemsets(_levels_of(spark, tables_dir))
    return candidate_join(sets, "items", ["run_id", "k"]).select("run_id", "k", "items")


def _pruned(levels: DataFrame) -> DataFrame:
    sets = materialize(saved_itemsets(levels))
    joined = candidate_join(sets, "items", ["run_id", "k"])
    return candidate_prune(joined, sets, "items", ["run_id", "k"]).select("run_id", "k", "items")


def pruned_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates whose every k-subset is a saved itemset of the same run and level."""
    return _pruned(_levels_of(spark, tables_dir))


def _sizes(df: DataFrame, column: str) -> list[int]:
    """The few distinct level numbers present (at most the length cap)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def counted_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pruned candidates counted in the run's saved weighted baskets of the next level."""
    levels = materialize(_levels_of(spark, tables_dir))
    candidates = materialize(_pruned(levels).withColumn("level", F.col("k") + 1))
    baskets = saved_baskets(levels).withColumnRenamed("k", "level")
    parts = []
    for level in _sizes(candidates, "level"):
        wanted = candidates.where(F.col("level") == level).select("run_id", "items")
        counted = count_candidates(baskets.where(F.col("level") == level), wanted, level, group_cols=RUN)
        parts.append(counted.select("run_id", F.lit(level).alias("level"), "items", "support"))
    if not parts:
        return candidates.limit(0).select("run_id", "level", "items", F.lit(0).cast("long").alias("support"))
    return reduce(DataFrame.unionByName, parts)


def resumed_level(
    spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "error", min_count: int = MIN_COUNT
) -> DataFrame:
    """Count the next level of every run in the table of saved lines."""
    return resume_runs(run_lines(spark, tables_dir), out or work_path(spark, "resumed"), mode, min_count)


def _next_baskets(baskets: DataFrame, found: DataFrame) -> DataFrame:
    """The baskets entering the level after ``found``: items of its sets only, and more of them than a set has."""
    level = ["run_id", "k"]
    merged = collapse_baskets(baskets, weight="weight", group_cols=level)
    trimmed = trim_baskets(merged, found.select(*level, F.explode("items").alias("item")), group_cols=level)
    long_enough = trimmed.where(F.size("items") > F.col("k")).withColumn("k", F.col("k") + 1)
    return collapse_baskets(long_enough, weight="weight", group_cols=level)


def resume_runs(lines: DataFrame, out: str, mode: str = "error", min_count: int = MIN_COUNT) -> DataFrame:
    """Count level K+1 of every run from its saved baskets, K its last saved itemset level.

    Earlier levels are read, not recomputed.  The new itemsets and the baskets
    entering the level after them are written as ``ids<TAB>count`` lines under
    ``OUT/runs/run_id=<run>/k=<k>/kind=<kind>/``, which ``load_saved_levels``
    reads, so a resumed run can be resumed again.
    """
    levels = materialize(load_saved_levels(lines))
    last = levels.where(F.col("kind") == ITEMSETS).groupBy("run_id").agg(F.max("k").alias("last_k"))
    baskets = saved_baskets(levels).join(last, "run_id").where(F.col("k") == F.col("last_k") + 1)
    baskets = materialize(baskets.select("run_id", "k", "items", "weight"))
    parts = []
    for k in _sizes(baskets, "k"):
        counts = itemset_support(baskets.where(F.col("k") == k), k, group_cols=RUN)
        parts.append(counts.where(F.col("support") >= min_count).select("run_id", F.lit(k).alias("k"), "items", "support"))
    if not parts:
        found = baskets.limit(0).select("run_id", "k", "items", F.lit(0).cast("long").alias("support"))
    else:
        found = materialize(reduce(DataFrame.unionByName, parts))
    itemset_lines = found.select(
        "run_id", "k", F.lit(ITEMSETS).alias("kind"), counted_set_text("items", "support").alias("value")
    )
    basket_lines = _next_baskets(baskets, found).select(
        "run_id", "k", F.lit(BASKETS).alias("kind"), counted_set_text("items", "weight").alias("value")
    )
    writer_mode = "overwrite" if mode == "overwrite" else "errorifexists"
    # Without this every task would write a file into the folder of every run.
    dealt = itemset_lines.unionByName(basket_lines).hint("rebalance", "run_id", "k", "kind")
    dealt.write.mode(writer_mode).partitionBy("run_id", "k", "kind").text(f"{out}/runs")
    return found


def itemsets_from_saved_baskets(
    spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Mine every run again from its saved level-2 weighted baskets."""
    baskets = saved_baskets(_levels_of(spark, tables_dir)).where(F.col("k") == 2)
    result = frequent_itemsets(
        baskets.select("run_id", "items", "weight"), min_count, max_length, weight="weight", group_cols=RUN
    )
    return result.itemsets.select("run_id", "items", F.col("size").cast("int").alias("size"), "support")


def key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved itemsets numbered per run and level in bytewise order of their id text."""
    sets = saved_itemsets(_levels_of(spark, tables_dir))
    texts = sets.select(
        "run_id", "k", F.array_join(F.col("items").cast("array<string>"), ",").alias("items_text"), "support"
    )
    numbered = number_rows(texts, ["items_text"], partition_by=["run_id", "k"], name="position")
    return numbered.select("run_id", "k", "items_text", "support", "position")


def saved_rule_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved itemset of two or more ids split into (antecedent, consequent)."""
    sets = saved_itemsets(_levels_of(spark, tables_dir))
    return rule_candidates(sets, "items", RUN).select("run_id", "antecedent", "consequent", "support")


def _scored(levels: DataFrame) -> DataFrame:
    sets = materialize(saved_itemsets(levels))
    candidates = rule_candidates(sets, "items", RUN)
    return rule_confidence(candidates, sets.select("run_id", "items", "support"), "items", RUN).select(
        "run_id", *RULE_COLUMNS
    )


def scored_rule_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved rule candidate with its confidence, no threshold."""
    return _scored(_levels_of(spark, tables_dir))


def rules_from_itemsets(
    spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "error",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Rules at confidence 0.5 from saved itemsets, written as a table partitioned by run."""
    out = out or work_path(spark, "saved-rules")
    rules = _scored(_levels_of(spark, tables_dir)).where(F.col("confidence") >= F.lit(float(min_confidence)))
    writer_mode = "overwrite" if mode == "overwrite" else "errorifexists"
    rules.write.mode(writer_mode).partitionBy("run_id").parquet(out)
    # With the schema given, a run named 007 stays text.
    return spark.read.schema(rules.schema).parquet(out).select("run_id", *RULE_COLUMNS)


def rules_from_saved_baskets(
    spark: SparkSession, tables_dir: str, min_count: int = MIN_COUNT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Mine every run from its level-2 baskets and derive its rules; N is unknown."""
    sets = materialize(itemsets_from_saved_baskets(spark, tables_dir, min_count))
    return association_rules(sets, None, min_confidence, "items", RUN).select("run_id", *RULE_COLUMNS)


def labelled_rules_text(
    spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "error",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Write each run's rules as labelled text under ``OUT/<run_id>/Association_Rules``.

    Only runs are written whose labels cover every id of their rules and can stand in a
    text line (no comma, tab or line end).  With ``mode='overwrite'`` the folders of the
    runs written now are replaced.  Returns the rules with their ids and lines.
    """
    out = (out or work_path(spark, "run-rules")).rstrip("/")
    check_output(spark, out, mode)
    rules = materialize(_scored(_levels_of(spark, tables_dir)).where(F.col("confidence") >= F.lit(float(min_confidence))))
    labels = read_table(spark, tables_dir, "run_labels").select("run_id", F.col("item_id").alias("_id"), "item")
    ids = rules.select(
        "run_id", "antecedent", "consequent", "confidence",
        F.posexplode(F.concat("antecedent", F.array("consequent"))).alias("_pos", "_id"),
    )
    named = ids.join(labels, ["run_id", "_id"], "left").groupBy("run_id", "antecedent", "consequent", "confidence").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "item")))["item"].alias("labels")
    )
    named = materialize(named)
    unwritable = F.exists("labels", lambda x: x.isNull() | x.rlike(UNSAFE_LABEL))
    known = named.join(named.where(unwritable).select("run_id").distinct(), "run_id", "left_anti")
    texts = with_rule_lines(
        known.select(
            "run_id",
            F.struct("antecedent", "consequent").alias("ids"),
            F.slice("labels", F.lit(1), F.size("antecedent")).alias("antecedent"),
            F.element_at("labels", -1).alias("consequent"),
            "confidence",
        )
    )
    # Partitioned by run, so that the job of one run reads its own lines only.
    stored = work_path(spark, "run-rule-lines")
    texts.select("run_id", "ids.*", "line").write.partitionBy("run_id").parquet(stored)
    lines = spark.read.schema("antecedent array<int>, consequent int, line string, run_id string").parquet(stored)

    def write(run_id: str) -> None:
        own = lines.where(F.col("run_id") == run_id).select("line")
        own.write.mode("overwrite" if mode == "overwrite" else "error").text(f"{out}/{run_id}/Association_Rules")

    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        list(pool.map(write, [row["run_id"] for row in lines.select("run_id").distinct().collect()]))
    return lines.select("run_id", "antecedent", "consequent", "line")


def pooled_rules(spark: SparkSession, tables_dir: str, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules over all saved runs together, matched by label: (antecedent, consequent, runs, support, ...).

    Supports add up over the runs.  A run that did not save a set adds nothing to its
    support but still adds its antecedent's, so confidences err only downwards.  Sets
    with an id that has no label of its own in its run are left out.
    """
    labels = read_table(spark, tables_dir, "run_labels").groupBy("run_id", "item").agg(
        F.min("item_id").alias("_id"), F.countDistinct("item_id").alias("_ids")
    )
    own = labels.where("_ids = 1").drop("_ids")
    saved = saved_itemsets(_levels_of(spark, tables_dir)).groupBy("run_id", "items").agg(F.max("support").alias("support"))
    ids = saved.select("run_id", F.col("items").alias("_set"), "support", F.explode("items").alias("_id"))
    named = ids.join(own, ["run_id", "_id"]).groupBy("run_id", "_set", "support").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    sets = materialize(named.where(F.size("items") == F.size("_set")).select("run_id", "items", "support"))
    antecedents = sets.withColumnRenamed("items", "antecedent")
    found = rule_candidates(sets, "items", RUN).join(antecedents.drop("support"), ["run_id", "antecedent"], "left_semi")
    pooled = found.groupBy("antecedent", "consequent").agg(
        F.count("*").alias("runs"), F.sum("support").alias("support")
    )
    held = antecedents.groupBy("antecedent").agg(F.sum("support").alias("antecedent_support")).where("antecedent_support > 0")
    scored = pooled.join(held, "antecedent").withColumn("confidence", F.col("support") / F.col("antecedent_support"))
    return scored.where(F.col("confidence") >= F.lit(float(min_confidence))).select(
        "antecedent", "consequent", "runs", "support", "antecedent_support", "confidence"
    )
