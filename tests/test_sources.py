"""Readers and writers: saved level lines, till deduplication, text files, numbering."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.operators.numbering import number_rows
from basketry.plans.basket_files import mine_rules
from basketry.sources.basket_text import read_basket_text
from basketry.sources.sinks import rule_lines, write_rules


def test_number_rows_is_dense_per_group(spark):
    frame = spark.createDataFrame([(g, f"{v:03d}") for g in "ab" for v in range(50)], "g string, v string")
    numbered = number_rows(frame.repartition(5), ["v"], partition_by=["g"], name="pos")
    got = sorted((r["g"], r["v"], r["pos"]) for r in numbered.collect())
    assert got == sorted((g, f"{v:03d}", v + 1) for g in "ab" for v in range(50))


def test_text_files_round_trip(spark, scratch):
    folder = f"{scratch}/in/exports"
    lines = ["tea,milk,bread", "milk,tea,bread", "tea,milk,bread,jam", "milk,bread", "", "milk,eggs\t3"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    read = read_basket_text(spark, f"{scratch}/in").orderBy("line_no").collect()
    assert [r["line"] for r in read] == lines
    assert [r["line_no"] for r in read] == list(range(1, len(lines) + 1))
    rules = mine_rules(spark, f"{scratch}/in", f"{scratch}/out", min_count=2)
    written = {r["value"] for r in spark.read.text(f"{scratch}/out/Association_Rules").collect()}
    assert written == {r["line"] for r in rule_lines(rules).collect()}
    assert "{tea,milk} => bread\t1.0" in written
    levels = spark.read.text(f"{scratch}/out/1/2_frequent_itemsets").count()
    assert levels == 3
    with pytest.raises(FileExistsError):
        mine_rules(spark, f"{scratch}/in", f"{scratch}/out", min_count=2)
    again = mine_rules(spark, f"{scratch}/in", f"{scratch}/out", min_count=2, mode="overwrite")
    assert again.count() == rules.count()


def test_text_rules_refuse_ambiguous_labels(spark, scratch):
    rules = spark.createDataFrame(
        [(["a,b"], "c", 2, 2, 1.0)],
        "antecedent array<string>, consequent string, support long, antecedent_support long, confidence double",
    )
    with pytest.raises(ValueError):
        write_rules(rules, f"{scratch}/rules")
    write_rules(rules, f"{scratch}/typed", fmt="parquet")
    assert spark.read.parquet(f"{scratch}/typed/Association_Rules").where(F.col("consequent") == "c").count() == 1
