"""Decoding by position, and the stored results built on it."""

import os

from basketry.operators.dictionary import decode_short_sets
from basketry.plans.basket_files import _labelled_rules
from basketry.session import store


def test_sets_are_decoded_without_a_shuffle(spark):
    dictionary = spark.createDataFrame([("tea", 1), ("", 2), ("a,b", 3)], "item string, item_id int")
    sets = spark.createDataFrame([([3, 1], 5), ([], 6), ([1, 2, 3], 7), ([1, 2, 3], 7)], "items array<int>, support long")
    named = decode_short_sets(sets, dictionary, 3)
    assert named.columns == ["items", "support"]
    assert sorted((r["support"], r["items"]) for r in named.collect()) == [
        (5, ["a,b", "tea"]), (6, []), (7, ["tea", "", "a,b"]), (7, ["tea", "", "a,b"])
    ]
    assert "hashpartitioning" not in named._jdf.queryExecution().executedPlan().toString()


def test_stored_rows_are_compressed_columns(spark):
    rules = spark.createDataFrame([(["tea"], "milk", 0.5), ([], "tea", 1.0)], "antecedent array<string>, c string, p double")
    stored = store(rules, "test-rules")
    assert stored.schema == rules.schema
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rules.collect()))
    assert all(os.path.basename(f).endswith(".parquet") for f in stored.inputFiles())


def test_rules_are_labelled_without_a_shuffle(spark):
    dictionary = spark.createDataFrame([(1, "tea"), (2, "milk, fresh"), (3, "oats")], "item_id long, item string")
    rules = spark.createDataFrame(
        [([1, 3], 2, 0.5), ([], 3, 1.0)], "antecedent array<long>, consequent long, confidence double"
    )
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the dictionary were too large for a broadcast by default
    try:
        named = _labelled_rules(rules, dictionary, 3).select("antecedent", "consequent", "confidence")
        plan = named._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, named.collect()))
    finally:
        spark.conf.set(limit, before)
    assert got == [([], "oats", 1.0), (["tea", "oats"], "milk, fresh", 0.5)]
    assert "Exchange hashpartitioning" not in plan
