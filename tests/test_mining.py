"""Mining on small hand-made baskets, checked against exact expectations and brute force."""

import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from basketry.operators.baskets import basket_count
from basketry.operators.candidates import candidate_join, candidate_prune, count_candidates, pair_bucket_counts
from basketry.operators.counting import filter_min_support, k_subsets, relative_threshold
from basketry.operators.growth import _grow, grow_itemsets, grown_sets
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rules import association_rules, empty_antecedent_rules
from basketry.plans.basket_files import encode_lines, mine_lines

WORKED = [
    "tea,milk,bread",
    "milk,tea,bread",
    "tea,milk,bread,jam",
    "milk,bread",
    "milk,eggs",
    "eggs,milk,salt",
    "tea",
    "bread,eggs",
]

WORKED_RULES = {
    ((), "tea"): 0.5,
    ((), "milk"): 0.75,
    ((), "bread"): 0.625,
    (("tea",), "milk"): 0.75,
    (("tea",), "bread"): 0.75,
    (("milk",), "tea"): 0.5,
    (("milk",), "bread"): 2 / 3,
    (("bread",), "tea"): 0.6,
    (("bread",), "milk"): 0.8,
    (("eggs",), "milk"): 2 / 3,
    (("tea", "milk"), "bread"): 1.0,
    (("tea", "bread"), "milk"): 1.0,
    (("milk", "bread"), "tea"): 0.75,
}


def lines_frame(spark, lines, path="f.csv"):
    return spark.createDataFrame(
        [(path, i + 1, line) for i, line in enumerate(lines)], "path string, line_no long, line string"
    )


def brute_force(baskets, min_count, max_length=15):
    counts = Counter()
    for basket in baskets:
        items = sorted(set(basket))
        for k in range(1, min(len(items), max_length) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {s: c for s, c in counts.items() if c >= min_count}


def test_worked_example_dictionary_and_levels(spark):
    encoded = encode_lines(lines_frame(spark, WORKED))
    ids = {r["item"]: r["item_id"] for r in encoded.dictionary.collect()}
    assert ids == {"tea": 1, "milk": 2, "bread": 3, "jam": 4, "eggs": 5, "salt": 6}
    itemsets, rules, n, threshold, result, _ = mine_lines(lines_frame(spark, WORKED), min_count=2)
    assert n == 8
    levels = {lv.k: sorted((tuple(r["items"]), r["support"]) for r in lv.itemsets.collect()) for lv in result.levels}
    assert levels[1] == [((1,), 4), ((2,), 6), ((3,), 5), ((5,), 3)]
    assert levels[2] == [((1, 2), 3), ((1, 3), 3), ((2, 3), 4), ((2, 5), 2)]
    assert levels[3] == [((1, 2, 3), 3)]
    got = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in rules.collect()}
    assert got.keys() == WORKED_RULES.keys()
    for key, value in WORKED_RULES.items():
        assert got[key] == pytest.approx(value, rel=1e-15)


def test_worked_example_weighted_baskets(spark):
    _, _, _, _, result, _ = mine_lines(lines_frame(spark, WORKED), min_count=2)
    level2 = sorted((tuple(r["items"]), r["weight"]) for r in result.levels[1].baskets.collect())
    assert level2 == [((1, 2, 3), 3), ((2, 3), 1), ((2, 5), 2), ((3, 5), 1)]


def test_length_cap_drops_long_rules(spark):
    _, rules, *_ = mine_lines(lines_frame(spark, WORKED), min_count=2, max_length=2)
    assert rules.count() == 10
    assert rules.where(F.size("antecedent") >= 2).count() == 0


def test_relative_threshold_uses_doubles():
    assert relative_threshold(100, 0.07) == 8


def test_options_do_not_change_result(spark):
    plain, *_ = mine_lines(lines_frame(spark, WORKED), min_count=2, min_confidence=None)
    fancy, *_ = mine_lines(
        lines_frame(spark, WORKED), min_count=2, min_confidence=None, use_candidates=True, hash_buckets=100
    )
    spread, *_ = mine_lines(lines_frame(spark, WORKED).repartition(7), min_count=2, min_confidence=None)
    def as_set(df):
        return sorted((tuple(r["items"]), r["support"]) for r in df.collect())
    assert as_set(plain) == as_set(fancy) == as_set(spread)


def test_repeats_kept_count_positions(spark):
    baskets = spark.createDataFrame([(["a", "a", "b"],), (["a", "b"],)], "items array<string>")
    keep = frequent_itemsets(baskets, 2, duplicates="keep").itemsets
    got = {tuple(r["items"]): r["support"] for r in keep.collect()}
    assert got == {("a",): 3, ("b",): 2, ("a", "b"): 3}
    rules = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"]
             for r in association_rules(keep, None, None).collect()}
    assert rules[(("b",), "a")] == 1.5
    drop = frequent_itemsets(baskets, 2).itemsets
    assert {tuple(r["items"]): r["support"] for r in drop.collect()} == {("a",): 2, ("b",): 2, ("a", "b"): 2}


def test_nulls_and_empty_baskets(spark):
    baskets = spark.createDataFrame([(["a", None],), (None,), (["a"],)], "items array<string>")
    got = frequent_itemsets(baskets, 2).itemsets.collect()
    assert [(tuple(r["items"]), r["support"]) for r in got] == [(("a",), 2)]
    empty = spark.createDataFrame([], "items array<string>")
    result = frequent_itemsets(empty, 1).itemsets
    assert result.count() == 0
    assert result.columns == ["items", "size", "support"]


def test_short_basket_gives_no_subsets(spark):
    baskets = spark.createDataFrame([([1, 2],)], "items array<int>")
    assert k_subsets(baskets, 3).count() == 0
    assert k_subsets(baskets, 2).count() == 1


def test_candidates_with_large_ids(spark):
    level = spark.createDataFrame([([200, 201],), ([200, 202],), ([201, 202],)], "items array<int>")
    joined = candidate_join(level)
    assert sorted(tuple(r["items"]) for r in joined.collect()) == [(200, 201, 202)]
    assert candidate_prune(joined, level).count() == 1
    partial = spark.createDataFrame([([200, 201],), ([200, 202],)], "items array<int>")
    assert candidate_prune(candidate_join(partial), partial).count() == 0


def test_count_candidates_only_counts_seen(spark):
    baskets = spark.createDataFrame([([1, 2, 3], 2), ([1, 2], 5)], "items array<int>, weight long")
    candidates = spark.createDataFrame([([1, 2, 3],), ([2, 3, 4],)], "items array<int>")
    got = count_candidates(baskets, candidates, 3).collect()
    assert [(tuple(r["items"]), r["support"]) for r in got] == [((1, 2, 3), 2)]


def test_pair_buckets(spark):
    baskets = spark.createDataFrame([([1, 2, 99],)], "items array<int>")
    got = sorted((r["bucket"], r["support"]) for r in pair_bucket_counts(baskets, 100).collect())
    assert got == [(0, 1), (1, 1), (3, 1)]


def test_missing_antecedent_gives_no_rule(spark):
    itemsets = spark.createDataFrame([([1, 2], 5)], "items array<int>, support long")
    assert association_rules(itemsets, None, None).count() == 0


def test_groups_are_mined_apart(spark):
    baskets = [("x", [1, 2, 3]), ("x", [1, 2]), ("x", [2, 3]), ("y", [1, 2]), ("y", [1, 2, 3]), ("y", [3])]
    frame = spark.createDataFrame(baskets, "g string, items array<int>")
    thresholds = spark.createDataFrame([("x", 2), ("y", 1)], "g string, threshold long")
    found = frequent_itemsets(frame, thresholds, group_cols=["g"]).itemsets
    got = {(r["g"], tuple(r["items"])): r["support"] for r in found.collect()}
    expected = {}
    for group, bound in (("x", 2), ("y", 1)):
        for items, support in brute_force([b for g, b in baskets if g == group], bound).items():
            expected[(group, items)] = support
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.lists(st.integers(min_value=1, max_value=9), min_size=0, max_size=7), min_size=1, max_size=30),
    st.integers(min_value=1, max_value=4),
)
def test_matches_brute_force(spark, baskets, min_count):
    frame = spark.createDataFrame([(b,) for b in baskets], "items array<int>")
    got = {tuple(r["items"]): r["support"] for r in frequent_itemsets(frame, min_count).itemsets.collect()}
    assert got == brute_force(baskets, min_count)
    capped = {tuple(r["items"]): r["support"] for r in frequent_itemsets(frame, min_count, max_length=2).itemsets.collect()}
    assert capped == brute_force(baskets, min_count, 2)


@pytest.mark.parametrize("task_items", [0, 40, 10_000])
@pytest.mark.parametrize("max_length", [1, 3, 15])
def test_dealing_out_more_finely_changes_no_itemset(spark, task_items, max_length):
    rng = random.Random(8)
    baskets = [sorted(rng.sample(range(1, 9), rng.randrange(1, 7))) for _ in range(40)] + [[1, 2, 3, 4, 5]] * 9
    rows = [(g, b, 1, 4) for g in ("x", None) for b in baskets]
    frame = spark.createDataFrame(rows, "g string, items array<int>, weight long, threshold long").where("g is not null")
    found = grow_itemsets(frame, max_length, ["g"], task_items).collect()
    assert len(found) == len({tuple(r["items"]) for r in found})
    assert {tuple(r["items"]): r["support"] for r in found} == brute_force(baskets, 4, max_length)


def test_thresholds_and_counts_may_come_from_a_single_row(spark):
    baskets = spark.createDataFrame([(["a", "b"],), (["a"],), (["c"],), (["a", "b"],)], "items array<string>")
    n = basket_count(baskets)
    found = frequent_itemsets(baskets, n.selectExpr("n div 2 AS threshold")).itemsets
    assert {tuple(r["items"]): r["support"] for r in found.collect()} == {("a",): 3, ("b",): 2, ("a", "b"): 2}
    assert {tuple(r["items"]) for r in filter_min_support(found, n, 0.6).collect()} == {("a",)}
    rules = empty_antecedent_rules(found, n).collect()
    assert {r["consequent"]: r["confidence"] for r in rules} == {"a": 0.75, "b": 0.5}


def test_conditional_baskets_are_made_one_item_at_a_time():
    """3,000 made-up baskets of the same 60 items: all conditional baskets together take over 80 MB."""
    baskets, length = 3000, 60
    items, sizes = np.tile(np.arange(length), baskets), np.full(baskets, length)
    tracemalloc.start()
    found = sum(len(last) for _, last, _ in grown_sets(items, sizes, np.ones(baskets, np.int64), baskets, 2))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == length + length * (length - 1) // 2
    assert peak < 40 << 20


def test_found_sets_are_handed_on_in_pieces():
    """One made-up basket of 17 items has 131,071 frequent sets, which need not be held at once."""
    basket = pa.RecordBatch.from_pylist([{"threshold": 1, "weight": 1, "chosen": [99], "basket": list(range(17))}])
    schema = StructType().add("items", ArrayType(LongType())).add("support", LongType())
    pieces = list(_grow([], 20, schema)(iter([basket])))
    assert sum(piece.num_rows for piece in pieces) == 2**17 - 1
    assert len({tuple(items) for piece in pieces for items in piece.column("items").to_pylist()}) == 2**17 - 1
    assert max(piece.num_rows for piece in pieces) < 60_000
