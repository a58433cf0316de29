"""Candidates of one size: made once each, pruned, and counted where the baskets of their last item are."""

import random
from itertools import combinations

import pytest

from basketry.operators import candidates as operators
from basketry.operators.candidates import candidate_join, candidate_prune, count_dealt, deal_baskets
from basketry.operators.mining import frequent_itemsets


def _random_baskets():
    """Made-up baskets in which small numbers are popular; weights differ widely."""
    dice = random.Random(5)
    return [
        (sorted({min(int(dice.expovariate(0.15)), 30) for _ in range(dice.randint(1, 9))}), dice.choice([1, 1, 2, 7, 300]))
        for _ in range(400)
    ]


def _supports(baskets, size):
    found = {}
    for items, weight in baskets:
        for chosen in combinations(items, size):
            found[chosen] = found.get(chosen, 0) + weight
    return found


@pytest.mark.parametrize(("baskets_at_once", "sets_at_once", "block"), [(400_000, 1_000_000, 1 << 26), (40, 25, 1 << 11)])
def test_candidates_are_made_once_and_counted_in_parts(spark, monkeypatch, baskets_at_once, sets_at_once, block):
    monkeypatch.setattr(operators, "TASK_BASKETS", baskets_at_once)
    monkeypatch.setattr(operators, "TASK_SETS", sets_at_once)
    monkeypatch.setattr(operators, "BLOCK_BYTES", block)
    baskets = _random_baskets()
    pairs = {s for s, n in _supports(baskets, 2).items() if n >= 300}
    level = spark.createDataFrame([(list(s),) for s in sorted(pairs)], "items array<long>")
    expected = {
        s: n for s, n in _supports(baskets, 3).items() if all(part in pairs for part in combinations(s, 2))
    }
    united = candidate_join(level, size=2)
    assert united.count() == united.distinct().count()
    candidates = candidate_prune(united, level, size=2)
    same = candidate_prune(candidate_join(level), level)
    assert sorted(map(tuple, candidates.collect())) == sorted(map(tuple, same.collect()))
    dealt = deal_baskets(spark.createDataFrame(baskets, "items array<long>, weight long"))
    got = count_dealt(dealt, candidates).collect()
    assert {tuple(r["items"]): r["support"] for r in got} == expected
    assert len(got) == len(expected) > 25


def test_candidate_mining_of_groups_equals_pattern_growth(spark):
    rows = [(n % 2, [f"i{x:02}" for x in items], weight) for n, (items, weight) in enumerate(_random_baskets())]
    baskets = spark.createDataFrame(rows, "store int, items array<string>, weight long")
    bounds = spark.createDataFrame([(0, 300), (1, 700)], "store int, threshold long")
    options = {"weight": "weight", "group_cols": ["store"]}

    def found(**more):
        result = frequent_itemsets(baskets, bounds, **options, **more)
        levels = {lv.k: sorted(map(str, lv.baskets.select("store", "items", "weight").collect())) for lv in result.levels}
        return sorted((r["store"], r["items"], r["size"], r["support"]) for r in result.itemsets.collect()), levels

    assert found(use_candidates=True) == found()
