"""Rules found straight from the baskets, against those derived from the itemsets."""

import random

import pytest

from basketry.operators.mining import frequent_itemsets, frequent_rules
from basketry.operators.rules import RULE_COLUMNS, association_rules
from basketry.plans import basket_files


def _baskets(spark):
    """Made-up baskets with repeats, empty and null ones and single items."""
    draw = random.Random(4)
    rows = [([draw.choice("aabbbccdefgh") for _ in range(draw.randint(0, 7))],) for _ in range(150)]
    return spark.createDataFrame([*rows, (None,), (["a", None, "b"],), (["b"],)], "items array<string>")


def _rows(rules):
    found = [(tuple(r["antecedent"]), *r[1:]) for r in rules.select(*RULE_COLUMNS).collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.mark.parametrize(("confidence", "longest"), [(0.5, 15), (None, 15), (0.3, 3), (0.5, 2), (0.0, 1)])
def test_rules_equal_those_of_the_itemsets(spark, confidence, longest):
    baskets = _baskets(spark)
    expected = association_rules(frequent_itemsets(baskets, 4, longest).itemsets, 150, confidence)
    found = frequent_rules(baskets, 4, 150, confidence, longest)
    assert found.columns == RULE_COLUMNS
    assert _rows(found) == _rows(expected) != set()


def test_rules_of_lines_are_not_shuffled_by_antecedent(spark, scratch):
    lines = [("a.csv", n, "tea,milk,bread") for n in range(12)]
    spark.createDataFrame(lines, "path string, line_no long, line string").write.parquet(f"{scratch}/basket_exports.parquet")
    rules = basket_files.rules_of_lines(spark, scratch)
    assert rules.count() == 12
    assert "hashpartitioning(antecedent" not in rules._jdf.queryExecution().toString()
