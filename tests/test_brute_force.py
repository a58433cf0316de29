"""Jobs without reference SQL against a plain-Python Apriori over the same baskets."""

import itertools
import math
import os
from collections import Counter

import pytest
from plain_mining import all_sets, apriori, duck, rules

from basketry.plans import basket_files, basket_files_sql, till_receipts, till_receipts_sql


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_level_profile(spark, tables):
    canonical = [tuple(r[2]) for r in duck(tables, basket_files_sql.CANONICAL_LINES_SQL)]
    levels = apriori(canonical, 10)
    expected = {(1, len(levels[0][1]), len(canonical), len(canonical), sum(len(b) for b in canonical))}
    for k, sets, current in levels[1:]:
        expected.add((k, len(sets), len(current), sum(current.values()),
                      sum(math.comb(len(b), k) for b in current)))
    got = {tuple(r) for r in basket_files.level_profile(spark, tables).collect()}
    assert got == expected


def test_receipt_itemsets_and_rules(spark, tables):
    baskets = [r[3] for r in duck(tables, till_receipts_sql.RECEIPT_BASKETS_SQL)]
    n = len(baskets)
    sets = all_sets(apriori(baskets, math.ceil(n * 0.001)))
    got = {tuple(r["items"]): r["support"] for r in till_receipts.receipt_itemsets(spark, tables).collect()}
    assert got == sets
    got_rules = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["antecedent_support"])
                 for r in till_receipts.receipt_rules(spark, tables).collect()}
    assert got_rules == rules(sets, n)


def test_region_rules(spark, tables):
    regions = dict(duck(tables, "SELECT store_id, region FROM store_directory"))
    by_region = {}
    for txn_id, store_id, _, items, _ in duck(tables, till_receipts_sql.RECEIPT_BASKETS_SQL):
        by_region.setdefault(regions[store_id], []).append(items)
    expected = {}
    for region, baskets in by_region.items():
        sets = all_sets(apriori(baskets, math.ceil(len(baskets) * 0.002)))
        for key, value in rules(sets, len(baskets)).items():
            expected[(region, *key)] = value
    got = {(r["region"], tuple(r["antecedent"]), r["consequent"]): (r["support"], r["antecedent_support"])
           for r in till_receipts.region_rules(spark, tables).collect()}
    assert got == expected


def multisets(copies, size):
    """(multiset, number of position choices) of ``size`` items of a basket given as (item, copies)."""
    if size == 0:
        yield (), 1
    elif copies and sum(c for _, c in copies) >= size:
        (item, most), rest = copies[0], copies[1:]
        for taken in range(min(most, size), -1, -1):
            for others, choices in multisets(rest, size - taken):
                yield (item,) * taken + others, choices * math.comb(most, taken)


def test_itemsets_with_repeats_at_every_size(spark, tables):
    lines = [r[2] for r in duck(tables, basket_files_sql.ENCODED_LINES_SQL)]
    threshold = math.ceil(len(lines) * 0.05)
    expected, frequent = {}, {(i,) for line in lines for i in line}
    for size in range(1, 16):
        keep, counts = {i for s in frequent for i in s}, Counter()
        lines = [[i for i in line if i in keep] for line in lines]
        for line in lines:
            for found, choices in multisets(sorted(Counter(line).items()), size):
                counts[found] += choices
        frequent = {s: c for s, c in counts.items() if c >= threshold}
        expected |= frequent
    labels = {item: i for item, i, *_ in duck(tables, basket_files_sql.ITEM_DICTIONARY_SQL)}
    got = {tuple(sorted(labels[i] for i in r["items"])): r["support"]
           for r in basket_files.itemsets_keep_repeats(spark, tables).collect()}
    assert max(map(len, got)) > 3
    assert got == expected


def test_card_history_itemsets(spark, tables):
    query = "WITH " + till_receipts_sql.CLEAN_LINES + """
    SELECT card_id, list(DISTINCT sku) FROM clean
    WHERE status = 'sale' AND sku IS NOT NULL AND card_id IS NOT NULL GROUP BY card_id"""
    baskets = [r[1] for r in duck(tables, query)]
    sets = all_sets(apriori(baskets, math.ceil(len(baskets) * 0.01), max_length=3))
    got = {tuple(r["items"]): r["support"] for r in till_receipts.card_history_itemsets(spark, tables).collect()}
    assert got == sets


def test_brand_itemsets(spark, tables):
    query = """
    SELECT t.txn_id, list(DISTINCT p.brand) FROM till_rows t JOIN product_catalog p USING (sku)
    WHERE t.status = 'sale' GROUP BY t.txn_id"""
    baskets = [r[1] for r in duck(tables, query)]
    n = duck(tables, "SELECT count(DISTINCT txn_id) FROM till_rows")[0][0]
    sets = all_sets(apriori(baskets, math.ceil(n * 0.005)))
    got = {tuple(r["items"]): r["support"] for r in till_receipts.brand_itemsets(spark, tables).collect()}
    assert got == sets


def test_rule_recommendations(spark, tables):
    receipts = [(r[0], set(r[3])) for r in duck(tables, till_receipts_sql.RECEIPT_BASKETS_SQL)]
    sets = all_sets(apriori([items for _, items in receipts], math.ceil(len(receipts) * 0.001)))
    fired = [(set(a), c, sup / ant) for (a, c), (sup, ant) in rules(sets, None).items() if a]
    expected = {}
    for txn_id, items in receipts:
        for antecedent, consequent, confidence in fired:
            if consequent not in items and antecedent <= items:
                best, count = expected.get((txn_id, consequent), (0.0, 0))
                expected[(txn_id, consequent)] = (max(best, confidence), count + 1)
    got = {(r["txn_id"], r["sku"]): (r["confidence"], r["rules"])
           for r in till_receipts.rule_recommendations(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for key, (confidence, count) in expected.items():
        assert got[key][1] == count
        assert got[key][0] == pytest.approx(confidence, rel=1e-12)


def test_department_rules(spark, tables):
    query = """
    SELECT t.txn_id, list(DISTINCT p.department) FROM till_rows t JOIN product_catalog p USING (sku)
    WHERE t.status = 'sale' GROUP BY t.txn_id"""
    baskets = [r[1] for r in duck(tables, query)]
    n = duck(tables, "SELECT count(DISTINCT txn_id) FROM till_rows")[0][0]
    sets = all_sets(apriori(baskets, math.ceil(n * 0.01)))
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["antecedent_support"])
           for r in till_receipts.department_rules(spark, tables).collect()}
    assert got == rules(sets, n)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_approximate_supports_keep_their_bounds(spark, data_root, size):
    tables = os.path.join(data_root, size)
    baskets = [r[3] for r in duck(tables, till_receipts_sql.RECEIPT_BASKETS_SQL)]
    n = len(baskets)
    exact = Counter(sku for items in baskets for sku in items)
    got = {r["sku"]: r["support"] for r in till_receipts.approx_item_support(spark, tables).collect()}
    assert {s for s, c in exact.items() if c >= 0.005 * n} <= got.keys()
    assert all(exact[s] >= 0.004 * n and abs(v - exact[s]) <= 0.02 * exact[s] for s, v in got.items())

    pairs = Counter(pair for items in baskets for pair in itertools.combinations(sorted(items), 2))
    got = {tuple(r["items"]): r["support"] for r in till_receipts.approx_frequent_pairs(spark, tables).collect()}
    assert {p for p, c in pairs.items() if c >= 0.002 * n} <= got.keys()
    assert all(pairs[p] >= 0.0015 * n and abs(v - pairs[p]) <= 0.05 * pairs[p] for p, v in got.items())


def test_approximate_products_per_store_keep_their_bounds(spark, tables):
    stores = {s: (d, r) for s, d, r in duck(tables, """SELECT store_id, count(DISTINCT sku), count(DISTINCT txn_id)
        FROM till_rows WHERE status = 'sale' AND sku IS NOT NULL GROUP BY store_id""")}
    got = {r["store_id"]: (r["distinct_skus"], r["receipts"])
           for r in till_receipts.approx_distinct_items_per_store(spark, tables).collect()}
    assert got.keys() == stores.keys()
    assert all(abs(got[s][0] - d) <= 0.05 * d and got[s][1] == r for s, (d, r) in stores.items())


def test_rule_scores(spark, tables):
    baskets = [r[3] for r in duck(tables, till_receipts_sql.RECEIPT_BASKETS_SQL)]
    n = len(baskets)
    sets = all_sets(apriori(baskets, math.ceil(n * 0.001)))
    mined = rules(sets, n)
    expected = {}
    for (antecedent, consequent), (support, held) in mined.items():
        redundant = any(
            c == consequent and set(a) < set(antecedent) and s * held >= support * h for (a, c), (s, h) in mined.items()
        )
        share, confidence = sets[(consequent,)] / n, support / held
        conviction = None if confidence == 1 else (1 - share) / (1 - confidence)
        expected[antecedent, consequent] = (support, sets[(consequent,)], redundant, confidence / share, conviction)
    assert {row[2] for row in expected.values()} == {True, False}
    found = till_receipts.rule_scores(spark, tables).collect()
    assert len(found) == len(expected)
    for r in found:
        *exact, lift, conviction = expected[tuple(r["antecedent"]), r["consequent"]]
        assert [r["support"], r["consequent_support"], r["redundant"]] == exact
        assert r["lift"] == pytest.approx(lift) and r["conviction"] == (conviction and pytest.approx(conviction))


def test_rule_holdout(spark, tables):
    receipts = [(str(r[2]) >= "2026-01-01", set(r[3])) for r in duck(tables, f"""
        SELECT txn_id, store_id, sold_on, items FROM ({till_receipts_sql.RECEIPT_BASKETS_SQL})""")]
    train = [items for later, items in receipts if not later]
    test = [items for later, items in receipts if later]
    mined = rules(all_sets(apriori(train, math.ceil(len(train) * 0.002))), len(train))
    expected = {}
    for (antecedent, consequent), (support, held) in mined.items():
        holding = [items for items in test if items.issuperset(antecedent)]
        expected[antecedent, consequent] = (support / held, len(holding), sum(consequent in items for items in holding))
    found = till_receipts.rule_holdout(spark, tables).collect()
    assert {(tuple(r[0]), r[1]): tuple(r)[2:5] for r in found} == expected
    assert all(r[5] == (r[4] / r[3] if r[3] else None) for r in found)
