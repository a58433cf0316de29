"""Jobs that combine baskets or saved runs with labels, against plain Python."""

import os
import re
from collections import Counter, defaultdict

import pytest
from plain_mining import apriori, duck
from basketry.plans import basket_files, basket_files_sql, saved_runs, saved_runs_sql


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def whole(tokens, labels, longest):
    """The labels of a basket, longest run of tokens first."""
    found, at = [], 0
    while at < len(tokens):
        size = next((n for n in range(longest, 1, -1) if at + n <= len(tokens) and ",".join(tokens[at:at + n]) in labels), 1)
        found.append(",".join(tokens[at:at + size]))
        at += size
    return found


def test_levels_with_whole_labels(spark, tables, scratch):
    names = {r[0] for r in duck(tables, "SELECT label FROM product_catalog WHERE contains(label, ',')")}
    longest = max(x.count(",") + 1 for x in names)
    parsed = sorted(duck(tables, f"SELECT path, line_no, items FROM ({basket_files_sql.PARSED_LINES_SQL})"),
                    key=lambda r: (r[0].encode(), r[1]))
    baskets = [whole(items, names, longest) for _, _, items in parsed]
    number = {}
    for label in (x for basket in baskets for x in basket):
        number.setdefault(label, len(number))
    expected = {}
    levels = apriori([[number[x] for x in basket] for basket in baskets], 10)
    for k, sets, entering in levels:
        expected |= {(k, "2_frequent_itemsets", s): c for s, c in sets.items()}
        if k > 1:
            expected |= {(k, "1_input", b): w for b, w in entering.items()}
    found = basket_files.levels_with_whole_labels(spark, tables, f"{scratch}/levels").collect()
    assert {(r["k"], r["kind"], tuple(number[x] for x in r["items"])): r["count"] for r in found} == expected
    assert len(found) == len(expected) and any("," in x for r in found for x in r["items"])
    with pytest.raises(FileExistsError):
        basket_files.levels_with_whole_labels(spark, tables, f"{scratch}/levels")


def saved_sets(tables):
    """The saved itemsets and the labels of every run."""
    sets, labels = defaultdict(dict), defaultdict(dict)
    for run, items, support in duck(tables, f"WITH {saved_runs_sql.CLASSIFIED} SELECT run_id, items, support FROM sets"):
        sets[run][tuple(items)] = max(support, sets[run].get(tuple(items), 0))
    for run, item_id, item in duck(tables, "SELECT run_id, item_id, item FROM run_labels"):
        labels[run][item_id] = item
    return sets, labels


def saved_rules(sets):
    """(antecedent, consequent) -> confidence of the rules whose antecedent was saved."""
    found = {}
    for s, support in sets.items():
        for i in range(len(s) if len(s) > 1 else 0):
            antecedent = s[:i] + s[i + 1:]
            if antecedent in sets and support / sets[antecedent] >= 0.5:
                found[antecedent, s[i]] = support / sets[antecedent]
    return found


def test_rules_text_of_each_labelled_run(spark, tables, scratch):
    sets, labels = saved_sets(tables)
    expected = {}
    for run in sets:
        found = saved_rules(sets[run])
        names = [labels[run].get(i) for a, c in found for i in (*a, c)]
        if all(x is not None and not re.search("[,\t\r\n]", x) for x in names):
            for (a, c), confidence in found.items():
                text = "{" + ",".join(labels[run][i] for i in a) + "} => " + labels[run][c]
                expected[run, a, c] = (text, confidence)
    out = f"{scratch}/rules"
    rows = saved_runs.labelled_rules_text(spark, tables, out).collect()
    got = {(r["run_id"], tuple(r["antecedent"]), r["consequent"]): r["line"].rsplit("\t", 1) for r in rows}
    assert len(rows) == len(expected) > 0
    assert {key: (text, float(number)) for key, (text, number) in got.items()} == expected
    runs = {run for run, _, _ in expected}
    assert runs < set(sets) and set(os.listdir(out)) == runs
    run = min(runs)
    written = spark.read.text(f"{out}/{run}/Association_Rules").collect()
    assert Counter(r["value"] for r in written) == Counter(r["line"] for r in rows if r["run_id"] == run)


def test_rules_pooled_over_runs(spark, tables):
    sets, labels = saved_sets(tables)
    support, held, runs = Counter(), Counter(), Counter()
    for run, own in sets.items():
        names = Counter(labels[run].values())
        unique = {i: x for i, x in labels[run].items() if names[x] == 1}
        named = {tuple(sorted(unique[i] for i in s)): c for s, c in own.items() if all(i in unique for i in s)}
        for s, count in named.items():
            held[s] += count
            for i in range(len(s) if len(s) > 1 else 0):
                if s[:i] + s[i + 1:] in named:
                    support[s[:i] + s[i + 1:], s[i]] += count
                    runs[s[:i] + s[i + 1:], s[i]] += 1
    expected = {key: (runs[key], c, held[key[0]]) for key, c in support.items() if held[key[0]] and c / held[key[0]] >= 0.5}
    rows = saved_runs.pooled_rules(spark, tables).collect()
    assert {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:5] for r in rows} == expected
    assert len(rows) == len(expected) and all(r["confidence"] == r["support"] / r["antecedent_support"] for r in rows)
