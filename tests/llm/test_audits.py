"""The filter audit and the source comparison against plain Python over the same rows.

All texts written here are made up for the tests.
"""

import collections
import itertools
import random
import re

import pytest

from basketry.llm import filter_audit, source_divergence

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, part string, shard string, n string"


def _rows():
    rng = random.Random(3)
    common = ["the", "Tea", "été", "of", "x1", "naïve", "run,", "zebra", "don't", "日本"]
    rows = [(None, "en", "a"), ("", None, "a"), (" \n", "en", None), ("A" * 50, "de", "b"), ("word " * 300, "en", "b")]
    for i in range(90):
        words = [rng.choice(common) + ("" if rng.random() < 0.6 else chr(97 + rng.randrange(9))) for _ in range(rng.randrange(1, 420))]
        text = " ".join(words) + rng.choice(["", "", " cost $5", " ABCDEFGHIJKLMNOP" * 9])
        rows += [(text, rng.choice(["en", "en", "de"]), rng.choice("aab"))] * rng.choice([1, 1, 1, 4])
    rows += [("only one source here", "fr", "a"), ("two few", "es", "a"), ("documents", "es", "b")]
    return [(i, text, lang, source, "extra", "extra", "extra") for i, (text, lang, source) in enumerate(rows)]


def _labels(rows):
    return [(row[0], row[0] % 2, int(row[0] % 7 == 0)) for row in rows if row[0] % 3]


def audit_by_hand(rows, labels):
    quality, toxic = ({row[0]: row[i] for row in labels} for i in (1, 2))
    first, failures, counts = {}, {}, collections.defaultdict(collections.Counter)
    for doc_id, text, source in sorted(rows, key=lambda row: row[0]):
        text = text or ""
        words = WORDS.findall(text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in first,
        }
        first.setdefault(text, doc_id)
        failures[doc_id] = (source or "", {letter for letter, fails in failed.items() if fails})
        counts[source or ""]
    for order in itertools.permutations("ABCDE"):
        for doc_id, (part, failed) in failures.items():
            removed_at = next((i for i, letter in enumerate(order) if letter in failed), 5)
            for step, letter in enumerate(order):
                count = counts[part]
                key = ("".join(order), step + 1)
                count[key, "kept"] += step < removed_at
                count[key, "removed"] += step == removed_at
                count[key, "redundant"] += letter in failed and step > removed_at
                count[key, "unique_fails"] += failed == {letter}
                count[key, "good_lost"] += step == removed_at and quality.get(doc_id) == 1
                count[key, "toxic_lost"] += step == removed_at and toxic.get(doc_id) == 1
                count[letter] += step == removed_at
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {
        (part, "".join(order), step): (*(count[("".join(order), step), name] for name in names), count[order[step - 1]])
        for part, count in counts.items()
        for order in itertools.permutations("ABCDE")
        for step in range(1, 6)
    }


def divergence_by_hand(rows, min_documents=10):
    counts, docs, result = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), {}
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        groups = {source: count for (of, source), count in counts.items() if of == lang}
        whole = sum(groups.values(), collections.Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {source: shares(count) for source, count in groups.items()}, shares(whole)
        for source, count in groups.items():
            pairs = [
                (other, sum((p[source][t] - p[other][t]) ** 2 // (p[source][t] + p[other][t]) for t in kept))
                for other in groups
                if other != source
            ]
            terms = [(t, (p[source][t] - q[t]) ** 2 // (p[source][t] + q[t])) for t in kept if count[t] and p[source][t] > q[t]]
            for part, items, top in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top]
                result |= {(lang, source, part, item): (value, i) for i, (item, value) in enumerate(ranked, 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _audited(documents, labels):
    found = filter_audit.filter_interactions(documents, labels).collect()
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found}


def test_filters_are_audited_in_every_order(spark, documents, rows):
    labels = _labels(rows)
    table = spark.createDataFrame(labels, "doc_id long, quality long, toxic long")
    assert _audited(documents, table) == audit_by_hand([(r[0], r[1], r[3]) for r in rows], labels)


def test_filter_audit_of_repeated_rows_and_empty_tables(spark, documents, rows):
    nothing = spark.createDataFrame([], "doc_id long, quality long, toxic long")
    found = _audited(documents.unionByName(documents), nothing)
    for part in ("a", "b", ""):
        held = sum((r[3] or "") == part for r in rows)
        kept, removed = found[part, "EABCD", 1][:2]
        assert kept + removed == 2 * held and removed >= held
    assert _audited(documents.limit(0), nothing) == {}


def test_word_ids_are_shared_by_all_shards(documents, rows):
    matrix = filter_audit.term_matrix(documents.select("doc_id", "text")).collect()
    assert len(matrix) > 1
    totals = collections.Counter()
    for shard in matrix:
        totals.update({c: 0 for c in shard["columns"]})
        for column, count in zip(shard["columns"], shard["counts"]):
            totals[column] += count
    words = collections.Counter(word for row in rows for word in WORDS.findall(row[1] or ""))
    assert sorted(totals.values()) == sorted(words.values())


def test_words_are_not_shuffled_for_their_ids(documents, capsys):
    filter_audit.term_matrix(documents.select("doc_id", "text").coalesce(1)).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "CoGroup" not in plan and "hashpartitioning" not in plan


def _compared(documents):
    found = source_divergence.source_divergence(documents).collect()
    assert len({tuple(r)[:4] for r in found}) == len(found)
    return {(r["lang"], r["source"], r["part"], r["item"]): (r["value"], r["rank"]) for r in found}


def test_sources_are_compared_within_their_language(documents, rows):
    expected = divergence_by_hand([(r[1], r[2], r[3]) for r in rows])
    assert {key[2] for key in expected} == {"pair", "term"}
    assert _compared(documents) == expected


def test_sources_of_an_empty_table_and_of_wordless_texts(spark, documents):
    assert _compared(documents.limit(0)) == {}
    wordless = spark.createDataFrame([("1 2", "en", "a"), (None, "en", None), ("x", "en", "b")], "text string, lang string, source string")
    assert set(_compared(wordless).values()) == {(0, 1), (0, 2)}
