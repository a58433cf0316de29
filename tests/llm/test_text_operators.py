"""The text operators against brute force, the tokenizer libraries and held-out labels.

All texts written here are made up for the tests.
"""

import collections
import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from basketry.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    neighbours,
    pieces,
    queries,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, version string, n_dropped string"


def _texts():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Tea", "été", "x1", "naïve", "run,", "ABC", "zebra", "don't"]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(n))

    shared, base, line = prose(60), prose(90), "A line that many documents share, word for word"
    texts = [None, "", " \n ", "one", "two words", "日本語 <|endoftext|> 😀\x00", "a" * 3000, prose(4000)]
    texts += [f"{prose(20)}\n{shared}\n{prose(9)}" for _ in range(4)] + [base, base, base + " end", "Start " + base]
    texts += [f"{prose(12)}\n {line.upper()}\t\n{prose(7)}" for _ in range(4)] + [f"{shared} {shared}"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "extra", "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(documents, nothing, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(documents, path).collect()}
    assert found == {
        i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()
    }
    assert token_counts.token_counts(nothing, path).collect() == []


def test_merges_that_overtake_equal_pairs_apply_from_the_left(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = json.load(file)
    ids = spec["model"]["vocab"]
    ids |= {token: len(ids) + i for i, token in enumerate(["qz", "qzq", "qzqz"]) if token not in ids}
    spec["model"]["merges"] = [["qz", "q"], ["q", "z"], ["qz", "qz"]]
    definition = json.dumps(spec)
    library = Tokenizer.from_str(definition)
    words = ["qzqzx", "qzqzqzqzx", "qzx", "zqqzqx"]
    expected = [len(library.encode(w, add_special_tokens=False).ids) for w in words]
    assert token_counts.MergeRules(definition).count([w.encode() for w in words]) == expected


def test_pieces_equal_the_library_and_decode(documents, nothing, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in pieces.encoded(documents, path).collect():
        ids = library.encode(texts[row["doc_id"]] or "")
        assert (row["ids"], row["decoded"], row["by_library"]) == (ids, library.decode(ids), False)
    assert pieces.encoded(nothing, path).collect() == []


def test_lines_shared_by_three_documents_stay_in_the_largest(documents, nothing, texts):
    def key(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text.strip(" \t\n\x0b\x0c\r"))

    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    kept = line_dedup.with_kept_lines(documents, line_dedup.repeated_line_bitmaps(documents)).collect()
    assert sum(r["_n_dropped"] for r in kept) == 6
    for row in kept:
        lines = (texts[row["doc_id"]] or "").split("\n")
        expected = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == row["doc_id"]]
        assert (row["text"] or "", row["_n_lines"]) == ("\n".join(expected), len(lines))
    assert line_dedup.repeated_line_bitmaps(nothing).collect() == []


def test_passages_stay_where_they_occur_first(documents, nothing, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        words = WORDS.findall(text or "")
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                keep[at : at + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(words), " ".join(w for w, k in zip(words, keep) if k))
    found = substring_dedup.without_repeats(documents).collect()
    assert {r["doc_id"]: (r["n_words"], r["text"]) for r in found} == expected
    assert sum(r["n_removed"] for r in found) > 300
    assert substring_dedup.without_repeats(nothing).collect() == []


def test_a_row_given_twice_is_no_repeat_of_itself(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    found = substring_dedup.without_repeats(rows).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in found) == [(1, 0), (1, 0), (2, 50)]


def test_near_duplicates_equal_brute_force(documents, nothing, texts):
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)
    assert near_duplicates.near_duplicates(nothing).collect() == []


def test_reissued_questions_need_consistent_values(spark):
    items = [(1, "A train leaves Boston at 9 and travels 120 km towards Paris before it meets Boston again at noon"), (2, None)]
    rows = [
        (1, "So: a train leaves Oslo at 7 and travels 95 miles towards Rome before it meets Oslo again at noon."),
        (2, "Well, " + items[0][1]),
        (3, "A train leaves Boston late and nobody knows why it does so every single day of the week"),
        (4, None),
        (5, ""),
    ]
    found = decontamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r["doc_id"], r["item_id"], r["verbatim"]) for r in found.collect()) == [(1, 1, False), (2, 1, True)]


def test_benchmark_items_are_found_in_any_case(spark):
    items = [
        (1, "The ferry from Århus passes the old lighthouse twice before Zoë and Straußmann count 12 gulls on the pier"),
        (2, "Which river runs through Łódź"),
    ]
    rows = [
        (1, f"NOTICE {items[0][1].upper()} END"),
        (2, f"see {items[0][1].lower()}"),
        (3, f"Quiz: {items[1][1].title()}?"),
        (4, items[0][1].upper().replace("12", "31")),
        (5, "THE FERRY FROM ÅRHUS PASSES NOBODY AND NO LIGHTHOUSE EITHER BEFORE ZOË AND STRAUSSMANN COUNT THEIR MONEY"),
    ]
    found = decontamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r["doc_id"], r["item_id"], r["verbatim"]) for r in found.collect()) == [
        (1, 1, True),
        (2, 1, True),
        (3, 2, True),
        (4, 1, False),
    ]


def test_new_values_may_coincide_and_outnumber_the_words(spark):
    items = [
        (1, "A baker sells 3 loaves before lunch and 5 loaves after it on every market day"),
        (2, "Compute 12 + 35 - 7"),
        (3, "Add 4 and 4"),
        (4, "17 + 25"),
    ]
    rows = [
        (1, items[0][1].replace("3", "4").replace("5", "4")),
        (2, "Homework: compute 8 + 21 - 6."),
        (3, "We compute 8, 21, 6 and so on"),
        (4, "First add 5 and 6"),
        (5, "Then add 9 and 9"),
        (6, "The board says 18 + 26"),
    ]
    found = decontamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 2), (5, 3)]


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "x" * (i * 37 % 501)) for i in range(3000)]
    slotted = sharding.in_slots(spark.createDataFrame(rows, "doc_id long, text string"))
    loads = sharding.slot_loads(slotted)
    dealt = sharding.rebalanced(sharding.first_map(7), loads, 7)
    totals = collections.Counter()
    for slot, shard in dealt.items():
        totals[shard] += loads.get(slot, 0)
    assert max(totals.values()) - min(totals.values()) <= 8
    table = spark.createDataFrame([(1, s, d) for s, d in dealt.items()], sharding.MAP_SCHEMA)
    places = collections.defaultdict(list)
    for r in sharding.in_shards(slotted, table).collect():
        places[r["shard"]].append(r["position"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(places) == 7


def test_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    hits = 0
    for i in range(0, 1500, 20):
        products = vectors @ vectors[i]
        products[i] = -np.inf
        hits += len(set(np.argsort(-products)[:10]) & set(got[i]))
    assert set(got) == set(range(0, 1500, 20)) and hits >= 0.9 * 10 * 75


def test_equally_near_vectors_rank_by_id(spark):
    rng = np.random.default_rng(3)
    common, others = rng.standard_normal(16), rng.standard_normal((900, 16)) / 10
    rows = [(i * 7919 % 3001, common.tolist()) for i in range(1, 2001)] + [(5000 + i, v.tolist()) for i, v in enumerate(others)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ids = sorted(i for i, _ in rows if i < 5000)
    asked = [ids[3], ids[-1]]
    found = neighbours.nearest(table, table.where(table.vec_id.isin(asked)), k=10).orderBy("query_id", "rank").collect()
    for own in asked:
        assert [r["vec_id"] for r in found if r["query_id"] == own] == [i for i in ids if i != own][:10]


def test_all_documents_count_as_unlabelled_text(spark):
    # Made-up documents, two of them copies of others, one null and one empty.
    own = [" ".join(f"own{i}x{j}" for j in range(30)) for i in range(2000)]
    rows = [(i, f"plain {words} " + ("grumble grumble" if i < 40 else "")) for i, words in enumerate(own)]
    rows += [(2000, rows[0][1]), (2001, rows[99][1]), (2002, None), (2003, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    plain, grumble = (toxicity._buckets(pa.array([word]))[1][0] for word in ("plain", "grumble"))
    shares, n_documents = toxicity.bucket_shares(documents)
    assert n_documents == 2004 and shares[grumble] >= 41 / 2004
    lists = toxicity.feature_lists(documents, np.array([grumble, plain]))
    assert {tuple(sorted(r["features"])): r["n"] for r in lists.collect()} == {(0, 1): 40, (1,): 1960, (): 1}

    counted = toxicity.as_features([np.array([grumble, plain])] * 40 + [np.array([plain])] * 1960 + [np.empty(0, int)],
                                   np.array([grumble, plain]))
    w = np.array([0.7, -0.2, 0.1])
    loss, slope = toxicity._mean_loss(lists, 2001)(w)
    whole, whole_slope = counted.loss(w)
    assert loss == pytest.approx(whole / 2001) and slope == pytest.approx(whole_slope / 2001)
    steps = np.eye(3) * 1e-6
    assert whole_slope == pytest.approx([(counted.loss(w + d)[0] - counted.loss(w - d)[0]) / 2e-6 for d in steps], rel=1e-4)


def test_toxicity_without_examples_gives_the_prior(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for texts in (documents, documents.limit(0)):
        weights = toxicity.learn(texts, documents.limit(0), 0.1)
        assert [r["score"] for r in toxicity.toxicity_scores(texts, weights).collect()] == pytest.approx([0.1] * texts.count())


@pytest.mark.parametrize(("query", "label"), [(queries.document_toxicity, "toxic"), (queries.document_quality, "quality")])
def test_held_out_labels_are_predicted(spark, data_root, query, label):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = query(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 40 and sum(r["predicted"] == r[label] for r in rows) >= 0.93 * len(rows)


def test_kept_lines_with_clashing_column_names(spark):
    # Made-up documents that share a line and have columns named like those of the operator.
    shared = "this line is shared by three documents"
    others = ["_keep", "_n_lines", "_n_dropped", "_doc_id", "_version", "_dropped", "keep", "version", "of", "c0", "n_dropped"]
    rows = [(i, f"own {i}\n{shared}", *[f"{name}{i}" for name in others]) for i in range(3)] + [(3, None, *others)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", *others])
    bitmaps = line_dedup.repeated_line_bitmaps(documents)
    kept = line_dedup.with_kept_lines(documents, bitmaps, "before", "dropped")
    assert kept.columns == [*documents.columns, "before", "dropped"]
    expected = [(i, f"own {i}" if i < 2 else text, *rest, 2, int(i < 2)) for i, text, *rest in rows[:3]] + [(*rows[3], 1, 0)]
    assert sorted(map(tuple, kept.collect())) == expected
