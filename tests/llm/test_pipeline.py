"""The stages of the training-text pipeline over odd rows and empty tables.

All texts, toxic ones too, are made up for the tests.
"""

import random

import pytest
import sentencepiece

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, source string, n_chars long, version string, keep string, score string, "
    "hash string, size string, component_id string, n_dropped string, buckets string"
)
LINE = "This very line stands in several documents"
QUESTION = "how many pebbles fit into seven wooden boxes when every box holds twelve small woven baskets of stones"


def _texts():
    rng = random.Random(11)

    def prose(n):
        return " ".join(f"w{rng.randrange(900)}" for _ in range(n))

    texts = {i: prose(40) for i in range(1, 241)}
    toxic = {i: f"{prose(15)} {rng.choice(['scumbly', 'vilesome'])} grubwit {prose(15)}" for i in range(300, 380)}
    odd = {400: None, 401: "", 402: " \n ", 403: "one", 404: prose(60_000)}
    base = prose(80)
    copies = {500: base, 501: base, 502: base + " end"}
    lines = {i: f"{prose(30)}\n{LINE}\n{prose(30)}" for i in range(600, 604)}
    leaks = {700: f"{prose(20)} {QUESTION} {prose(20)}"}
    return texts | odd, toxic, copies, lines, leaks


@pytest.fixture(scope="module")
def groups():
    return _texts()


@pytest.fixture(scope="module")
def tables(spark, groups, tmp_path_factory):
    clean, toxic, copies, lines, leaks = groups
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t) for group in groups for i, t in group.items()] + [(None, "a text without an id"), (None, None)]
    rows += [(7, clean[7])]  # a row given twice
    # Document 501 is a copy under one text and the first of its kind under another.
    rows += [(501, "a second text of the same id that stands nowhere else in this table")]
    rows = [(i, t, None, len(t or ""), *["extra"] * 7, None) for i, t in rows]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, None, int(i in toxic)) for i in [*range(1, 200), *toxic]] + [(None, 1, 1), (5, 0, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, QUESTION), (2, None), (3, ""), (None, "an item without an id that no document repeats")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(rows):
    return sorted((r["doc_id"] for r in rows), key=lambda i: (i is not None, i))


def test_every_stage_removes_its_part_and_no_more(spark, tables, groups, tokenizer_dir):
    clean, toxic, copies, lines, leaks = groups
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    everything = _ids(docs.collect())

    found = stages["toxicity"](spark, docs, tables)
    assert found.columns == docs.columns
    assert _ids(found.collect()) == [i for i in everything if i not in toxic]

    found = stages["line_dedup"](spark, docs, tables)
    assert found.columns == docs.columns
    rows = found.collect()
    assert _ids(rows) == everything
    assert [r["doc_id"] for r in rows if LINE in (r["text"] or "")] == [603]
    assert all(r["n_chars"] == len(r["text"] or "") for r in rows)
    assert {r["doc_id"]: r["text"] for r in rows if r["doc_id"] in clean} == clean

    found = stages["near_duplicates"](spark, docs, tables)
    assert found.columns == docs.columns
    assert _ids(found.collect()) == [i for i in everything if i != 502]

    found = stages["decontamination"](spark, docs, tables)
    assert found.columns == docs.columns
    assert _ids(found.collect()) == [i for i in everything if i not in leaks]

    library = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    rows = stages["sentencepiece"](spark, docs, tables).collect()
    assert _ids(rows) == everything
    assert all(r["ids"] == library.encode(clean[r["doc_id"]] or "") for r in rows if r["doc_id"] in clean)


def test_stages_accept_empty_tables(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []


def test_the_whole_run_keeps_clean_documents(spark, tables, groups):
    clean, _, _, lines, _ = groups
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, tables).collect()}
    assert kept == {None, 500, 501} | clean.keys() | lines.keys()
