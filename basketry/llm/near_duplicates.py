"""Groups of near-duplicate documents.

Texts become sets of word shingles.  A fast similarity sketch fills its
coordinates in rounds: each round throws every shingle into one coordinate, later
rounds only reach coordinates that are still empty, and a last pass visits them one
by one, so all are filled after about as many throws as there are coordinates.
Bands of coordinates propose pairs, and full shingle sets confirm them.

Texts with equal sets are represented by one document.  Members of a band's bucket
are first compared with its least document, the centre, which links most copies at
about one comparison each.  Where the documents around a centre still fall into
several groups, blocks of them are compared in full, and only what joins two groups
is returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.ragged import byte_slices, mix, split_words, window_hashes
from basketry.llm.storage import saved

EMPTY = np.iinfo(np.uint64).max
MISS = 1e-5
BLOCK_SHINGLES = 250_000
_SECOND_SEED = np.uint64(0xA5A5A5A55A5A5A5A)


def band_shape(share: float) -> tuple[int, int]:
    """(bands, rows) that propose a pair of similarity ``share`` but for a chance below ``MISS``."""
    rows = max(1, int(math.log(0.26) / math.log(share))) if share < 1 else 8
    return max(1, math.ceil(math.log(MISS) / math.log(1 - min(share**rows, 1 - 1e-9)))), rows


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts are one shingle, empty ones none."""
    words = split_words(column, lower=True)
    hashes = words.hashes()
    shingles = window_hashes(hashes, size)
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= size:
            yield np.unique(shingles[start : end - size + 1])
        elif end > start:
            yield window_hashes(hashes[start:end], end - start)
        else:
            yield hashes[:0]


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates; two sets agree in each with a chance equal to their similarity."""
    out = np.full(size, EMPTY, np.uint64)
    seeds = mix(np.arange(2 * size, dtype=np.uint64))
    at_once = max(1, 4096 // len(shingles))
    low = np.uint64(0xFFFFFFFF)
    for start in range(0, size, at_once):
        rounds = np.arange(start, min(size, start + at_once), dtype=np.uint64)
        thrown = mix(shingles ^ seeds[rounds][:, None])
        places = ((thrown >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        np.minimum.at(out, places.ravel().astype(np.int64), ((rounds[:, None] << np.uint64(32)) | (thrown & low)).ravel())
        empty = np.flatnonzero(out == EMPTY)
        if not len(empty):
            return out
    for place in empty:
        out[place] = (np.uint64(size + place) << np.uint64(32)) | (mix(shingles ^ seeds[size + place]) & low).min()
    return out


def _signature(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell a set from any other."""
    both = np.array([mix(shingles).sum(), mix(shingles ^ _SECOND_SEED).sum()], np.uint64)
    return tuple(both.view(np.int64).tolist())


def _described(documents: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            counts, signatures, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                signatures.append(_signature(shingles))
                if len(shingles):
                    folded = np.arange(bands, dtype=np.uint64)
                    for column in sketch(shingles, bands * rows).reshape(bands, rows).T:
                        folded = mix(folded ^ column)
                    keys.append(folded.view(np.int64))
                else:
                    keys.append(np.empty(0, np.int64))
            high, low = zip(*signatures)
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(high, pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))),
                ],
                names=["doc_id", "n_shingles", "high", "low", "keys"],
            )

    return documents.mapInArrow(describe, "doc_id long, n_shingles long, high long, low long, keys array<long>")


def _sets(documents: DataFrame, classes: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """doc_id and shingles (packed) of the representatives that ``wanted`` (doc_id) names."""
    known = classes.select(F.col("least").alias("doc_id"), "high", "low").join(wanted.distinct(), "doc_id")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            sets = list(shingle_sets(batch.column("text"), size))
            same = [_signature(s) == k for s, k in zip(sets, zip(*(batch.column(c).to_pylist() for c in ("high", "low"))))]
            found = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "shingles"]).filter(pa.array(same))

    # An id that occurs with several texts keeps the one that its class stands for.
    sets = documents.join(known, "doc_id").mapInArrow(collect_sets, "doc_id long, shingles binary")
    return sets.dropDuplicates(["doc_id"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[at] == x).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(two, "b").join(one, "a").mapInArrow(compare, "a long, b long")


def _bridges(percent: int):
    """Compare two chunks of documents in full; yield one link for each two groups that turn out to be linked."""

    def compare(block: pa.Table) -> pa.Table:
        docs, groups, chunks = (block.column(c).to_numpy() for c in ("doc", "component", "chunk"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        every, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        single = block.column("first")[0].as_py() == block.column("second")[0].as_py()
        asking = range(len(docs)) if single else np.flatnonzero(chunks == block.column("first")[0].as_py())
        links = {}
        for i in asking:
            inside = np.zeros(len(every), np.int32)
            inside[numbers[starts[i] : ends[i]]] = 1
            common = np.add.reduceat(inside[numbers], starts)
            linked = (100 * common >= percent * (sizes + sizes[i] - common)) & (groups != groups[i])
            for j in np.flatnonzero(linked):
                links.setdefault((min(groups[i], groups[j]), max(groups[i], groups[j])), (docs[i], docs[j]))
        a, b = zip(*links.values()) if links else ([], [])
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return compare


def _between_groups(around: DataFrame, groups: DataFrame, documents: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents around one centre (centre, doc, n) that are in different groups so far."""
    grouped = around.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "centre", "doc", "n", F.coalesce("component", "doc").alias("component")
    )
    # Two documents are the centre and one that was compared with it already.
    split = grouped.groupBy("centre").agg(
        F.min("component").alias("one"), F.max("component").alias("other"), F.count("*").alias("docs"), F.sum("n").alias("shingles")
    ).where("one <> other AND docs > 2")
    chunks = F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")
    chunked = saved(
        grouped.join(split.select("centre", chunks.alias("chunks")), "centre").withColumn(
            "chunk", F.pmod(F.xxhash64("doc"), F.col("chunks")).cast("int")
        ),
        "split-groups",
    )
    sets = _sets(documents, classes, chunked.select(F.col("doc").alias("doc_id")), size).withColumnRenamed("doc_id", "doc")
    blocks = chunked.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "centre", "doc", "component", "chunk", F.least("chunk", "partner").alias("first"), F.greatest("chunk", "partner").alias("second")
    )
    return blocks.join(sets, "doc").groupBy("centre", "first", "second").applyInArrow(_bridges(percent), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` or more, directly or by way of others.

    Returns doc_id, n_shingles and component_id (the smallest doc_id in the group,
    its own for a document without links) for every row.  Words are compared with
    A-Z in lower case.  Null and empty texts have no shingles and are linked with
    nothing; texts shorter than a shingle form one shingle.  Rows without doc_id
    are linked with nothing and have no component.  Repeated rows stay repeated.
    """
    bands, rows = band_shape(percent / 100)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    described = saved(_described(documents, shingle_words, bands, rows), "described-documents")
    full = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(
        full.groupBy("high", "low").agg(
            F.min("doc_id").alias("least"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")
        ),
        "shingle-classes",
    )

    placed = classes.select(F.col("least").alias("doc"), "n", F.explode("keys").alias("key"))
    buckets = placed.groupBy("key").agg(F.min("doc").alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = placed.join(buckets.select("key", "centre"), "key")
    around = saved(members.select("centre", "doc", "n").distinct(), "centre-members")
    centre_sizes = classes.select(F.col("least").alias("centre"), F.col("n").alias("m"))
    pairs = saved(
        around.where("centre <> doc")
        .join(centre_sizes, "centre")
        .where(f"100 * least(n, m) >= {percent} * greatest(n, m)")
        .select(F.col("centre").alias("a"), F.col("doc").alias("b")),
        "pairs",
    )
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    links = saved(_confirmed(pairs, _sets(documents, classes, wanted, shingle_words), percent), "confirmed-pairs")
    groups = components(links)
    bridges = saved(_between_groups(around, groups, documents, classes, shingle_words, percent), "bridges")
    if not bridges.isEmpty():
        groups = components(links.union(bridges))

    found = classes.join(groups.withColumnRenamed("node", "least"), "least", "left").select(
        "high", "low", F.coalesce("component", "least").alias("component")
    )
    return described.join(found, ["high", "low"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
