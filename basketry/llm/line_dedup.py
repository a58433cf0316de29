"""Removal of lines that recur across documents.

Lines are compared by a key: the line without surrounding white space, A-Z in
lower case.  The keys' hashes are range-partitioned and sorted by document, so
that each task streams over its keys and keeps only a few rows in memory; a key
that spans partitions is settled from one summary row for each end of a
partition.  The result is a compressed bitmap of kept lines per document, so no
text is shuffled until the bitmaps are applied.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import saved

BLANKS = b" \t\n\x0b\x0c\r"
_KEYS = "high long, low long, doc_id long, version long, n_lines int, lines array<int>"
_MARKS = "kind string, high long, low long, doc_id long, version long, n_lines int, lines array<int>, n_docs long"


def _line_keys(min_chars: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids, versions = batch.column("doc_id").to_pylist(), batch.column("version").to_pylist()
            for doc_id, version, text in zip(ids, versions, batch.column("text")):
                found: dict[bytes, list[int]] = {}
                lines = (text.as_py() or "").encode().split(b"\n")
                for i, line in enumerate(lines):
                    key = line.strip(BLANKS).lower()
                    if len(key) >= min_chars and len(key.decode()) >= min_chars:
                        found.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(i)
                for key, at in found.items():
                    high, low = np.frombuffer(key, np.int64).tolist()
                    rows.append((high, low, doc_id, version, len(lines), at))
            yield _batch(rows, ["high", "low", "doc_id", "version", "n_lines", "lines"], _KEY_TYPES)

    return find


_KEY_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32())]


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _mark_repeats(min_docs: int):
    """Stream over keys in order, each key's documents from the largest id down.

    A key's first document keeps its lines.  The others are marked 'drop' once
    ``min_docs`` documents are seen.  The first key of a partition may go on
    from the partition before and the last one into the next, so their
    undecided rows are marked 'open', with an 'end' row that counts them.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "high", "low", "doc_id", "version", "n_lines", "lines", "n_docs"]
        types = [pa.string(), *_KEY_TYPES, pa.int64()]
        key, n_docs, last, largest, leading = None, 0, None, None, True
        waiting: list[tuple] = []
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(batch.column(c).to_pylist() for c in names[1:7])):
                if row[:2] != key:
                    if key is not None:
                        if leading:
                            out.append(("end", *key, largest, None, None, None, n_docs))
                        leading = False
                    else:
                        leading = True
                    key, n_docs, last, largest, waiting = row[:2], 0, None, row[2], []
                if n_docs == 0 or row[2] != last:
                    n_docs, last = n_docs + 1, row[2]
                if leading:
                    out.append(("open", *row, None))
                elif n_docs < min_docs:
                    waiting.append(row)
                else:
                    out += [("drop", *r, None) for r in waiting if r[2] != largest]
                    waiting = [r for r in waiting if r[2] == largest]
                    if row[2] != largest:
                        out.append(("drop", *row, None))
            yield _batch(out, names, types)
        if key is not None:
            out = [("open", *r, None) for r in waiting if n_docs < min_docs]
            yield _batch([*out, ("end", *key, largest, None, None, None, n_docs)], names, types)

    return mark


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for n_lines, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("lines")):
            keep = np.ones(n_lines, bool)
            keep[dropped.values.to_numpy(zero_copy_only=False)] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        columns = [batch.column(c) for c in ("doc_id", "version", "n_lines")]
        dropped = pa.array([len(x) for x in batch.column("lines")], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [*columns, dropped, pa.array(maps, pa.binary())], names=["doc_id", "version", "n_lines", "n_dropped", "keep"]
        )


def repeated_line_bitmaps(documents: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of kept lines for the documents that lose lines.

    Keys of at least ``min_chars`` characters found in at least ``min_docs``
    documents lose all their lines except those in the largest doc_id.  Returns
    doc_id, version (a hash of the text), n_lines, n_dropped and keep, a
    zlib-compressed ``numpy.packbits`` array; documents without a row keep every
    line.  A null or empty text is one empty line.  Documents are told apart by
    doc_id: rows that share an id count as one document, and null ids as one
    document below all others.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    keys = texts.mapInArrow(_line_keys(min_chars), _KEYS)
    order = [F.col("high"), F.col("low"), F.col("doc_id").desc_nulls_last()]
    placed = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    marks = saved(placed.mapInArrow(_mark_repeats(min_docs), _MARKS), "line-marks")

    # At most two rows per partition, so they fit a broadcast at any size of the input.
    ends = (
        marks.where("kind = 'end'")
        .groupBy("high", "low")
        .agg(F.sum("n_docs").alias("total"), F.max("doc_id").alias("holder"))
    )
    undecided = marks.where("kind = 'open'").join(F.broadcast(ends), ["high", "low"])
    late = undecided.where((F.col("total") >= min_docs) & ~F.col("doc_id").eqNullSafe(F.col("holder")))
    columns = ["doc_id", "version", "n_lines", "lines"]
    dropped = marks.where("kind = 'drop'").select(*columns).unionByName(late.select(*columns))
    per_document = dropped.groupBy("doc_id", "version", "n_lines").agg(
        F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines")
    )
    return per_document.mapInArrow(_pack, "doc_id long, version long, n_lines int, n_dropped int, keep binary")


def with_kept_lines(
    documents: DataFrame, bitmaps: DataFrame, n_lines: str = "_n_lines", n_dropped: str = "_n_dropped"
) -> DataFrame:
    """Apply ``bitmaps`` to ``documents``: all columns, with ``text`` reduced to its kept lines.

    Two columns are added at the end under the names given: the lines before dropping and
    the dropped ones.  Choose names that ``documents`` does not have.  Texts that lose
    nothing, null ones too, stay as they are.
    """
    names = documents.columns
    # The columns get plain numbers while others are joined, so that no name can clash.
    numbered = documents.toDF(*[f"c{i}" for i in range(len(names))])
    doc_id, text = (f"c{names.index(name)}" for name in ("doc_id", "text"))
    maps = bitmaps.select(F.col("doc_id").alias("of"), "version", "keep", "n_dropped")
    same = F.col(doc_id).eqNullSafe(F.col("of")) & (F.xxhash64(text) == F.col("version"))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    joined = numbered.join(maps, same, "left").select(
        *numbered.columns,
        "keep",
        F.coalesce(lines, F.lit(1)).alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, keep in zip(batch.column(text), batch.column("keep").to_pylist()):
                value = value.as_py()
                if keep is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
                    value = "\n".join(line for line, bit in zip(value.split("\n"), bits) if bit)
                texts.append(value)
            at = batch.schema.get_field_index(text)
            batch = batch.set_column(at, text, pa.array(texts, batch.schema.field(at).type))
            yield batch.drop_columns(["keep"])

    return joined.mapInArrow(cut, joined.drop("keep").schema).toDF(*names, n_lines, n_dropped)
