"""How text filters interact: what each removes, repeats and costs in every order.

Two of the filters depend on how many words a text has and how many of them are
distinct.  They are decided on a sparse matrix of documents and words: each shard holds
some documents as compressed sparse rows over word ids.  An id is a hash of the word, so
all shards agree on it without exchanging their words.  A document's words are the sum
of its row, its distinct words the number of entries.

Documents that fail the same filters behave alike in every order, so after one pass
the audit needs only their numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from basketry.llm.ragged import byte_slices, split_words, text_bytes

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
SHARD_BYTES = 4 << 20

ORDERS = ["".join(order) for order in permutations(FILTERS)]
_MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _per_text(column: pa.Array, is_counted: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The bytes of every text for which ``is_counted`` holds."""
    data, offsets = text_bytes(column)
    return np.diff(np.concatenate([[0], np.cumsum(is_counted(data))])[offsets])


def _has_many_capitals(column: pa.Array) -> np.ndarray:
    characters = _per_text(column, lambda b: (b & 0xC0) != 0x80)  # all bytes but the later ones of a character
    return 100 * _per_text(column, lambda b: (b >= ord("A")) & (b <= ord("Z"))) > MAX_CAPITAL_PERCENT * characters


def _has_symbols(column: pa.Array) -> np.ndarray:
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    return _per_text(column, lambda b: symbol[b]) > 0


def _sparse_rows(texts: np.ndarray, codes: np.ndarray, n_texts: int, n_words: int) -> tuple[np.ndarray, ...]:
    """Compressed sparse rows: row starts, and the column and count of every entry."""
    entries, counts = np.unique(texts * max(n_words, 1) + codes, return_counts=True)
    rows, columns = np.divmod(entries, max(n_words, 1))
    return np.searchsorted(rows, np.arange(n_texts + 1)), columns, counts


def _lists(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def term_matrix(documents: DataFrame, marks: Mapping[str, Callable[[pa.Array], np.ndarray]] | None = None) -> DataFrame:
    """The document-word matrix of ``text`` as shards of compressed sparse rows.

    One row per shard: ``documents`` holds the other columns of its documents in row
    order, ``starts`` the first entry of every row and the end of the last, ``columns``
    and ``counts`` the word id and the occurrences of every entry.  Word ids are 64-bit
    hashes, the same in all shards.  Every word has an entry of its own, even if another
    one should get the same id.  Null and empty texts are empty rows.  ``marks`` names
    more yes-or-no columns of the documents and the functions that find them for a column
    of texts.
    """
    marks = dict(marks or {})
    about = documents.drop("text").schema
    for name in marks:
        about = about.add(name, "boolean")
    schema = StructType().add("documents", ArrayType(about))
    for name, kind in (("starts", IntegerType()), ("columns", LongType()), ("counts", IntegerType())):
        schema = schema.add(name, ArrayType(kind))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, limit=SHARD_BYTES):
            texts = batch.column("text")
            words = split_words(texts)
            codes, dictionary = words.encoded()
            ids = np.zeros(len(dictionary), np.int64)
            ids[codes] = words.hashes().view(np.int64)
            rest = batch.drop_columns(["text"])
            for name, find in marks.items():
                rest = rest.append_column(name, pa.array(find(texts)))
            starts, columns, counts = _sparse_rows(words.texts(), codes, batch.num_rows, len(dictionary))
            matrix = (starts.astype(np.int32), ids[columns], counts.astype(np.int32))
            lists = [_lists(rest.to_struct_array()), *(_lists(pa.array(values)) for values in matrix)]
            yield pa.RecordBatch.from_arrays(lists, names=schema.names)

    return documents.mapInArrow(encode, schema)


def with_word_counts(matrix: DataFrame) -> DataFrame:
    """The documents of a matrix with ``n_words`` (row sums) and ``n_distinct`` (entries of a row)."""
    about = matrix.schema["documents"].dataType.elementType
    schema = StructType(about.fields).add("n_words", "long").add("n_distinct", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, starts, counts in zip(*(batch.column(c) for c in ("documents", "starts", "counts"))):
                starts = starts.values.to_numpy()
                sums = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])[starts]
                columns = [*documents.values.flatten(), pa.array(np.diff(sums)), pa.array(np.diff(starts).astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return matrix.select("documents", "starts", "counts").mapInArrow(count, schema)


def _step_tables() -> tuple[list[tuple[str, int, int]], dict[str, np.ndarray]]:
    """The steps of all orders as (order, step, filter number), and what each does with every set of failures.

    A set of failures is a number with a bit for each filter; entry [i, s] tells whether
    documents of set s count for step i.
    """
    steps, tables = [], {name: [] for name in ("kept", "removed", "redundant", "unique_fails")}
    failures = np.arange(1 << len(FILTERS))
    for order in ORDERS:
        earlier = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            fails, gone = failures & bit > 0, failures & earlier > 0
            steps.append((order, step, FILTERS.index(letter)))
            tables["kept"].append(~fails & ~gone)
            tables["removed"].append(fails & ~gone)
            tables["redundant"].append(fails & gone)
            tables["unique_fails"].append(failures == bit)
            earlier |= bit
    return steps, {name: np.array(rows, np.int64) for name, rows in tables.items()}


def all_orders(failures: DataFrame) -> DataFrame:
    """What every filter does at every step of all orders, for each ``part``.

    ``failures`` has one row per part and set of failed filters (``failed``, a bit for
    each filter) with the numbers of documents ``n``, ``good`` and ``toxic``.
    """
    steps, tables = _step_tables()
    orders, numbers, letters = zip(*steps)
    letters = np.array(letters)

    def apply(rows: pa.Table) -> pa.Table:
        totals = np.zeros((3, 1 << len(FILTERS)), np.int64)
        totals[:, rows.column("failed").to_numpy()] = [rows.column(c).to_numpy() for c in ("n", "good", "toxic")]
        n, good, toxic = totals
        found = {name: table @ n for name, table in tables.items()}
        found |= {"good_lost": tables["removed"] @ good, "toxic_lost": tables["removed"] @ toxic}
        by_filter = np.zeros(len(FILTERS), np.int64)
        np.add.at(by_filter, letters, found["removed"])
        found["shapley"] = by_filter[letters]
        part = pa.array([rows.column("part")[0].as_py()] * len(steps), pa.string())
        columns = [part, pa.array(orders), pa.array(numbers, pa.int32()), *(pa.array(found[m]) for m in _MEASURES)]
        return pa.Table.from_arrays(columns, names=["part", "filter_order", "step", *_MEASURES])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in _MEASURES)
    return failures.groupBy("part").applyInArrow(apply, schema)


def filter_interactions(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Audit five text filters in all 120 orders, for each value of the column ``part``.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 2 % of
    the characters are capitals A-Z.  D: a symbol out of # $ % & * |.  E: the same text
    has a smaller doc_id somewhere in the table.  Returns, per part, order and step, the
    documents kept after the step, removed by it, failing its filter but removed earlier
    (redundant), failing its filter only, the removed ones that ``labels`` call good
    (quality = 1) or toxic (toxic = 1), and the filter's removals summed over all orders.

    Null texts are empty and a null part is ''.  Each repeated row is a document of its
    own; of equal texts exactly one row, with the smallest doc_id, passes filter E.
    Documents without a label count as neither good nor toxic, a document labelled more
    than once as what any of its labels says.  Without documents there are no rows.
    """
    text = F.coalesce("text", F.lit(""))
    checked = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    counted = with_word_counts(term_matrix(checked, {"capitals": _has_many_capitals, "symbols": _has_symbols}))
    failed = (
        F.when(F.col("n_words") < MIN_WORDS, 1).otherwise(0)
        + F.when(100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"), 2).otherwise(0)
        + F.when(F.col("capitals"), 4).otherwise(0)
        + F.when(F.col("symbols"), 8).otherwise(0)
    )
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = counted.select("doc_id", "part", "digest", failed.alias("failed")).join(known, "doc_id", "left")
    # Copies are counted before they are shuffled, so that a much copied text gives few rows.
    texts = rows.fillna(0, ["good", "toxic"]).groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")
    )
    place = F.row_number().over(Window.partitionBy("digest").orderBy("first", "part"))
    firsts = texts.withColumn("passes", (place == 1).cast("long"))
    split = firsts.select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct(F.col("failed"), F.col("passes").alias("n")),
            F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("passes")).alias("n")),
        )).alias("rows"),
    )
    failures = split.groupBy("part", F.col("rows.failed").alias("failed")).agg(
        F.sum("rows.n").alias("n"),
        F.sum(F.col("rows.n") * F.col("good")).alias("good"),
        F.sum(F.col("rows.n") * F.col("toxic")).alias("toxic"),
    )
    return all_orders(failures)
