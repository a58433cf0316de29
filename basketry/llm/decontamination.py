"""Benchmark passages in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed
placeholders, other words are case-folded.  Windows of template words are joined
by hash; a match counts when equal values behind the placeholders stay equal, as they
do when a question is reissued with new values.  Capitals tell names
from other words only in ordinary prose, so every window is also compared without
name placeholders: that finds repeats in headlines, capitals or small letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.ragged import IS_BREAK, IS_SYMBOL, Words, byte_slices, split_words, text_bytes, window_hashes

WINDOW = 13
FILTER_BITS = 22
UNITS = (
    "mm cm m km in inch inches ft feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonne "
    "tonnes ounce ounces pound pounds ml cl l liter liters litre litres gallon gallons second seconds minute minutes "
    "hour hours day days week weeks month months year years percent dollar dollars euro euros cent cents degree degrees"
).split()

_CODES = np.arange(256)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_STOP = np.isin(_CODES, [10, 33, 46, 58, 63])  # a word after a line end or ! . : ? begins a sentence
NUMBER, NAME, UNIT = (np.uint64(n) for n in (1, 2, 3))


def _case_folded(column: pa.Array) -> pa.Array:
    """The texts without differences of case, in any script; bytes that are not UTF-8 stay as they are."""
    data, offsets = text_bytes(column)
    raw = data.tobytes()
    texts = [
        raw[start:end].decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]
    return pa.array(texts, pa.large_binary()).view(pa.large_string())


def _template(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template word, the same without names, case-folded word hash and word offsets of the texts of a column."""
    words = split_words(column, breaks=IS_SYMBOL)
    raw = words.data
    plain = split_words(_case_folded(column), breaks=IS_SYMBOL).hashes()  # folding keeps the symbols between words
    units = split_words(pa.array([" ".join(UNITS)])).hashes()
    template, nameless = plain.copy(), plain.copy()
    if len(plain):
        digits = np.concatenate([[0], np.cumsum(_DIGIT[raw])])
        stops = np.concatenate([[0], np.cumsum(_STOP[raw])])
        before = np.concatenate([[0], words.ends[:-1]])
        begins = stops[words.starts] > stops[before]
        begins[words.first[:-1][np.diff(words.first) > 0]] = True
        after = raw[np.minimum(words.starts + 1, len(raw) - 1)]
        accented = (raw[words.starts] == 0xC3) & (after >= 0x80) & (after <= 0x9E)
        template[(_UPPER[raw[words.starts]] | accented) & ~begins] = NAME
        is_unit, is_number = np.isin(plain, units), digits[words.ends] > digits[words.starts]
        for values in (template, nameless):
            values[is_unit] = UNIT
            values[is_number] = NUMBER
    return template, nameless, plain, words.first


def _windows(template: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows that lie within one text."""
    hashes = window_hashes(template, size)
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(template))
    starts = np.flatnonzero(room[: len(hashes)] >= size)
    return starts, hashes[starts]


def _gaps(column: pa.Array) -> np.ndarray:
    """A hash of the symbols, white space aside, between each word and the next."""
    words = split_words(column, breaks=IS_SYMBOL)
    mark = IS_SYMBOL[words.data] & ~IS_BREAK[words.data]
    place = np.concatenate([[0], np.cumsum(mark)])
    # Between words of two texts the span may be anything; no window holds it.
    return Words(words.data[mark], place[words.ends[:-1]], place[words.starts[1:]], words.first).hashes()


def _marks(gaps: np.ndarray, starts: np.ndarray, size: int) -> pa.Array:
    """A hash of the symbols between the words of each window."""
    hashes = window_hashes(gaps, size - 1)[starts] if size > 1 else np.zeros(len(starts), np.uint64)
    return pa.array(hashes.view(np.int64))


def _lists(starts: np.ndarray, size: int, values: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(starts) + 1, dtype=np.int32) * size
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[starts[:, None] + np.arange(size)].ravel().view(np.int64)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Template windows of benchmark items; a shorter item is one window of all its words.

    Returns item_id, size, hash, template and words (hashes), marks (a hash of the
    symbols between the words) and whole, true for windows of all words.  An item's first
    word begins a sentence there but may not in a document, so windows that
    begin with a capitalised first word are given as word and as name.  All windows
    are also given without names.  Items without words, null ones too, have no windows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            texts = batch.column("text")
            template, nameless, plain, first = _template(texts)
            gaps = _gaps(texts)
            data, _ = text_bytes(texts)
            starts_upper = np.zeros(len(template), bool)
            spans = split_words(texts, breaks=IS_SYMBOL).starts
            starts_upper[first[:-1][np.diff(first) > 0]] = True
            starts_upper &= _UPPER[data[spans]] if len(spans) else False
            as_name = np.where(starts_upper, NAME, template)
            lengths = np.minimum(np.diff(first), window)
            for size in np.unique(lengths[lengths > 0]):
                for values in (template, as_name, nameless):
                    starts, hashes = _windows(values, first, int(size))
                    text = np.searchsorted(first, starts, side="right") - 1
                    fits = lengths[text] == size
                    if values is as_name:
                        fits &= starts_upper[starts]
                    starts, hashes, text = starts[fits], hashes[fits], text[fits]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("item_id").take(pa.array(text)),
                            pa.array(np.full(len(starts), size, np.int32)),
                            pa.array(hashes.view(np.int64)),
                            _lists(starts, int(size), values),
                            _lists(starts, int(size), plain),
                            _marks(gaps, starts, int(size)),
                            pa.array(np.diff(first)[text] == size),
                        ],
                        names=["item_id", "size", "hash", "template", "words", "marks", "whole"],
                    )

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        cut, "item_id long, size int, hash long, template array<long>, words array<long>, marks long, whole boolean"
    )


def _hash_filter(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A table of ``2 ** FILTER_BITS`` flags for the windows' hashes, and their sizes (``WINDOW`` at most).

    The table has a fixed size: a larger benchmark lets more document windows
    through to the join, which decides.
    """
    slots = windows.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("slot")).distinct().toArrow()
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[slots.column("slot").to_numpy()] = True
    return flags, sorted(r["size"] for r in windows.select("size").distinct().collect())


def contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the benchmark items that documents repeat, with the same or with new values.

    A document and an item match when they share a template window of ``window``
    words (of the whole item, if shorter) and equal slot values of the item are equal
    in the document too.  Where slots outnumber the words around them, the window must
    be the whole item, with a word of its own and the same symbols between its words,
    or agree in every value.  Returns one row
    per match: doc_id, item_id, n_windows, first_word (number of the first matched
    word in the document) and verbatim, true if every matched window has the same
    values.  Rows without text or id match nothing; repeated rows count once.
    """
    items = benchmark_windows(benchmark.where("item_id IS NOT NULL"), window).dropDuplicates(
        ["item_id", "hash", "words", "marks"]
    )
    flags, sizes = _hash_filter(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            template, nameless, plain, first = _template(batch.column("text"))
            gaps = _gaps(batch.column("text"))
            for size in sizes:
                starts, hashes = _windows(template, first, size)
                _, others = _windows(nameless, first, size)
                new = others != hashes
                starts, hashes = np.concatenate([starts, starts[new]]), np.concatenate([hashes, others[new]])
                found = flags[hashes >> np.uint64(64 - FILTER_BITS)]
                starts, hashes = starts[found], hashes[found]
                text = np.searchsorted(first, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(text)),
                        pa.array(starts - first[text]),
                        pa.array(np.full(len(starts), size, np.int32)),
                        pa.array(hashes.view(np.int64)),
                        _lists(starts, size, plain),
                        _marks(gaps, starts, size),
                    ],
                    names=["doc_id", "at", "size", "hash", "found", "found_marks"],
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    windows = texts.mapInArrow(search, "doc_id long, at long, size int, hash long, found array<long>, found_marks long")
    matches = windows.join(items, ["size", "hash"])

    # Placeholders are the template words 1, 2 and 3.
    values = F.filter(F.arrays_zip("template", "words", "found"), lambda x: x["template"].between(1, 3))
    matches = matches.withColumn("_slots", values)
    kinds = [
        F.size(F.array_distinct(F.transform("_slots", pick)))
        for pick in (
            lambda x: F.struct(x["template"], x["words"], x["found"]),
            lambda x: F.struct(x["template"], x["words"]),
        )
    ]
    same = F.col("words") == F.col("found")
    whole = F.col("whole") & (F.size("_slots") < F.col("size")) & (F.col("marks") == F.col("found_marks"))
    reissued = (kinds[0] == kinds[1]) & ((F.size("_slots") * 2 <= F.col("size")) | whole)
    return (
        matches.withColumn("_same", same)
        .where(same | reissued)
        .groupBy("doc_id", "item_id")
        .agg(F.countDistinct("at").alias("n_windows"), F.min("at").alias("first_word"), F.min("_same").alias("verbatim"))
    )
