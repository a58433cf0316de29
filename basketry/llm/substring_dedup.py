"""Removal of passages that already occurred earlier in the corpus.

Suffix automata of reference text give, for every word of a document, how much of
what precedes it occurs in the reference.  The whole corpus is its own reference
here, too large to send to every task, so it is cut into shards by content: every
window of words has an anchor, its least-hashed run of ``ANCHOR`` words, and equal
windows have equal anchors.  The stretches of text around one anchor meet in one
place, in document order, and each is matched against an automaton of those before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.ragged import byte_slices, split_words, window_hashes
from basketry.llm.storage import saved

WINDOW = 20
ANCHOR = 8
FILTER_BITS = 27
SEGMENT_BITS = 16
REMEMBERED = 500_000


class SuffixAutomaton:
    """A suffix automaton over the word sequences added to it."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state != -1 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _target(self, state: int, word: int) -> int:
        """The state for ``state``'s longest sequence plus ``word``, split off if it shares a state with longer ones."""
        reached = self.next[state][word]
        if self.length[reached] == self.length[state] + 1:
            return reached
        split = self._copy(reached, self.length[state] + 1)
        self.link[reached] = split
        self._redirect(state, word, reached, split)
        return split

    def add(self, words: list[int]) -> None:
        """Make every run of ``words`` known."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._target(last, word)
                continue
            self.next.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            new, state = len(self.next) - 1, last
            while state != -1 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state != -1:
                self.link[new] = self._target(state, word)
            last = new

    def matching_statistics(self, words: list[int]) -> list[int]:
        """For each word, the length of the longest known run that ends with it."""
        state, matched, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            found.append(matched)
        return found


def _stretches(column: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, text, first word in the text and number of words of each stretch, and all word hashes.

    A stretch holds the consecutive windows that have one anchor in common.
    """
    words = split_words(column)
    hashes = words.hashes()
    runs = window_hashes(hashes, ANCHOR)
    wide = window - ANCHOR + 1
    if len(runs) < wide:
        nothing = np.empty(0, np.int64)
        return nothing.view(np.uint64), nothing, nothing, nothing, nothing, hashes
    anchors = np.lib.stride_tricks.sliding_window_view(runs, wide).argmin(axis=1) + np.arange(len(runs) - wide + 1)
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(hashes))
    starts = np.flatnonzero(room[: len(anchors)] >= window)
    anchors = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    begins = np.flatnonzero(new)
    lengths = np.diff(np.append(begins, len(starts))) + window - 1
    first = starts[begins]
    text = np.searchsorted(words.first, first, side="right") - 1
    return runs[anchors[begins]], text, first - words.first[text], lengths, first, hashes


def _repeated_anchors(texts: DataFrame, window: int) -> np.ndarray:
    """A bit table of fixed size (``2 ** FILTER_BITS`` bits) with a bit for every anchor that occurs twice or more.

    Other anchors may share a bit; their stretches are then matched in vain.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            anchors, counts = np.unique(_stretches(batch.column("text"), window)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], names=["anchor", "n"])

    def pack(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << SEGMENT_BITS, bool)
        bits[table.column("bit").to_numpy()] = True
        return pa.table({"segment": table.column("segment")[:1], "bits": [np.packbits(bits).tobytes()]})

    slot = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    twice = texts.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    placed = twice.select(
        F.shiftright(slot, SEGMENT_BITS).alias("segment"), slot.bitwiseAND((1 << SEGMENT_BITS) - 1).alias("bit")
    ).distinct()
    table = np.zeros((1 << (FILTER_BITS - SEGMENT_BITS), 1 << (SEGMENT_BITS - 3)), np.uint8)
    for row in placed.groupBy("segment").applyInArrow(pack, "segment long, bits binary").toLocalIterator():
        table[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


_PLACES = "key long, doc_id long, version long, at long, length long, words binary"


def _match_in_order(window: int):
    """Stream over stretches sorted by anchor, document and place; yield the word ranges that occurred before."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, place, seen, automaton = None, None, set(), None
        for batch in batches:
            out = []
            columns = (batch.column(c).to_pylist() for c in ("key", "doc_id", "version", "at", "length", "words"))
            for anchor, doc_id, version, at, length, words in zip(*columns):
                if words is None:
                    out.append((doc_id, version, at, at + length))
                    continue
                if anchor != key:
                    key, place, seen, automaton = anchor, None, set(), None
                if (doc_id, version, at) == place:
                    continue  # the same row of the input again
                place = (doc_id, version, at)
                if words in seen:
                    out.append((doc_id, version, at, at + length))
                    continue
                sequence = np.frombuffer(words, np.int64).tolist()
                if automaton is None and seen:
                    automaton = SuffixAutomaton()
                    automaton.add(np.frombuffer(next(iter(seen)), np.int64).tolist())
                if automaton is not None:
                    matched = automaton.matching_statistics(sequence)
                    ends = [i + 1 for i, n in enumerate(matched) if n >= window]
                    out += [(doc_id, version, at + end - window, at + end) for end in ends]
                    automaton.add(sequence)
                seen.add(words)
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "version", "start", "end"]
            )

    return match


def repeated_ranges(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges covered by windows of ``window`` words that also start earlier in the corpus.

    Earlier means in a smaller doc_id or before in the same document; a null id
    comes first, and different texts with one id are ordered by a hash.  Returns
    doc_id, version (a hash of the text) and ranges, an array of (start, end) word
    numbers, for documents that repeat something.  ``window`` is 9 at least.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    repeated = texts.sparkSession.sparkContext.broadcast(_repeated_anchors(texts, window))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest: dict[bytes, tuple] = {}
        for batch in byte_slices(batches):
            anchors, text, at, lengths, first, hashes = _stretches(batch.column("text"), window)
            slots = anchors >> np.uint64(64 - FILTER_BITS)
            found = (repeated.value[slots >> np.uint64(3)] >> (np.uint64(7) - (slots & np.uint64(7))).astype(np.uint8)) & 1
            ids = batch.column("doc_id").to_pylist()
            versions = batch.column("version").to_pylist()
            if len(earliest) > REMEMBERED:
                earliest.clear()
            out = []
            chosen = np.flatnonzero(found)
            values = (x[chosen].tolist() for x in (anchors.view(np.int64), text, at, lengths, first))
            for anchor, row, start, length, begin in zip(*values):
                words = hashes[begin : begin + length].tobytes()
                here = (ids[row] is not None, ids[row] or 0, versions[row], start)
                before = earliest.get(words)
                if before is None or here < before:
                    earliest[words] = here
                elif here > before:
                    # An equal stretch of this task comes first, so this one is settled
                    # and need not meet the others; its key only spreads the rows.
                    anchor, words = start ^ versions[row], None
                out.append((anchor, ids[row], versions[row], start, length, words))
            columns = zip(*out) if out else [[]] * 6
            types = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["key", "doc_id", "version", "at", "length", "words"]
            )

    order = ["key", "doc_id", "version", "at"]
    placed = texts.mapInArrow(place, _PLACES).repartition("key").sortWithinPartitions(*order)
    ranges = placed.mapInArrow(_match_in_order(window), "doc_id long, version long, start long, end long")
    return ranges.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the words of passages that occurred earlier; see ``repeated_ranges``.

    Returns doc_id, text (the kept words joined by one space), n_words and
    n_removed for every row.  Null and empty texts become empty.
    """
    ranges = saved(repeated_ranges(documents, window), "repeated-ranges").select(
        F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), "ranges"
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version"))
    joined = documents.select(F.col("doc_id").cast("long"), "text").join(ranges, same, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            texts, totals, removed = [], [], []
            for text, found in zip(batch.column("text"), batch.column("ranges")):
                words = (text.as_py() or "").encode().split()
                words_kept = words
                if found.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, found.values.field("start").to_numpy(), 1)
                    np.add.at(edges, found.values.field("end").to_numpy(), -1)
                    words_kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                texts.append(b" ".join(words_kept).decode())
                totals.append(len(words))
                removed.append(len(words) - len(words_kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return joined.select("doc_id", "text", "ranges").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
