"""Words of many texts as flat numpy arrays.

A batch of texts becomes one byte array with document offsets; words, word
hashes and hashes of word windows are then computed for the whole batch with
array operations, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return.
IS_BREAK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
# Every ASCII byte but letters and digits; bytes of other characters belong to words.
IS_SYMBOL = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LEFT = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))


def byte_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, and one row at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row, rows = 0, batch.num_rows
        while row < rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
            end = min(rows, max(end, row + 1))
            yield batch.slice(row, end - row)
            row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch: byte spans, and for each text the range of its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        powers, inverse = _powers(len(self.data))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers[: len(self.data)], out=total[1:])
        spans = (total[self.ends] - total[self.starts]) * inverse[self.starts]
        return mix(spans + (self.ends - self.starts).astype(np.uint64))

    def texts(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's position in the list of distinct words, and that list."""
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.starts] += 1
        edges[self.ends] -= 1
        letters = self.data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        spans = pa.Array.from_buffers(
            pa.large_string(), len(self.starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]
        )
        codes = spans.dictionary_encode()
        return codes.indices.to_numpy(zero_copy_only=False).astype(np.int64), codes.dictionary.cast(pa.string())


_POWERS: dict[str, np.ndarray] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < size + 1:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            series = np.full(size + 1, base, np.uint64)
            series[0] = 1
            _POWERS[name] = np.multiply.accumulate(series)
    return _POWERS["up"], _POWERS["down"]


def split_words(column: pa.Array, lower: bool = False, breaks: np.ndarray = IS_BREAK) -> Words:
    """Find the words of every text of a column.

    ``lower`` maps A-Z to a-z; ``breaks`` marks the bytes that separate words.
    """
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    gap = breaks[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = gap
    after = np.ones(len(data) + 1, bool)
    after[:-1] = gap
    before[offsets] = True  # a text's first byte follows no word of the text before
    after[offsets] = True
    word = ~gap
    starts = np.flatnonzero(word & before[:-1])
    ends = np.flatnonzero(word & after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values, by doubling; empty when there are fewer."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    result, covered = None, 0
    power, span = values, 1
    while True:
        if size & 1:
            if result is None:
                result = power
            else:
                n = min(len(result), len(power) - covered)
                result = mix(result[:n] * _LEFT + power[covered : covered + n])
            covered += span
        size >>= 1
        if not size:
            return result
        power = mix(power[:-span] * _LEFT + power[span:])
        span *= 2
