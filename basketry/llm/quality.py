"""Text quality by regularised quadratic discriminant analysis.

Every text is described by a few transformed statistics of its characters and
words.  Each class has a Gaussian over them whose covariance is shrunk towards
the pooled one and a scaled identity; a score is the difference of the two log
densities, computed from Mahalanobis distances with stored Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.ragged import byte_slices, split_words, text_bytes

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_ENDING = np.isin(_CODES, [33, 44, 46, 63])  # ! , . ?
FEATURES = [
    "words", "word_length", "upper", "digits", "symbols", "odd_symbols",
    "repeats", "repeats_apart", "distinct", "bare_symbols", "line_words",
]
# Characters and words, with and without the mark, that every text is given on top of its own.
ADDED_CHARACTERS = (1, 50)
ADDED_WORDS = (0.1, 10)


def text_statistics(column: pa.Array, added_scale: float = 1.0) -> np.ndarray:
    """One row of transformed statistics per text, in the order of ``FEATURES``.

    ``added_scale`` multiplies the added counts, which keep the rates of very short texts
    near ordinary ones.
    """
    (marked, characters), (marked_words, added_words) = np.multiply(added_scale, (ADDED_CHARACTERS, ADDED_WORDS))
    words = split_words(column)
    n_texts, hashes = len(column), words.hashes()
    n_words = np.diff(words.first)
    safe = np.maximum(n_words, 1)
    text = np.repeat(np.arange(n_texts), n_words)
    lengths = words.ends - words.starts

    def in_words(mask: np.ndarray) -> np.ndarray:
        """Bytes of a kind in each word."""
        total = np.concatenate([[0], np.cumsum(mask[words.data])])
        return total[words.ends] - total[words.starts]

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, n_texts)

    n_bytes = np.maximum(per_text(lengths), 1)
    symbols = in_words(_SYMBOL)

    def same(distance: int) -> np.ndarray:
        """Words equal to the one ``distance`` places before, in the same text."""
        equal = np.zeros(len(hashes))
        if len(hashes) > distance:
            equal[distance:] = (hashes[distance:] == hashes[:-distance]) & (text[distance:] == text[:-distance])
        return equal

    order = np.lexsort((hashes, text))
    fresh = np.ones(len(hashes))
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order], fresh, n_texts)
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    bounds = text_bytes(column)[1]
    n_lines = breaks[bounds[1:]] - breaks[bounds[:-1]] + 1

    by_byte = {
        "upper": in_words(_UPPER),
        "digits": in_words(_DIGIT),
        "symbols": symbols,
        "odd_symbols": symbols - in_words(_ENDING),
    }
    by_word = {"repeats": same(1), "repeats_apart": same(2), "bare_symbols": symbols == lengths}
    columns = {name: np.log((per_text(x) + marked) / (n_bytes + characters)) for name, x in by_byte.items()}
    columns |= {name: np.log((per_text(x) + marked_words) / (n_words + added_words)) for name, x in by_word.items()}
    columns["words"] = np.log1p(n_words)
    columns["word_length"] = np.log1p(per_text(lengths) / safe)
    columns["distinct"] = np.log((distinct + 1) / (n_words + 1)) + 0.2 * np.log1p(n_words)
    columns["line_words"] = np.log1p(n_words / n_lines)
    return np.stack([columns[name] for name in FEATURES], axis=1)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Return doc_id and ``statistics`` (array) for every row of ``documents``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            values = text_statistics(batch.column("text"))
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * values.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "statistics"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, statistics array<double>")


@dataclass
class Discriminant:
    """Log prior odds and, for each class, mean, inverse Cholesky factor and log determinant."""

    odds: float
    means: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        logs = []
        for mean, whitener, log_det in zip(self.means, self.whiteners, self.log_dets):
            logs.append(-0.5 * (((values - mean) @ whitener.T) ** 2).sum(axis=1) - 0.5 * log_det)
        return 1 / (1 + np.exp(-np.clip(self.odds + logs[1] - logs[0], -50, 50)))


def fit(labelled: DataFrame, to_pooled: float = 0.1, to_identity: float = 0.03) -> Discriminant:
    """Fit from rows of statistics and ``label`` (0 or 1), all of them.

    Only counts, sums and products of the statistics reach the driver.
    ``to_pooled`` and ``to_identity`` are the shares of the pooled covariance and
    of the identity in each class covariance.  A class without rows gets the
    pooled mean, so that the scores equal the prior.
    """
    d = len(FEATURES)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            values = np.asarray(batch.column("statistics").flatten()).reshape(-1, d)
            labels = np.asarray(batch.column("label"))
            for label in (0, 1):
                x = values[labels == label]
                total[label] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array([0, 1], pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["label", "sums"]
        )

    rows = labelled.select("label", "statistics").mapInArrow(moments, "label int, sums array<double>")
    sums = np.zeros((2, 1 + d + d * d))
    for r in rows.select("label", F.posexplode("sums").alias("at", "x")).groupBy("label", "at").agg(F.sum("x").alias("x")).collect():
        sums[r["label"], r["at"]] = r["x"]
    return discriminant(sums, to_pooled, to_identity)


def discriminant(sums: np.ndarray, to_pooled: float = 0.1, to_identity: float = 0.03) -> Discriminant:
    """The model for the count, the sum and the summed products of each class, a row each."""
    d = len(FEATURES)
    counts, firsts, seconds = sums[:, 0], sums[:, 1 : 1 + d], sums[:, 1 + d :].reshape(2, d, d)
    everything = max(counts.sum(), 1)
    middle = firsts.sum(axis=0) / everything
    means = np.array([f / n if n else middle for f, n in zip(firsts, counts)])
    scatter = np.array([s - n * np.outer(m, m) for s, n, m in zip(seconds, counts, means)])
    pooled = scatter.sum(axis=0) / everything
    whiteners, log_dets = [], []
    for matrix, n in zip(scatter, counts):
        own = matrix / n if n > 1 else pooled
        # Few rows of a class lean more on the pooled covariance.
        share = min(1.0, to_pooled + d / (n + d))
        shrunk = (1 - share) * own + share * pooled
        shrunk = (1 - to_identity) * shrunk + to_identity * (np.trace(shrunk) / d + 1e-6) * np.eye(d)
        factor = np.linalg.cholesky(shrunk)
        whiteners.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    return Discriminant(odds, means, np.array(whiteners), np.array(log_dets))


def quality_scores(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """Return doc_id and score (0 to 1, higher is better) for rows of ``with_statistics``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column("statistics").flatten()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(values))], names=["doc_id", "score"]
            )

    return statistics.select("doc_id", "statistics").mapInArrow(score, "doc_id long, score double")
