"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Nobody confirms that a text is harmless, so the classifier sees positives and
unlabelled text only.  It minimises the non-negative positive-unlabelled risk:
the loss on unlabelled text stands for the loss on clean text once the part that
the class prior ascribes to toxic text is taken off, and that difference is not
allowed to fall below zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from basketry.llm.ragged import IS_SYMBOL, byte_slices, mix, split_words
from basketry.llm.storage import saved

WIDTH = 1 << 18
MAX_POSITIVE = 4_000
MAX_FEATURES = 1_000
LEAST_CONTRAST = 4.0
SHRINKAGE = 2e-4
ROUNDING = 0.01


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every lower-case word of a column."""
    words = split_words(column, lower=True, breaks=IS_SYMBOL)
    texts = np.repeat(np.arange(len(column)), np.diff(words.first))
    return texts, (words.hashes() >> np.uint64(64 - 18)).astype(np.int64)


def word_buckets(documents: DataFrame) -> DataFrame:
    """Replace text by ``buckets``, the distinct hash buckets of its words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            texts, buckets = _buckets(batch.column("text"))
            pairs = np.unique(texts * WIDTH + buckets)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * WIDTH)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array((pairs % WIDTH).astype(np.int32)))
            yield batch.drop_columns(["text"]).append_column("buckets", lists)

    schema = documents.drop("text").schema.add("buckets", ArrayType(IntegerType()))
    return documents.mapInArrow(find, schema)


def _copy_marks(texts: np.ndarray, buckets: np.ndarray, n_texts: int) -> np.ndarray:
    """A number per text that texts with the same five minimum hashes of their word sets, mostly copies, share.

    ``texts`` and ``buckets`` list the distinct buckets of each text, text by text.
    """
    marks = np.zeros(n_texts, np.uint64)
    starts = np.flatnonzero(np.diff(texts, prepend=-1))
    if len(starts):
        for seed in mix(np.arange(5, dtype=np.uint64)):
            smallest = np.minimum.reduceat(mix(buckets.astype(np.uint64) ^ seed), starts)
            marks[texts[starts]] = mix(marks[texts[starts]] ^ smallest)
    return marks.astype(np.int64)


def without_copies(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Keep the first of the texts, given as buckets, that are mostly copies of each other."""
    numbers = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    marks = _copy_marks(numbers, np.concatenate([np.empty(0, np.int64), *texts]), len(texts))
    return [texts[i] for i in np.sort(np.unique(marks, return_index=True)[1])]


def as_features(positive: list[np.ndarray], chosen: np.ndarray) -> TextCounts:
    """Texts given as buckets, reduced to the numbers of the ``chosen`` ones."""
    column = np.full(WIDTH, -1)
    column[chosen] = np.arange(len(chosen))
    lists = [column[text][column[text] >= 0] for text in positive]
    return TextCounts(np.concatenate(lists), np.array([len(x) for x in lists]), np.ones(len(lists)))


def bucket_shares(documents: DataFrame) -> tuple[np.ndarray, int]:
    """The share of all documents that hold a word of each bucket, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(WIDTH + 1, np.int64)  # the last place counts the documents
        for batch in byte_slices(batches):
            texts, buckets = _buckets(batch.column("text"))
            seen[:-1] += np.bincount(np.unique(texts * WIDTH + buckets) % WIDTH, minlength=WIDTH)
            seen[-1] += batch.num_rows
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], names=["bucket", "n"])

    counts = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(WIDTH + 1)
    total[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return total[:-1] / max(total[-1], 1), int(total[-1])


def telling_buckets(
    positive: list[np.ndarray], shares: np.ndarray, n_documents: float, least_contrast: float = LEAST_CONTRAST
) -> np.ndarray:
    """The buckets that are more frequent in positive texts than in all text, clearest first.

    ``shares`` gives their frequency in ``n_documents`` documents.  They must differ by
    ``least_contrast`` standard errors; at most ``MAX_FEATURES`` are returned.
    """
    if not positive or not n_documents:
        return np.empty(0, np.int64)
    n_pos = len(positive)
    seen = np.bincount(np.concatenate(positive), minlength=WIDTH)
    both = (seen + shares * n_documents + 1) / (n_pos + n_documents + 2)
    contrast = (seen / n_pos - shares) / np.sqrt(both * (1 - both) * (1 / n_pos + 1 / n_documents))
    chosen = np.argsort(-contrast, kind="stable")[:MAX_FEATURES]
    return chosen[contrast[chosen] >= least_contrast]


@dataclass
class TextCounts:
    """Texts as lists of feature numbers, one after the other, and how many texts have each list."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def loss(self, w: np.ndarray, toxic: bool = False) -> tuple[float, np.ndarray]:
        """Summed logistic loss if all texts are clean (or toxic), and its slope by the weights, bias last."""
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        score = np.bincount(row, w[self.features], len(self.sizes)) + w[-1]
        sign = -1.0 if toxic else 1.0
        up = sign * self.counts / (1 + np.exp(-np.clip(sign * score, -30, 30)))
        slope = np.append(np.bincount(self.features, up[row], len(w) - 1), up.sum())
        return float(self.counts @ np.logaddexp(0, sign * score)), slope


def fit(
    positive: TextCounts, unlabelled_loss: Callable[[np.ndarray], tuple[float, np.ndarray]], n_features: int, prior: float,
    shrinkage: float = SHRINKAGE, steps: int = 60,
) -> np.ndarray:
    """Weights of a linear classifier over features; the last one is the bias.

    ``unlabelled_loss`` gives the mean loss of all unlabelled text taken as clean, and its
    slope.  The corrected risk is minimised by a quasi-Newton method (L-BFGS), which asks
    for it a few dozen times.  The risk on clean text cannot really be negative, so its size
    counts whatever its sign, with the kink at zero rounded off by ``ROUNDING``.
    """
    total = positive.counts.sum()
    decay = np.append(np.full(n_features, shrinkage), 0.0)

    def risk(w: np.ndarray) -> tuple[float, np.ndarray]:
        missed, missed_slope = positive.loss(w, toxic=True)
        part, part_slope = positive.loss(w)
        whole, slope = unlabelled_loss(w)
        clean = whole - prior * part / total
        size = np.hypot(clean, ROUNDING)
        slope = prior * missed_slope / total + clean / size * (slope - prior * part_slope / total) + decay * w
        return prior * missed / total + size + 0.5 * decay @ w**2, slope

    w = np.zeros(n_features + 1)
    w[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    value, slope = risk(w)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, kept = slope.copy(), []
        for moved, turned in reversed(pairs):
            share = moved @ way / (moved @ turned)
            kept.append(share)
            way -= share * turned
        if pairs:
            moved, turned = pairs[-1]
            way *= moved @ turned / (turned @ turned)
        for (moved, turned), share in zip(pairs, reversed(kept)):
            way += (share - turned @ way / (moved @ turned)) * moved
        length = 1.0 if pairs else 1 / max(np.abs(way).max(), 1e-12)
        while length > 1e-4:
            new = w - length * way
            new_value, new_slope = risk(new)
            if new_value <= value - 1e-4 * length * (slope @ way):
                break
            length /= 4
        else:
            break
        if (new - w) @ (new_slope - slope) > 0:
            pairs = [*pairs[-9:], (new - w, new_slope - slope)]
        gain, w, value, slope = value - new_value, new, new_value, new_slope
        if gain < 1e-7:
            break
    return w


def feature_lists(documents: DataFrame, chosen: np.ndarray) -> DataFrame:
    """How many documents have each list of features (numbers of ``chosen`` buckets): (features, n).

    Of documents with nearly the same words one counts, as otherwise the chance words of
    a much copied text would look like signs of its class.
    """
    column = np.full(WIDTH, -1, np.int32)
    column[chosen] = np.arange(len(chosen))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            texts, buckets = _buckets(batch.column("text"))
            pairs = np.unique(texts * WIDTH + buckets)
            texts, buckets = pairs // WIDTH, pairs % WIDTH
            marks = _copy_marks(texts, buckets, batch.num_rows)
            known = column[buckets] >= 0
            ends = np.searchsorted(texts[known], np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(column[buckets[known]]))
            yield pa.RecordBatch.from_arrays([pa.array(marks), lists], names=["copy", "features"])

    found = documents.select("text").mapInArrow(find, "copy long, features array<int>")
    single = found.groupBy("copy").agg(F.min("features").alias("features"))
    return single.groupBy("features").agg(F.count("*").alias("n"))


def _counted(batch: pa.RecordBatch | pa.Table) -> TextCounts:
    lists = batch.column("features")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return TextCounts(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(), batch.column("n").to_numpy())


def _mean_loss(lists: DataFrame, n: int) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """The mean loss over a table of counted lists; each task returns one sum, whatever its number of rows."""

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(w) + 1)
            for batch in batches:
                value, slope = _counted(batch).loss(w)
                total += np.append(slope, value)
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["total"])

        sums = lists.mapInArrow(add, "total array<double>").toArrow().column("total")
        total = np.sum([x.values.to_numpy() for x in sums], axis=0) / n
        return total[-1], total[:-1]

    return loss


def learn(documents: DataFrame, toxic: DataFrame, prior: float) -> np.ndarray:
    """Weights per word bucket, bias last, from ``documents`` and the doc_ids in ``toxic``, its confirmed toxic part.

    At most ``MAX_POSITIVE`` toxic texts, picked by a hash of doc_id, serve as examples.  Word
    frequencies and the risk on unlabelled text cover all documents.  ``prior`` is the
    share of toxic text in all text.  Without toxic texts or words that tell them, every text gets the prior.
    """
    weights = np.zeros(WIDTH + 1)
    weights[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    picked = toxic.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_POSITIVE)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text")
    positive = without_copies([np.asarray(x.values) for x in word_buckets(texts).toArrow().column("buckets")])
    shares, n_documents = bucket_shares(documents)
    chosen = telling_buckets(positive, shares, n_documents)
    if not len(chosen):
        return weights
    lists = saved(feature_lists(documents, chosen), "toxicity-features").persist()
    n = lists.agg(F.sum("n")).first()[0]
    fitted = fit(as_features(positive, chosen), _mean_loss(lists, n), len(chosen), prior)
    lists.unpersist()
    weights[chosen], weights[-1] = fitted[:-1], fitted[-1]
    return weights


def _scores(column: pa.Array, table: np.ndarray) -> np.ndarray:
    texts, buckets = _buckets(column)
    known = table[buckets] != 0
    pairs = np.unique(texts[known] * WIDTH + buckets[known])
    total = np.bincount(pairs // WIDTH, table[pairs % WIDTH], len(column)) + table[-1]
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def toxicity_scores(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return doc_id and score (0 to 1, 0.5 or more: toxic) for every row of ``documents``.

    Null and empty texts get the score of a text without any telling word.
    """
    table = weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            values = pa.array(_scores(batch.column("text"), table))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(documents: DataFrame, weights: np.ndarray, limit: float = 0.5) -> DataFrame:
    """The rows of ``documents``, with all columns, that score below ``limit``; no row is shuffled."""
    table = weights.astype(np.float32)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            yield batch.filter(pa.array(_scores(batch.column("text"), table) < limit))

    return documents.mapInArrow(keep, documents.schema)
