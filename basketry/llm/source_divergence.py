"""How the vocabularies of sources differ, within each language.

Every source's use of a term is compared with that of its language and of the other
sources, in whole numbers throughout.  Terms that occur equally often in a source and
equally often in the language differ equally, so terms are grouped into cells by these
two counts and only the cells are compared and ranked; the terms of the best cells are
looked up at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.ragged import byte_slices, split_words
from basketry.llm.storage import saved

# Terms are runs of ASCII letters and of bytes of other characters.
IS_BREAK = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
_CELLS = 1 << 20


def _rows(values: pa.Array, places: np.ndarray) -> pa.Array:
    return values.take(pa.array(places))


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every term and the documents ``docs`` that hold it, per lang and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            words = split_words(batch.column("text"), lower=True, breaks=IS_BREAK)
            codes, terms = words.encoded()
            width = max(len(terms), 1)
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            entries, n = np.unique(words.texts() * width + codes, return_counts=True)
            cells, at = np.unique(groups[entries // width] * width + entries % width, return_inverse=True)
            lang, source = np.divmod(cells // width, len(sources.dictionary))
            columns = [_rows(langs.dictionary, lang), _rows(sources.dictionary, source), _rows(terms, cells % width)]
            columns += [pa.array(np.bincount(at, n, len(cells)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(cells)))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    found = documents.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, docs long"
    )
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * n_terms)), exact for any long count."""
    return F.expr(f"1 + (({SCALE} * CAST({count} + 2 AS DECIMAL(19, 0))) div CAST({total} + 2 * n_terms AS DECIMAL(19, 0)))")


def _shares(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """The same for arrays, by long division in thousands; exact for totals up to 9e15."""
    rest, result, below = counts + 2, np.zeros_like(counts), totals + 2 * n_terms
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, below)
        result = result * 1000 + digits
    return result + 1


def _ranked(rows: DataFrame, top: int | None = None) -> DataFrame:
    """Add ``rank``: from 1 in each lang and source by falling value, equal values by item."""
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = rows.withColumn("rank", place)
    return ranked if top is None else ranked.where(F.col("rank") <= top)


def source_pairs(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language, summed over its terms.

    ``terms`` has the array ``counts`` of (source, n) for each term, ``sources`` the total
    of each (lang, source) and the number of terms of the language.  Terms with the same
    counts in all sources form one cell.  The table of sources goes to every task: it is
    the square root of the result in size.
    """
    known: dict[str, tuple[list[str], np.ndarray, int]] = {}
    for row in sources.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.max("n_terms").alias("n_terms")
    ).collect():
        names, totals = zip(*row["sources"])
        known[row["lang"]] = (list(names), np.array(totals, np.int64), row["n_terms"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                names, totals, n_terms = known[lang]
                found = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                cells = batch.filter(pa.array(langs.indices.to_numpy() == code))
                step = max(1, _CELLS // len(names))
                for start in range(0, cells.num_rows, step):
                    part = cells.slice(start, step)
                    lists = part.column("counts")
                    held = lists.flatten()
                    row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                    column = pc.index_in(held.field("source"), pa.array(names)).to_numpy()
                    counts = np.zeros((part.num_rows, len(names)), np.int64)
                    counts[row, column] = held.field("n").to_numpy()
                    p = _shares(counts, totals, n_terms)
                    for i in range(len(names)):
                        apart = (p - p[:, i : i + 1]) ** 2 // (p + p[:, i : i + 1])
                        found[i] += part.column("terms").to_numpy() @ apart
        for lang, values in sums.items():
            names = pa.array(known[lang][0])
            first, second = np.nonzero(~np.eye(len(names), dtype=bool))
            columns = [pa.array([lang] * len(first), pa.string()), _rows(names, first), _rows(names, second)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(values[first, second])], names=["lang", "source", "item", "value"])

    cells = terms.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    sums = cells.mapInArrow(compare, "lang string, source string, item string, value long")
    everything = sources.select("lang", "source").join(
        sources.select("lang", F.col("source").alias("item")), "lang"
    ).where("source != item").withColumn("value", F.lit(0).cast("long"))
    return _ranked(sums.unionByName(everything).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def telling_terms(terms: DataFrame, sources: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The terms that a source uses more than its language does, those that differ most.

    Cells of equal counts are valued first.  Only the cells whose better values cover
    fewer than ``top`` terms are looked up, and their terms listed in UTF-8 order.
    """
    used = terms.select("lang", "term", "lang_n", F.inline("counts")).select("lang", "source", "term", "n", "lang_n")
    cell = ["lang", "source", "n", "lang_n"]
    cells = used.groupBy(*cell).agg(F.count("*").alias("terms")).join(sources, ["lang", "source"])
    p, q = _share("n", "total"), _share("lang_n", "lang_total")
    valued = saved(
        cells.select(*cell, "terms", p.alias("p"), q.alias("q"))
        .where("p > q")
        .select(*cell, "terms", F.expr("((p - q) * (p - q)) div (p + q)").alias("value")),
        "term-cells",
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = valued.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    values = values.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
    before = F.sum("terms").over(best.rowsBetween(Window.unboundedPreceding, -1))
    reached = values.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < top)
    chosen = valued.join(reached.select("lang", "source", "value"), ["lang", "source", "value"], "left_semi")
    return _ranked(used.join(chosen.drop("terms"), cell).select("lang", "source", F.col("term").alias("item"), "value"), top)


def source_divergence(documents: DataFrame) -> DataFrame:
    """Compare the term use of all sources (``source``) within each language (``lang``).

    A language keeps the terms found in at least ``MIN_DOCUMENTS`` of its documents.  With V
    of them, N occurrences of all in a source or language and n of one, its share there is
    p = 1 + floor(1e9 * (n + 2) / (N + 2 V)), and two shares differ by floor((p - q)^2 / (p + q)).
    Part ``pair`` gives every two sources of a language the sum over all terms; part
    ``term`` gives the terms that a source uses more than the language, ranks up to ten.

    Null lang, source and text are ''.  Repeated rows count each.  A source without terms is
    compared like any other; without terms in the whole language all pairs get 0.
    """
    known = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = saved(
        term_counts(known)
        .groupBy("lang", "term")
        .agg(
            F.sum("n").alias("lang_n"),
            F.sum("docs").alias("docs"),
            F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"),
        )
        .where(F.col("docs") >= MIN_DOCUMENTS),
        "language-terms",
    )
    of_langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    of_sources = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = saved(
        known.select("lang", "source").distinct().join(of_sources, ["lang", "source"], "left").join(of_langs, "lang", "left")
        .fillna(0, ["total", "n_terms", "lang_total"]),
        "source-totals",
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = source_pairs(terms, sources).withColumn("part", F.lit("pair")).select(*columns)
    return pairs.unionByName(telling_terms(terms, sources).withColumn("part", F.lit("term")).select(*columns))
