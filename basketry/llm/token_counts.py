"""Token counts for byte-level merge vocabularies whose last symbol marks a word's end.

Texts are cut at white space and each distinct chunk is counted once per task.
The new chunks of a batch are held as one ragged array of symbols; every round
joins the lowest-ranked pair of each sequence, in all sequences at once, until
no known pair is left.  The surviving symbols are the tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.ragged import byte_slices

NONE = np.iinfo(np.int64).max
SPECIAL = "\x0b"  # stands for a special token; white space, so no chunk holds it
CACHED_CHUNKS = 1_000_000


class MergeRules:
    """Pair ranks of a ``tokenizer.json`` file as sorted arrays."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        suffix = spec["model"]["end_of_word_suffix"]
        if steps != ["NFC", "Replace", "Lowercase"] or level["type"] != "ByteLevel" or not suffix:
            raise ValueError("expected a lower-casing byte-level vocabulary with a word-end suffix")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("special tokens must match plain strings")
        self.special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.pattern = f"{SPECIAL}|\n|{split['pattern']['Regex']}"

        ids = spec["model"]["vocab"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        letters = [chr(b) if b in printable else chr(next(others)) for b in range(256)]
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + suffix] for c in letters], np.int64)

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, joined = (np.array([ids[x] for x in col], np.int64) for col in zip(*((a, b, a + b) for a, b in merges)))
        self.width = max(ids.values()) + 1
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.joined = keys[order], order.astype(np.int64), joined
        # A joined symbol that takes part in an earlier merge may overtake equal pairs
        # further right; such a merge is applied to the leftmost pair only.
        first_use = np.full(self.width, NONE)
        np.minimum.at(first_use, np.concatenate([left, right]), np.tile(np.arange(len(merges)), 2))
        self.one_by_one = first_use[joined] < np.arange(len(merges))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of symbol pairs, NONE where there is no merge."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)

    def survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Symbols left in each sequence after all merges; ``lengths`` are at least 1."""
        counts = lengths.copy()
        active = np.arange(len(lengths))
        owner = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(symbols), NONE)
        if len(symbols) > 1:
            ranks[:-1] = np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), NONE)
        while len(active):
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            live = lowest < NONE
            if not live.all():
                counts[active[~live]] = lengths[~live]
                keep = np.repeat(live, lengths)
                symbols, ranks = symbols[keep], ranks[keep]
                active, lengths, lowest = active[live], lengths[live], lowest[live]
                if not len(active):
                    break
            owner = np.repeat(np.arange(len(active)), lengths)
            chosen = np.flatnonzero(ranks == lowest[owner])
            chosen = chosen[self._apart(chosen, owner)]
            leftmost = np.ones(len(chosen), bool)
            leftmost[1:] = owner[chosen[1:]] != owner[chosen[:-1]]
            chosen = chosen[leftmost | ~self.one_by_one[ranks[chosen]]]
            symbols[chosen] = self.joined[ranks[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            lengths = lengths - np.bincount(owner[chosen], minlength=len(lengths))
            at = chosen - np.arange(len(chosen))  # places after the joined right halves are gone
            symbols, ranks, owner = symbols[keep], ranks[keep], owner[keep]
            changed = np.concatenate([at, np.maximum(at - 1, 0)])
            after = np.minimum(changed + 1, len(symbols) - 1)
            inside = (owner[after] == owner[changed]) & (after > changed)
            ranks[changed] = np.where(inside, self.rank(symbols[changed], symbols[after]), NONE)
        return counts

    def _apart(self, chosen: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Of pairs that overlap (aaa), keep every second one from the left."""
        new_run = np.ones(len(chosen), bool)
        new_run[1:] = (chosen[1:] != chosen[:-1] + 1) | (owner[chosen[1:]] != owner[chosen[:-1]])
        place = np.arange(len(chosen))
        return (place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0

    def count(self, chunks: list[bytes]) -> list[int]:
        """Tokens of chunks without ASCII white space."""
        text = "\n".join(map(bytes.decode, chunks))
        for token in self.special:
            text = text.replace(token, SPECIAL)
        # Capital sigma is lowered alone, not by its place in the word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = regex.findall(self.pattern, text)
        kinds = np.array([(p == "\n") + 2 * (p == SPECIAL) for p in pieces], np.int8)
        words = [p.encode() for p, kind in zip(pieces, kinds) if not kind]
        tokens = np.ones(len(pieces), np.int64)
        tokens[kinds == 1] = 0
        if words:
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            data = np.frombuffer(b"".join(words), np.uint8)
            symbols = self.inner[data]
            last = np.cumsum(lengths) - 1
            symbols[last] = self.final[data[last]]
            tokens[kinds == 0] = self.survivors(symbols, lengths)
        chunk = np.cumsum(kinds == 1)
        return np.bincount(chunk, weights=tokens, minlength=len(chunks)).astype(np.int64).tolist()


def token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for every row of ``documents``.

    Counts equal those of the tokenizers library for the file, without added
    begin or end tokens; special tokens written in a text count as one each.  A
    null or empty text has 0 bytes and 0 tokens; repeated rows stay repeated.
    The file is read by the driver and travels with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = MergeRules(definition.value)
        known: dict[bytes, int] = {}
        for batch in byte_slices(batches):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            chunks = [t.split() for t in texts]
            if len(known) > CACHED_CHUNKS:
                known.clear()
            new = list(set(chain.from_iterable(chunks)) - known.keys())
            if new:
                known.update(zip(new, rules.count(new)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([sum(map(known.__getitem__, c)) for c in chunks], pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
