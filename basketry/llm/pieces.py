"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A normalised text is cut before each run of space marks, which no piece of the
vocabulary spans.  Each distinct segment is encoded once per task: its adjacent
symbol pairs wait in an agenda ordered by score, and the best pair is joined
until none is known.  A text of every batch is checked against the
sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.ragged import byte_slices

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
CACHED_SEGMENTS = 500_000


class PieceVocabulary:
    """The pieces and scores of a sentencepiece BPE model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.ids, self.cost, self.byte_ids = {}, {}, {}
        for i, piece in enumerate(self.pieces):
            if self.library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif self.library.is_unused(i):
                raise ValueError("vocabularies with unused pieces are not supported")
            elif not self.library.is_control(i) and not self.library.is_unknown(i):
                self.ids[piece] = i
                self.cost[piece] = -self.library.get_score(i)
        if len(self.byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("expected byte fallback and pieces with leading space marks only")
        self.byte_values = {i: bytes([b]) for b, i in self.byte_ids.items()}

    def encode_segment(self, segment: str) -> list[int]:
        """Ids of one segment, joining the best-scored adjacent pair first, the leftmost on ties."""
        parts: list[str] = list(segment)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        cost = self.cost
        agenda = []
        for i in range(len(parts) - 1):
            pair = parts[i] + parts[i + 1]
            if pair in cost:
                agenda.append((cost[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != pair:
                continue  # one half has been joined to something else meanwhile
            parts[left], parts[right] = pair, ""
            after[left] = follower = after[right]
            if follower < len(parts):
                before[follower] = left
                joined = pair + parts[follower]
                if joined in cost:
                    heapq.heappush(agenda, (cost[joined], left, joined))
            leader = before[left]
            if leader >= 0:
                joined = parts[leader] + pair
                if joined in cost:
                    heapq.heappush(agenda, (cost[joined], leader, joined))
        found = []
        for part in parts:
            if part:
                i = self.ids.get(part)
                found += [i] if i is not None else [self.byte_ids[b] for b in part.encode()]
        return found

    def segments(self, text: str) -> list[str]:
        """The normalised text cut before each run of space marks, less the first mark of each run."""
        marked = self.library.normalize(text)
        if SPACE + SPACE in marked or not marked.startswith(SPACE):
            return [s.removeprefix(SPACE) for s in SEGMENT.findall(marked)]
        return marked[1:].split(SPACE)

    def surface(self, ids: list[int]) -> bytes:
        """UTF-8 text of ids, with the space that every text begins with still in place."""
        return b"".join(self.byte_values.get(i) or self.pieces[i].replace(SPACE, " ").encode() for i in ids)

    def decode(self, ids: list[int]) -> str:
        """The text of ids of a whole encoded text."""
        return self.surface(ids).decode(errors="replace").removeprefix(" ")


def encoded(documents: DataFrame, model_path: str) -> DataFrame:
    """Return doc_id, ids (array), decoded (text) and by_library for every row of ``documents``.

    ``ids`` equal those of the sentencepiece library without begin or end ids
    and ``decoded`` its decoding of them.  A null or empty text has no ids and
    decodes to an empty text.  The first text of every batch is also encoded by
    the library; should the two differ, the whole batch takes the library's ids
    and by_library is true.  The model file is read by the driver and travels
    with the tasks.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(model.value)
        known: dict[str, tuple[bytes, bytes]] = {}  # int32 ids and surface of each segment
        for batch in byte_slices(batches, limit=1 << 20):
            texts = batch.column("text").to_pylist()
            segments = [vocabulary.segments(t) if t else [] for t in texts]
            if len(known) > CACHED_SEGMENTS:
                known.clear()
            for segment in set(chain.from_iterable(segments)) - known.keys():
                found = vocabulary.encode_segment(SPACE + segment)
                known[segment] = (np.array(found, np.int32).tobytes(), vocabulary.surface(found))
            parts = [[known[s] for s in text] for text in segments]
            ids = [np.frombuffer(b"".join([p[0] for p in part]), np.int32) for part in parts]
            decoded = [b"".join([p[1] for p in part]).decode(errors="replace").removeprefix(" ") for part in parts]
            differs = vocabulary.library.encode(texts[0] or "") != ids[0].tolist()
            if differs:
                ids = [np.array(vocabulary.library.encode(t or ""), np.int32) for t in texts]
                decoded = [vocabulary.library.decode(i.tolist()) for i in ids]
            ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array(decoded, pa.string()),
                    pa.array([differs] * len(texts)),
                ],
                names=["doc_id", "ids", "decoded", "by_library"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string, by_library boolean"
    )
