"""Order-preserving packing of documents into training sequences.

Each task cuts its stream of documents into windows of at most ``length``
tokens by dynamic programming. A window may end after any sentence or
document. Its cost is the padding that fills it up plus a penalty for cutting
a document. For windows ending at position p the best start minimises
``cost(start) + start``, which a queue with increasing values yields in
constant time per position. Text without a boundary within reach is cut
where the window is full.

The end of a task's stream cannot be filled by later text. It is padded, or
cut into pieces whose lengths are powers of two, which need no padding,
whichever costs less.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickframe.llm.tokens import token_ids, vocabulary

#: Costs in tokens of padding.
SENTENCE_CUT = 4
WORD_CUT = 32
#: Tokens planned at once; their last window is planned again with what follows.
PLANNED_TOKENS = 1 << 20

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, padded_length int, ids binary"
)


def plan_cuts(ends: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Window ends chosen among ``ends``, increasing positions of which the
    last one ends the stream. No two neighbours may be further apart than
    ``length``; ``penalties`` are the costs of cutting there."""
    marks = [0, *ends.tolist()]
    costs = [0, *penalties.tolist()]
    total, came = [0] * len(marks), [0] * len(marks)
    queue: deque = deque([(0, 0)])  # (total + position, index), values increasing
    for j in range(1, len(marks)):
        p = marks[j]
        while marks[queue[0][1]] < p - length:
            queue.popleft()
        value, came[j] = queue[0]
        total[j] = value + length - p + costs[j]
        value = total[j] + p
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(marks) - 1
    while j:
        cuts.append(marks[j])
        j = came[j]
    return cuts[::-1]


def _boundaries(ids: np.ndarray, doc_ends: np.ndarray, stops: np.ndarray, length: int):
    """Positions where a window may end, and what a cut there costs."""
    sentence = np.flatnonzero(stops[ids]) + 1
    ends = np.union1d(sentence, doc_ends)
    ends = ends[ends > 0]
    gaps = np.diff(ends, prepend=0)
    far = np.flatnonzero(gaps > length)
    forced = [np.arange(ends[i] - gaps[i] + length, ends[i], length) for i in far]
    every = np.union1d(ends, np.concatenate(forced)) if forced else ends
    costs = np.where(np.isin(every, doc_ends), 0, np.where(np.isin(every, sentence), SENTENCE_CUT, WORD_CUT))
    return every, costs


def _tail(size: int, length: int) -> list[int]:
    """Lengths of the pieces for the last ``size`` tokens of a stream."""
    powers = [1 << k for k in reversed(range(size.bit_length())) if size >> k & 1]
    return powers if len(powers) > 1 and (len(powers) - 1) * WORD_CUT < length - size else [size]


def pack(docs: DataFrame, definition: str, end_id: int = 2, length: int = 4096) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences; one row per piece.

    A document is its text's ids and ``end_id``; a null or empty text is that
    id alone. Pieces tell their place in the document (start, length,
    doc_tokens) and in the sequence (sequence_id, offset), and carry their ids
    as little-endian unsigned 32-bit integers. ``padded_length`` is the
    sequence's length after padding. Documents stay in the order of their
    input partition and nothing is shuffled. Null or repeated doc_ids are
    packed like any others; no rows give no sequences.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(sent.value)
        stops = np.zeros(max([end_id, *vocab.values()]) + 1, dtype=bool)
        stops[[i for text, i in vocab.items() if text.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        next_id = TaskContext.get().partitionId() << 40
        # What waits: (doc_id, ids, tokens of the document before these, tokens of the document)
        waiting: list[tuple] = []
        size = 0

        def emit(last: bool) -> pd.DataFrame:
            nonlocal next_id, waiting, size
            ids = np.concatenate([w[1] for w in waiting])
            doc_ends = np.cumsum([len(w[1]) for w in waiting])
            cuts = plan_cuts(*_boundaries(ids, doc_ends, stops, length), length)
            if last:
                begin = cuts[-2] if len(cuts) > 1 else 0
                cuts[-1:] = (begin + np.cumsum(_tail(cuts[-1] - begin, length))).tolist()
            else:
                cuts.pop()
            rows, at, k, begin = [], 0, 0, 0
            for cut in cuts:
                held = cut - begin
                padded = held if held & (held - 1) == 0 else length
                while at < cut:
                    doc_id, part, before, whole = waiting[k]
                    from_here = at - (int(doc_ends[k]) - len(part))
                    n = min(cut, int(doc_ends[k])) - at
                    data = ids[at : at + n].tobytes()
                    rows.append((doc_id, before + from_here, n, whole, next_id, at - begin, padded, data))
                    at += n
                    k += at == doc_ends[k]
                next_id, begin = next_id + 1, cut
            left = []
            if at < len(ids):
                doc_id, part, before, whole = waiting[k]
                done = at - (int(doc_ends[k]) - len(part))
                left = [(doc_id, part[done:], before + done, whole), *waiting[k + 1 :]]
            waiting, size = left, len(ids) - at
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(text, sent.value), np.uint32(end_id))
                waiting.append((None if pd.isna(doc_id) else int(doc_id), ids, 0, len(ids)))
                size += len(ids)
                if size >= PLANNED_TOKENS:
                    yield emit(last=False)
        if waiting:
            yield emit(last=True)

    return docs.select("doc_id", "text").mapInPandas(sequences, PIECES)
