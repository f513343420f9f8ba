"""Scoring texts with an n-gram language model of the corpus itself.

The model is too large for any one machine, so its trie is divided into
sections by context, and words meet it in two shuffles:

1. Texts are gathered into chunks of some million tokens. A chunk sends each
   section its different n-grams there, once each, with how often they occur
   in texts to learn from.
2. A section adds up what all chunks sent, builds its part of the trie and
   looks up every chunk's n-grams in it.
3. Each chunk puts the answers together to the scores of its texts.

A word that makes up much of the corpus has its followers dealt to several
sections. There can only be few such words, so every task knows them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.ngram_trie import Trie, decode_probability, encode_probability
from tickframe.llm.storage import stored

#: Tokens in a chunk, and in a section of the trie.
CHUNK_TOKENS = 1 << 20
SECTION_TOKENS = 1 << 20
#: Words with more than this share of all tokens have their followers divided.
HEAVY_SHARE = 1 / 1024
#: How many observations of a context its shorter context counts for.
PRIOR = 4.0

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: No word is empty, so the empty word marks where texts end.
_END = b""

CHUNKS = "chunk long, doc_ids array<long>, trained array<boolean>, sizes array<long>, tokens binary, words array<long>"
SCORES = (
    "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def _hash(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _chunks(docs: DataFrame, trained: Column) -> DataFrame:
    """Texts as numbers of words, with each chunk's own list of words."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        words: defaultdict = defaultdict()
        tokens, rows, size = [], [], 0

        def close() -> pd.DataFrame:
            doc_ids, learn, sizes = (list(c) for c in zip(*rows))
            return pd.DataFrame(
                {
                    "chunk": [number],
                    "doc_ids": [doc_ids],
                    "trained": [learn],
                    "sizes": [sizes],
                    "tokens": [_packed(np.concatenate(tokens))],
                    "words": [np.fromiter(map(_hash, words), np.int64, len(words))],
                }
            )

        for batch in batches:
            for doc_id, text, learn in zip(batch["doc_id"], batch["text"], batch["trained"]):
                if not size:
                    words = defaultdict()
                    words.default_factory = words.__len__
                    words[_END]
                found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
                found.append(_END)
                tokens.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                rows.append((None if pd.isna(doc_id) else int(doc_id), bool(learn), len(found)))
                size += len(found)
                if size >= CHUNK_TOKENS:
                    yield close()
                    number, tokens, rows, size = number + 1, [], [], 0
        if rows:
            yield close()

    learn = F.coalesce(trained, F.lit(False)).alias("trained")
    return docs.select("doc_id", "text", learn).mapInPandas(encode, CHUNKS)


def _packed(tokens: np.ndarray) -> bytes:
    """Small numbers compress well if their bytes of one order are together."""
    return pa.compress(tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def _keys(contexts: np.ndarray, followers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different contexts in order, and for each n-gram one number that
    sorts by context and follower."""
    table, place = np.unique(contexts, return_inverse=True)
    return table, (place.astype(np.uint64) << np.uint64(32)) | followers


class _Grams:
    """A chunk's different n-grams of one length, by context and follower."""

    def __init__(self, tokens, words, sizes, order: int, heavy: dict[int, tuple[int, int]]):
        hashes = words.view(np.uint64)
        follower = (hashes >> np.uint64(32)).astype(np.uint32)[tokens]
        first = np.cumsum(sizes) - sizes
        if order == 2:
            before = np.roll(tokens, 1)
            before[first] = 0
            table, keys = self.divided(hashes, before, follower, heavy)
        else:
            place = np.arange(len(tokens)) - np.repeat(first, sizes)
            context = np.zeros(len(tokens), np.uint64)
            for back in range(order - 1, 0, -1):
                # Before a text's first word there are only ends.
                context = _mixed(context + hashes[np.where(place < back, 0, np.roll(tokens, back))])
            table, keys = _keys(context, follower)
        self.by = np.argsort(keys)
        keys = keys[self.by]
        new = np.diff(keys, prepend=~keys[:1]) != 0
        self.gram_of = np.empty(len(keys), np.int64)
        self.gram_of[self.by] = np.cumsum(new) - 1
        self.first, keys = np.flatnonzero(new), keys[new]
        self.followers = keys.astype(np.uint32)
        used, self.context_of, self.sizes = np.unique(keys >> np.uint64(32), return_inverse=True, return_counts=True)
        self.contexts = table[used]

    @staticmethod
    def divided(hashes, before, follower, heavy) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_keys`` for single words as contexts, of which heavy ones are
        several contexts, dealt out by follower."""
        parts = np.ones(len(hashes), np.uint32)
        for i in np.flatnonzero(np.isin(hashes.view(np.int64), list(heavy))):
            parts[i] = heavy[int(hashes.view(np.int64)[i])][0]
        starts = np.cumsum(parts, dtype=np.int64) - parts
        part = np.arange(parts.sum()) - np.repeat(starts, parts)
        whole = np.repeat(hashes, parts)
        table = np.where(part > 0, _mixed(whole + part.astype(np.uint64)), whole)
        by = np.argsort(table)
        place = np.empty(len(by), np.uint64)
        place[by] = np.arange(len(by), dtype=np.uint64)
        return table[by], (place[starts[before] + follower % parts[before]] << np.uint64(32)) | follower

    def counts(self, trained: np.ndarray) -> np.ndarray:
        return np.add.reduceat(trained[self.by].astype(np.int64), self.first)


def _section(contexts: np.ndarray, sections: int) -> np.ndarray:
    """Contexts in ascending order go to sections in ascending order."""
    return ((contexts >> np.uint64(32)) * np.uint64(sections) >> np.uint64(32)).astype(np.int64)


ASKED = "section long, level int, chunk long, contexts binary, sizes binary, followers binary, counts binary"
ANSWERS = "chunk long, level int, section long, totals binary, codes binary"


def _asked(chunks: DataFrame, order: int, sections: int, heavy: dict) -> DataFrame:
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                sizes = np.asarray(row.sizes)
                tokens = _unpacked(row.tokens, sizes.sum())
                learn = np.repeat(np.asarray(row.trained, bool), sizes)
                for level in range(2, order + 1):
                    grams = _Grams(tokens, np.asarray(row.words), sizes, level, heavy)
                    counts = grams.counts(learn).astype("<u4")
                    edges = np.searchsorted(_section(grams.contexts, sections), np.arange(sections + 1))
                    ends = np.append(0, np.cumsum(grams.sizes))
                    rows = []
                    for s in np.flatnonzero(np.diff(edges)):
                        c, f = slice(edges[s], edges[s + 1]), slice(ends[edges[s]], ends[edges[s + 1]])
                        parts = grams.contexts[c], grams.sizes[c].astype("<u4"), grams.followers[f], counts[f]
                        rows.append((s, level, row.chunk, *(p.tobytes() for p in parts)))
                    yield pd.DataFrame(rows, columns=[c.split()[0] for c in ASKED.split(", ")])

    return chunks.select("chunk", "trained", "sizes", "tokens", "words").mapInPandas(ask, ASKED)


def build_trie(contexts, sizes, followers, counts, known: dict[int, int]) -> bytes:
    """The trie of n-grams that may repeat. ``known`` has the totals of
    contexts whose followers are not all here."""
    context = np.repeat(contexts, sizes)
    seen = counts > 0
    context, followers, counts = context[seen], followers[seen], counts[seen]
    table, keys = _keys(context, followers)
    by = np.argsort(keys)
    keys = keys[by]
    new = np.diff(keys, prepend=~keys[:1]) != 0
    sums = np.add.reduceat(counts[by].astype(np.int64), np.flatnonzero(new)) if len(by) else np.empty(0, np.int64)
    keys = keys[new]
    pointers = np.searchsorted(keys >> np.uint64(32), np.arange(len(table) + 1, dtype=np.uint64))
    totals = np.add.reduceat(sums, pointers[:-1]) if len(sums) else sums
    if known:
        totals = np.array([known.get(c, t) for c, t in zip(table.tolist(), totals.tolist())], np.int64)
    smoothed = sums / (np.repeat(totals, np.diff(pointers)) + PRIOR)
    return Trie.pack(table, totals, pointers, keys.astype(np.uint32), encode_probability(smoothed))


def _answer(known: dict[int, int]):
    divided = np.array(list(known), np.uint64)

    def answer(key, asked):
        def column(name, kind):
            return [np.frombuffer(x, kind) for x in asked[name]]

        contexts, sizes = column("contexts", np.uint64), column("sizes", np.uint32)
        followers, counts = column("followers", np.uint32), column("counts", np.uint32)
        trie = Trie(build_trie(*map(np.concatenate, (contexts, sizes, followers, counts)), known))
        found = [trie.find(*one) for one in zip(contexts, sizes, followers)]
        for asked_for, (totals, _) in zip(contexts, found):
            for i in np.flatnonzero(np.isin(asked_for, divided)):
                totals[i] = known[int(asked_for[i])]
        return pd.DataFrame(
            {
                "chunk": asked["chunk"],
                "level": asked["level"],
                "section": asked["section"],
                "totals": [totals.astype("<i8").tobytes() for totals, _ in found],
                "codes": [codes.tobytes() for _, codes in found],
            }
        )

    return answer


def score(docs: DataFrame, trained: Column, order: int = 2) -> DataFrame:
    """Score all ``docs`` (doc_id, text) by what follows what in those that
    ``trained`` picks; one row per row, in no order.

    Words are divided by ASCII white space, and A-Z count as a-z. The end of a
    text is a token too. ``base_score`` is the log10 probability by single
    words with half an observation added to each, and one unknown word.
    ``score`` is that by n-grams of up to ``order`` words: a context's
    observations are joined by ``PRIOR`` more that are spread as the shorter
    context says. ``n_known`` counts tokens met in training, ``train_tokens``
    all tokens there.

    A null or empty text is its end alone. Null or repeated doc_ids are scored
    row by row; where ``trained`` is null the row is not learned from. With
    nothing to learn from every word is equally unknown. Other columns are
    ignored.
    """
    chunks = stored(_chunks(docs, trained), "chunks")
    spark = docs.sparkSession

    def word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                learn = np.repeat(np.asarray(row.trained, bool), np.asarray(row.sizes))
                counts = np.bincount(_unpacked(row.tokens, len(learn))[learn], minlength=len(row.words))
                met = counts > 0
                yield pd.DataFrame({"word": np.asarray(row.words)[met], "n": counts[met]})

    counted = chunks.select("trained", "sizes", "tokens", "words").mapInPandas(word_counts, "word long, n long")
    vocabulary = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    words, learned = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    total = chunks.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    # At most 1 / HEAVY_SHARE words can have so large a share.
    often = vocabulary.where(F.col("n") > learned * HEAVY_SHARE).collect()
    heavy = {r["word"]: (1 + int(r["n"] / (learned * HEAVY_SHARE)), r["n"]) for r in often}
    known = {}
    for word, (parts, n) in heavy.items():
        whole = np.array([word], np.int64).view(np.uint64)
        divided = np.append(whole, _mixed(whole + np.arange(1, parts, dtype=np.uint64)))
        known |= dict.fromkeys(divided.tolist(), n)
    sections = 1 + total // SECTION_TOKENS
    answers = _asked(chunks, order, sections, heavy).groupBy("section", "level").applyInPandas(_answer(known), ANSWERS)

    def combine(key, texts, answers):
        row = texts.iloc[0]
        sizes = np.asarray(row["sizes"])
        tokens = _unpacked(row["tokens"], sizes.sum())
        hashes = np.asarray(row["words"])
        answers = answers.sort_values("section")
        for level in range(2, order + 1):
            grams = _Grams(tokens, hashes, sizes, level, heavy)
            here = answers[answers["level"] == level]
            totals = np.frombuffer(b"".join(here["totals"]), np.int64)
            seen = decode_probability(np.frombuffer(b"".join(here["codes"]), np.uint16))
            if level == 2:
                # Each word of the chunk is also a context in it.
                at = np.searchsorted(grams.contexts, hashes.view(np.uint64))
                at = np.minimum(at, len(totals) - 1)
                counts = np.where(grams.contexts[at] == hashes.view(np.uint64), totals[at], 0)
                for i in np.flatnonzero(np.isin(hashes, list(heavy))):
                    counts[i] = heavy[int(hashes[i])][1]
                single = (counts + 0.5) / (learned + 0.5 * (words + 1))
                chance = single[tokens]
            shorter = PRIOR / (totals[grams.context_of] + PRIOR)
            chance = seen[grams.gram_of] + shorter[grams.gram_of] * chance
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame(
            {
                "doc_id": pd.array(row["doc_ids"], dtype="Int64"),
                "trained": row["trained"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts),
                "train_tokens": learned,
                "base_score": np.add.reduceat(np.log10(single)[tokens], starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        )

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(combine, SCORES)
