"""A compact trie of n-grams: contexts, and under each the words that follow it.

Contexts and followers are hashes in ascending order. Where a context's
followers begin is a rising sequence, kept in Elias-Fano form at about two bits
a pointer more than it must have. Each follower has its smoothed probability as
a 16-bit code. All levels are flat arrays in one run of bytes and are read in
place, so they can as well be mapped from a file.
"""

from __future__ import annotations

import numpy as np

#: Steps of the probability codes per power of ten; 65535 is "not seen".
STEPS = 4096
UNSEEN = np.uint16(0xFFFF)


def encode_probability(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(p) * STEPS), 0xFFFE).astype("<u2")


def decode_probability(codes: np.ndarray) -> np.ndarray:
    """The probabilities behind ``codes``; what was not seen has none."""
    return np.where(codes == UNSEEN, 0.0, 10.0 ** (-codes.astype(float) / STEPS))


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value, one after the other."""
    each = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(each.astype(np.uint8).ravel(), bitorder="little")


class EliasFano:
    """A rising sequence of integers. The high parts are marks in a bitmap, at
    ``high + index``; the low parts are stored as they are."""

    def __init__(self, size: int, width: int, low: np.ndarray, high: np.ndarray):
        self.size, self.width, self.low, self.high = size, width, low, high
        marks = np.bitwise_count(high)
        self.ranks = np.cumsum(marks, dtype=np.int64) - marks

    @classmethod
    def pack(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, dtype=np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        marks = np.zeros(-(-(n + (top >> width) + 1) // 64) * 64, dtype=np.uint8)
        marks[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        low = _bits(values, width)
        # Eight bytes more, so that any low part can be read as part of a word.
        low = np.concatenate([low, np.zeros(-len(low) % 8 + 8, dtype=np.uint8)])
        head = np.array([n, width, len(low), len(marks) // 8], dtype="<i8")
        return head.tobytes() + low.tobytes() + np.packbits(marks, bitorder="little").tobytes()

    @classmethod
    def read(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence at ``at`` and where it ends."""
        n, width, low, high = np.frombuffer(data, "<i8", 4, at).tolist()
        at += 32
        found = cls(n, width, np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, "<u8", high // 8, at + low))
        return found, at + low + high

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at the positions ``at``."""
        word = np.searchsorted(self.ranks, at, side="right") - 1
        left = at - self.ranks[word]
        bits, place = self.high[word], np.zeros(len(at), dtype=np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            up = left >= below
            left -= np.where(up, below, 0)
            place += np.where(up, half, 0)
            bits = np.where(up, bits >> np.uint64(half), bits)
        high = word * 64 + place - at
        first = at * self.width
        low = np.zeros(len(at), dtype=np.int64)
        for k in range(-(-(self.width + 7) // 8)):
            low |= self.low[(first >> 3) + k].astype(np.int64) << (8 * k)
        return (high << self.width) | ((low >> (first & 7)) & ((1 << self.width) - 1))


class Trie:
    """Look-ups in the bytes made by ``Trie.pack``."""

    def __init__(self, data: bytes):
        n, followers = np.frombuffer(data, "<i8", 2).tolist()
        self.contexts = np.frombuffer(data, "<u8", n, 16)
        self.totals = np.frombuffer(data, "<i8", n, 16 + 8 * n)
        self.pointers, at = EliasFano.read(data, 16 + 16 * n)
        self.followers = np.frombuffer(data, "<u4", followers, at)
        self.codes = np.frombuffer(data, "<u2", followers, at + 4 * followers)

    @staticmethod
    def pack(contexts, totals, pointers, followers, codes) -> bytes:
        """``pointers`` has one entry more than there are contexts."""
        parts = [np.array([len(contexts), len(followers)], "<i8"), contexts.astype("<u8"), totals.astype("<i8")]
        flat = [followers.astype("<u4"), codes.astype("<u2")]
        return b"".join([*(p.tobytes() for p in parts), EliasFano.pack(pointers), *(p.tobytes() for p in flat)])

    def find(self, contexts: np.ndarray, sizes: np.ndarray, followers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each of ``contexts`` was seen, and the probability codes of
        ``followers``, of which the first context has the first ``sizes[0]``
        and so on."""
        if not len(self.contexts):
            return np.zeros(len(contexts), np.int64), np.full(len(followers), UNSEEN)
        at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        known = self.contexts[at] == contexts
        begin, end = self.pointers[at], self.pointers[at + 1]
        # The first follower that is not smaller, among those of the context.
        low, high = np.repeat(begin, sizes), np.repeat(np.where(known, end, begin), sizes)
        stop = high
        for _ in range(int((end - begin).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            smaller = (middle < high) & (self.followers[np.minimum(middle, len(self.followers) - 1)] < followers)
            low, high = np.where(smaller, middle + 1, low), np.where(smaller, high, middle)
        low_in = np.minimum(low, len(self.followers) - 1)
        hit = (low < stop) & (self.followers[low_in] == followers)
        return np.where(known, self.totals[at], 0), np.where(hit, self.codes[low_in], UNSEEN)
