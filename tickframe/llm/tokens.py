"""Token ids of texts by a ``tokenizers`` definition, word by word.

Encoding is the costly step of every job on tokens. The definitions used here
split text at white space before anything else, so a text's ids are its
words' ids in order, and each worker keeps the ids of words it has met.
"""

from __future__ import annotations

import os

import numpy as np

#: Words a Python worker gathers before it forgets those it has not met since
#: the last time.
KEPT_WORDS = 300_000
#: Longer words are encoded each time.
LONGEST_KEPT = 64
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())

_WORKER: dict = {}


def _packed(ids: list[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself
    if it is printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def _western(word: str) -> bool:
    """Letters that are one character each in both cases, however written."""
    return word.isalpha() and max(word) < "\u0250" and "\u0130" not in word


class _WordIds(dict):
    """Word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.older = tokenizer, tokenizer.model, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.look_up(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def look_up(self, word: bytes) -> bytes:
        ascii_only = word.isascii()
        if ascii_only and word != (low := word.lower()):
            return self[low]
        if word.isalpha():
            # One word to the tokenizer, so its model can be asked directly.
            return self.ask(word.decode("ascii"))
        stem = word.rstrip(_SIGNS)
        text = stem.decode("utf-8")
        # This letter alone ends in a mark when lowered, which would join the signs.
        if len(stem) < len(word) and text[-1:].isalnum() and text[-1] != "\u0130":
            return self[stem] + self[word[len(stem) :]]
        if not ascii_only and stem == word and _western(text):
            return self.ask(text.lower().encode("utf-8").decode("latin-1").translate(_BYTE_LETTERS))
        return self.encode(word.decode("utf-8"))

    def ask(self, letters: str) -> bytes:
        return _packed([t.id for t in self.model.tokenize(letters)])

    def encode(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


def read_definition(path: str | None = None) -> str:
    """The tokenizer's JSON text; by default ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names. It is read once, where the job is
    defined, and sent to the workers."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def _words(definition: str) -> _WordIds:
    if definition not in _WORKER:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _WORKER.clear()
        _WORKER[definition] = _WordIds(Tokenizer.from_str(definition))
    return _WORKER[definition]


def token_ids(text: str | None, definition: str) -> np.ndarray:
    """Ids of the whole text, equal to encoding it at once; none for null.

    The definition must lower-case its input, split it at white space and
    between letters or digits and signs, and keep words of letters whole.
    Words of ASCII alone are lowered first, so that spellings are encoded once.
    Others go to the tokenizer as written, because a letter and its combining
    mark may be one character in only one case. A text that may spell out a
    special token is encoded in one piece.
    """
    if not text:
        return np.empty(0, dtype="<u4")
    words = _words(definition)
    if "<|" in text:
        return np.frombuffer(words.encode(text), dtype="<u4")
    parts = text.encode("utf-8").split()
    return np.frombuffer(b"".join(map(words.__getitem__, parts)), dtype="<u4")


def vocabulary(definition: str) -> dict[str, int]:
    """Token text to id."""
    return _words(definition).tokenizer.get_vocab()
