"""Personal data in texts, also behind simple disguises.

Plain identifiers are found in the text as it is. Disguised ones are found in
a normalised copy: look-alike letters become ASCII, zero-width characters go,
digits in words become digits, and "at" and "dot" become signs. The copy keeps
track of where each of its characters came from, so spans always refer to the
source text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.top_level_domains import TOP_LEVEL_DOMAINS

KINDS = ("email", "ip", "card", "phone")

# The guards before and inside the patterns keep long runs of digits linear.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the ASCII letters below them.
_LOOK_ALIKE = "авекмнорстухіјѕԁԛԝАВЕКМНОРСТУХІЈЅοαιρυνκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
_LOOKS_LIKE = "abekmhopctyxijsdqwABEKMHOPCTYXIJSoaipuvkABEZHIKMNOPTYX"
#: Full-width forms stand at a fixed distance from ASCII.
_PLAIN = str.maketrans(_LOOK_ALIKE, _LOOKS_LIKE) | {c + 0xFEE0: c for c in range(0x21, 0x7F)}

_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT = f"(?:{'|'.join(_DIGITS)})"
_ENDINGS = "|".join(TOP_LEVEL_DOMAINS)
#: After these words "dot" is a thing ("at the dot in the middle"), unless an
#: ending follows that is hardly a word.
_BEFORE_A_DOT = "the|a|an|this|that|each|every|polka"
_PLAIN_ENDINGS = "com|org|net|edu|gov|info|biz|io|co|de|fr|es|uk|eu|us"
# White space before a match belongs to it too. It is added afterwards, because a
# search that begins with a run of spaces begins again at each of them.
_DISGUISE = re.compile(
    rf"""(?P<hidden>[​-‍⁠﻿­]+)
    |(?P<number>\b(?:plus[ -]+)?(?:{_DIGIT}[ ,-]+){{6,}}{_DIGIT}\b)
    |(?P<at>[(\[{{<]\s*at\s*[)\]}}>]\s*
        |(?<=\ )at\ ++(?!(?:{_BEFORE_A_DOT})\ +dot\ +(?!(?:{_PLAIN_ENDINGS})\b))
            (?=[a-z0-9-]+(?:(?:\ +dot\ +|\.)[a-z0-9-]+){{0,125}}(?:\ +dot\ +)(?:{_ENDINGS})\b))
    |(?P<dot>[(\[{{<]\s*dot\s*[)\]}}>]\s*|(?<=\ )dot\ ++)""",
    re.VERBOSE | re.IGNORECASE,
)
#: A text without any of these has nothing for the expression above.
_TRACES = re.compile(rf"[​-‍⁠﻿­]|\bdot\b|[(\[{{<]\s*at\b|\b{_DIGIT}[ ,-]+{_DIGIT}[ ,-]+{_DIGIT}\b", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) << (i & 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, which finds what a search from the left finds."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        end = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = end = domain.end()
        at = text.find("@", end)


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of identifiers written openly, in order."""
    found = [(s, KINDS.index("email"), e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), KINDS.index("ip"), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((m.start(), KINDS.index("card"), m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), KINDS.index("phone"), m.end()))
    return [(s, e, KINDS[kind]) for s, kind, e in sorted(found)]


def _rewrites(text: str) -> Iterator[tuple[int, int, str]]:
    """Disguised pieces of ``text``: start, end and what they stand for."""
    end = 0
    for m in _DISGUISE.finditer(text):
        start = m.start()
        if m["at"] or m["dot"]:
            while start > end and text[start - 1].isspace():
                start -= 1
        end = m.end()
        yield start, end, _rewritten(m)


def _rewritten(m: re.Match) -> str:
    if m["number"]:
        words = re.findall(r"[a-z]+", m["number"].lower())
        return "".join("+" if w == "plus" else _DIGITS[w] for w in words)
    return "@" if m["at"] else "." if m["dot"] else ""


def disguised_spans(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Further identifiers that only the normalised text shows, unless openly
    written ones cover them."""
    clear = text if text.isascii() else text.translate(_PLAIN)
    rewrites = list(_rewrites(clear)) if _TRACES.search(clear) else []
    if clear == text and not rewrites:
        return []
    # Pieces of the normalised text: where they begin there and in the source,
    # and whether they are copies, whose characters map one to one.
    out, begins, sources, ends, at, size = [], [], [], [], 0, 0
    for start, end, piece in [*rewrites, (len(clear), len(clear), "")]:
        for source, stop, part in ((at, start, clear[at:start]), (start, end, piece)):
            if part:
                out.append(part)
                begins.append(size)
                sources.append(source)
                ends.append(None if source == at and stop == start else stop)
                size += len(part)
        at = end

    def origin(i: int, last: bool) -> int:
        k = bisect_right(begins, i) - 1
        if ends[k] is None:
            return sources[k] + i - begins[k] + last
        return ends[k] if last else sources[k]

    starts = [s for s, _, _ in plain]
    reach = list(accumulate((e for _, e, _ in plain), max))
    found = []
    for first, after, kind in plain_spans("".join(out)):
        start, end = origin(first, False), origin(after - 1, True)
        k = bisect_right(starts, start)
        if not k or reach[k - 1] < end:
            found.append((start, end, kind))
    return found


def _all_spans(text: str | None) -> list[dict]:
    plain = plain_spans(text or "")
    more = disguised_spans(text or "", plain)
    every = [(s, KINDS.index(k), e, False) for s, e, k in plain] + [(s, KINDS.index(k), e, True) for s, e, k in more]
    return [{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in sorted(every)]


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (text) with ``spans``: kind, start, end (code points, end
    exclusive) and whether it was disguised, by start and kind. A null or empty
    text has none. A column of that name is replaced."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,disguised:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(_all_spans)

    return docs.withColumn("spans", spans("text"))


def masked(text: str | None) -> str | None:
    """The text with every identifier replaced by its kind, like ``[EMAIL]``.
    Overlapping spans become one, named for the first."""
    if not text:
        return text
    out, at = [], 0
    for span in _all_spans(text):
        if span["start"] >= at:
            out += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with the identifiers of ``text`` masked; all rows and other
    columns stay as they are."""

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        return texts.map(masked)

    return docs.withColumn("text", hide("text"))
