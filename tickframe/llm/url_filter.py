"""Judging pages by their addresses: host and path rules first, then a
weighted vocabulary searched with an Aho-Corasick automaton.

A strict term rejects an address by itself, soft terms only when several
different ones occur. A term counts only as a whole word of the address, so
``sussex`` does not hold ``sex``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base forms; ``inflected`` adds the others. A form that is listed itself
#: keeps its own weight.
STRICT_TERMS = (
    "porn", "porno", "pornography", "pornstar", "xxx", "hentai", "milf", "camgirl", "sexcam", "gangbang",
    "blowjob", "handjob", "cumshot", "creampie", "upskirt", "viagra", "cialis", "levitra", "kamagra", "pills", "warez",
    "keygen", "phishing", "malware", "spam", "casino", "escorts",
)
SOFT_TERMS = (
    # Adult
    "adult", "bdsm", "busty", "dating", "erotic", "erotica", "escort", "fetish", "hookup", "horny",
    "kinky", "naked", "naughty", "nude", "sex", "sexy", "stripper", "swinger", "voyeur", "webcam",
    # Gambling
    "baccarat", "bet", "bingo", "blackjack", "bookie", "bookmaker", "gamble", "jackpot", "lottery", "lotto", "poker",
    "roulette", "slot", "sportsbook", "wager", "win",
    # Medicines
    "pharmacy", "pill", "slimming", "steroid", "tramadol", "valium", "xanax",
    # Money
    "cash", "debt", "forex", "loan", "payday", "payout",
    # Bargains
    "bargain", "bonus", "cheap", "coupon", "discount", "free", "freebie", "giveaway", "prize", "replica", "voucher",
    # Stolen or harmful software, and pages made for search engines
    "backlink", "cheat", "clickbait", "crack", "farm", "keylogger", "leaked", "nulled", "scam", "torrent", "trojan",
)
#: Inflected forms that are mostly other words.
OTHER_WORDS = frozenset({"better", "betters", "cracker", "crackers", "farmer", "farmers"})
#: Different soft terms that reject an address.
SOFT_LIMIT = 2


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lowered) and path; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(known, pattern, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(known, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        named = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def inflected(term: str) -> set[str]:
    """The term with its plural and its forms in -ing, -er and -ed."""
    if not term.isalpha():
        return {term}
    stem, plural = term, f"{term}s"
    if term.endswith(("s", "x", "z", "ch", "sh")):
        plural = f"{term}es"
    elif term[-1] == "y" and term[-2:-1] not in tuple("aeiou"):
        stem, plural = f"{term[:-1]}i", f"{term[:-1]}ies"
    elif term[-1] == "e":
        stem = term[:-1]
    # A single vowel before the last consonant of a short word doubles it.
    elif re.fullmatch(r"[^aeiou]*[aeiou][^aeiouwxy]", term):
        stem = term + term[-1]
    ing = f"{term}ing" if term[-1] == "y" or term.endswith("ee") else f"{stem}ing"
    return {term, plural, ing, f"{stem}er", f"{stem}ers", f"{stem}ed"} - (OTHER_WORDS - {term})


def _whole_word(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """Add host, path, rule, strict_hits, soft_hits and verdict to ``pages``
    (url). Columns of ``pages`` with these names are replaced.

    strict_hits and soft_hits count the different terms found, in any of their
    forms. A null or empty url has no hits and is allowed unless a rule fits.
    """
    listed = {**{t.lower(): "soft" for t in soft}, **{t.lower(): "strict" for t in strict}}
    # Each form with the term it counts as; listed forms stand for themselves.
    forms = {form: (term, weight) for term, weight in listed.items() for form in inflected(term)}
    forms |= {term: (term, weight) for term, weight in listed.items()}

    @F.pandas_udf("struct<strict:int,soft:int>")
    def hits(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = ahocorasick.Automaton()
        for form, term in forms.items():
            terms.add_word(form, (form, term))
        terms.make_automaton()
        for batch in urls:
            counts = []
            for url in batch:
                text = (url or "").lower()
                found = {
                    term for end, (form, term) in terms.iter(text) if _whole_word(text, end + 1 - len(form), end + 1)
                } if forms else set()
                n = sum(weight == "strict" for _, weight in found)
                counts.append((n, len(found) - n))
            yield pd.DataFrame(counts, columns=["strict", "soft"], dtype="int32")

    host, path = address_parts(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path, "strict_hits": hits("url")})
    judged = judged.withColumn("soft_hits", F.col("strict_hits.soft")).withColumn("strict_hits", F.col("strict_hits.strict"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    bad = (F.col("strict_hits") > 0) | (F.col("soft_hits") >= soft_limit)
    own = F.when(bad, "block").otherwise("allow")
    return judged.withColumns({"rule": rule["rule"], "verdict": F.coalesce(rule["verdict"], own)})
