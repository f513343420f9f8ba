"""How the wording of each source differs from its language's as a whole.

Terms that are equally frequent in a source and equally frequent in the
language differ equally. So terms are grouped into cells by these two counts,
each cell is evaluated once, and cells are ranked by how many terms they hold.
Only the terms of the first cells are ever listed by name. Sources are compared
with each other in the same way, by cells of both their counts.

Frequencies are whole numbers of billionths and all results are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

SCALE = 1000
#: Documents of a language that a term must be in.
LEAST_DOCS = 3
TOP_TERMS = 200
#: Different terms that a task holds before it passes its counts on.
HELD_TERMS = 1_000_000

#: ASCII letters as small ones, other ASCII characters as spaces.
_LETTERS = bytes(
    b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with it). A
    term is a run of letters or any characters beyond ASCII; only A-Z are
    lower-cased. Each (lang, source) also has a row with a null term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: defaultdict = defaultdict(lambda: [0, 0])

        def rows() -> pd.DataFrame:
            listed = [(lang, source, term, n, d) for (lang, source, term), (n, d) in found.items()]
            out = pd.DataFrame(listed, columns=["lang", "source", "term", "n", "docs"])
            out["term"] = [None if t is None else t.decode("utf-8") for t in out["term"]]
            return out

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                found[lang, source, None][1] += 1
                own: defaultdict = defaultdict(int)
                for term in text.encode("utf-8").translate(_LETTERS).split():
                    own[term] += 1
                for term, n in own.items():
                    held = found[lang, source, term]
                    held[0] += n
                    held[1] += 1
                if len(found) >= HELD_TERMS:
                    yield rows()
                    found.clear()
        if found:
            yield rows()

    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = filled.mapInPandas(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column) -> Column:
    """1 + floor(1000000000 * count / total) for 0 < count <= total, by long
    division, because the product may not fit into 64 bits."""
    whole, rest = F.lit(0).cast("long"), count
    for _ in range(3):
        rest = rest * SCALE
        whole, rest = whole * SCALE + _div(rest, total), rest % total
    return whole + 1


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _difference(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")
    )


def _top_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms that each source uses most beyond its language's habit."""
    p = share(F.col("n") + 1, F.col("size"))
    q = share(F.col("lang_n") + 1, F.col("lang_size"))
    cells = (
        counts.groupBy("lang", "source", "n", "lang_n")
        .agg(F.count("*").alias("terms"))
        .join(groups.drop("terms"), ["lang", "source"])
        .select("lang", "source", "n", "lang_n", "terms", p.alias("p"), q.alias("q"))
        .where("p > q")
        .withColumn("value", _difference(F.col("p"), F.col("q")))
    )
    cells = stored(cells.drop("p", "q"), "cells")
    # Each value has a term at least, so later ones cannot be among the first.
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    before = F.coalesce(F.sum("terms").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = (
        cells.groupBy("lang", "source", "value")
        .agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(by_value))
        .where(F.col("place") <= TOP_TERMS)
        .withColumn("before", before)
        .where(F.col("before") < TOP_TERMS)
        .select("lang", "source", "value")
    )
    chosen = cells.join(first, ["lang", "source", "value"]).drop("terms")
    named = counts.join(chosen, ["lang", "source", "n", "lang_n"]).withColumnRenamed("term", "item")
    return _ranked(named, "term").where(F.col("rank") <= TOP_TERMS)


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """How far each source is from each other one of its language.

    Most terms are missing from most sources. So the sum starts as if all were
    missing from both, and is put right for terms that one of them has, then
    for terms that both have.
    """
    one = groups.select("lang", "source", "terms", share(F.lit(1).cast("long"), F.col("size")).alias("none"))
    other = one.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    both = one.join(other, "lang").where("source != item")
    missing = _difference(F.col("none"), F.col("item_none"))
    start = both.select("lang", "source", "item", (F.col("terms") * missing).alias("value"))

    p = share(F.col("n") + 1, F.col("size"))
    none = share(F.lit(1).cast("long"), F.col("size"))
    present = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), none.alias("none"))
    single = present.groupBy("lang", "source", "p").agg(F.count("*").alias("m"))
    here = single.join(both, ["lang", "source"]).select(
        "lang", "source", "item", (F.col("m") * (_difference(F.col("p"), F.col("item_none")) - missing)).alias("value")
    )
    there = single.withColumnRenamed("source", "item").join(both, ["lang", "item"]).select(
        "lang", "source", "item", (F.col("m") * (_difference(F.col("none"), F.col("p")) - missing)).alias("value")
    )

    # Terms with the same counts in all sources are one cell.
    shares = F.sort_array(F.collect_list(F.struct("source", "p", "none"))).alias("shares")
    cells = present.groupBy("lang", "term").agg(shares).where(F.size("shares") > 1)
    cells = cells.groupBy("lang", "shares").agg(F.count("*").alias("m"))
    a, b = F.col("a"), F.col("b")
    together = (
        cells.select("lang", "m", "shares", F.explode("shares").alias("a"))
        .select("lang", "m", "a", F.explode("shares").alias("b"))
        .where("a.source != b.source")
        .select(
            "lang",
            a["source"].alias("source"),
            b["source"].alias("item"),
            (
                F.col("m")
                * (
                    _difference(a["p"], b["p"])
                    - _difference(a["p"], b["none"])
                    - _difference(a["none"], b["p"])
                    + _difference(a["none"], b["none"])
                )
            ).alias("value"),
        )
    )
    summed = [r.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for r in (here, there, together)]
    every = start.union(summed[0]).union(summed[1]).union(summed[2])
    return _ranked(every.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def divergence(docs: DataFrame) -> DataFrame:
    """Compare the sources of ``docs`` (lang, source, text) within each
    language: lang, source, part, item, value, rank.

    Only terms in at least ``LEAST_DOCS`` documents of the language count. A
    term's share p of a text body is the billionths of (n + 1) / (all + terms),
    plus one. Two shares differ by floor((p - q)^2 / q).

    Part ``pair`` ranks the other sources by the sum of all terms' differences,
    q being theirs. Part ``term`` has up to ``TOP_TERMS`` terms that the source
    has and uses more than its language. Ties go to the item that is first by
    its UTF-8 bytes. Null languages, sources and texts count as empty ones;
    repeated rows count each. No rows give no rows.
    """
    found = stored(term_counts(docs), "term-counts")
    named = found.where("term is not null")
    kept = named.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = kept.where(F.col("docs") >= LEAST_DOCS).drop("docs")
    counts = stored(named.drop("docs").join(kept, ["lang", "term"]), "kept-terms")

    # A language's total is that of its sources, each term being in one at least.
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    langs = sizes.groupBy("lang").agg(F.sum("n").alias("lang_n"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    n, lang_n, v = (F.coalesce(c, F.lit(0).cast("long")) for c in ("n", "lang_n", "terms"))
    groups = (
        found.where("term is null")
        .select("lang", "source")
        .join(sizes, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .join(terms, "lang", "left")
        .select(
            "lang",
            "source",
            v.alias("terms"),
            F.greatest(n + v, F.lit(1)).alias("size"),
            F.greatest(lang_n + v, F.lit(1)).alias("lang_size"),
        )
    )
    groups = stored(groups, "groups")
    return _pairs(counts, groups).union(_top_terms(counts, groups))
