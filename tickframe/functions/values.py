"""Scalar column helpers.

Missing data is SQL NULL everywhere inside the library: NaN and infinities
coming from files or arithmetic are turned into NULL before any comparison,
because Spark orders NaN above every number and treats it as a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def finite(x) -> Column:
    """x when it is a finite number, else NULL (NaN and +-inf become NULL)."""
    x = _c(x)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(INF)), x)


def safe_ratio(num, den) -> Column:
    """num / den, NULL when undefined or not finite (division by zero included)."""
    return finite(F.try_divide(_c(num), _c(den)))


def ratio_minus_one(num, den) -> Column:
    """num / den - 1 as a relative change, NULL when undefined or not finite."""
    return finite(F.try_divide(_c(num), _c(den)) - F.lit(1.0))


def trimmed(x) -> Column:
    """Text without surrounding white space of any kind, tabs and no-break
    spaces included."""
    return F.regexp_replace(_c(x), r"(?U)\A[\s\u00a0]+|[\s\u00a0]+\z", "")


def parse_number(text) -> Column:
    """Text to a finite double, thousands separators allowed; NULL for
    anything else, such as '12d' or 'inf'."""
    t = F.regexp_replace(trimmed(text), ",", "")
    return finite(F.when(t.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), t.try_cast("double")))


def norm_symbol(x) -> Column:
    """Symbol as stored in bars: surrounding white space trimmed, upper-cased,
    NULL when nothing is left."""
    s = F.upper(trimmed(x))
    return F.when(s != F.lit(""), s)


def file_stem(x) -> Column:
    """File name without its last extension ('a.b.csv' -> 'a.b')."""
    return F.regexp_replace(_c(x), r"\.[^.]*$", "")


def predictions_symbol(file_name) -> Column:
    """Symbol of a stored prediction file: 'preds_abc.csv' -> 'ABC'."""
    f = _c(file_name)
    s = F.regexp_replace(f, r"^preds_", "")
    s = F.regexp_replace(s, r"\.csv$", "")
    return F.upper(s)


# Date layouts accepted in uploaded files and requests, as Spark datetime
# patterns: ISO day, ISO day with midnight time, US month/day/year,
# day-abbreviated English month-year, and year/month/day.
DAY_FORMATS = (
    ("^\\d{4}-\\d{2}-\\d{2}$", "yyyy-MM-dd"),
    ("^\\d{4}-\\d{2}-\\d{2} 00:00:00$", "yyyy-MM-dd HH:mm:ss"),
    ("^\\d{2}/\\d{2}/\\d{4}$", "MM/dd/yyyy"),
    ("^\\d{2}-[A-Za-z]{3}-\\d{4}$", "dd-MMM-yyyy"),
    ("^\\d{4}/\\d{2}/\\d{2}$", "yyyy/MM/dd"),
)


def parse_day(text, formats=DAY_FORMATS) -> Column:
    """Text to DATE over the given (shape regex, pattern) pairs; NULL when the
    text has none of the shapes or names no real calendar day.

    The shape check keeps lenient parsing from accepting partial matches,
    and ``try_to_timestamp`` returns NULL for impossible days (2026-02-30).
    """
    t = trimmed(text)
    out = None
    for shape, pattern in formats:
        parsed = F.when(
            t.rlike(shape), F.to_date(F.try_to_timestamp(t, F.lit(pattern)))
        )
        out = parsed if out is None else F.coalesce(out, parsed)
    return out
