"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tickframe.functions.values import (
    finite,
    norm_symbol,
    file_stem,
    ratio_minus_one,
    safe_ratio,
    parse_day,
    parse_number,
    predictions_symbol,
    trimmed,
)

__all__ = [
    "finite",
    "norm_symbol",
    "file_stem",
    "ratio_minus_one",
    "safe_ratio",
    "parse_day",
    "parse_number",
    "predictions_symbol",
    "trimmed",
]
