"""Lenient number reading for text fields, with no exceptions under ANSI mode.

Producers send ids and times as text such as ``"12"``, ``" 12 "`` or
``"12.9"``, and ratings as ``"4"`` or ``"4.5"``. The rules below read what a
permissive cast would read and turn everything else into NULL, using only
built-in expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction.
_INTEGER_TEXT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
# Optional sign, digits with optional point and fraction (or a bare fraction), optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Words read as special floating-point values, compared without case.
_SPECIAL_WORDS = ("infinity", "-infinity", "nan")


def parse_integer(text: Column, bits: int = 32) -> Column:
    """Read trimmed integer text, truncating a fraction toward zero.

    ``" 12 "``, ``"12.0"`` and ``"12.9"`` read 12, ``".5"`` and ``"-0.5"`` read 0.
    Values outside the signed ``bits``-bit range, exponents and words are NULL.
    """
    target = {32: "int", 64: "bigint"}[bits]
    t = F.trim(text)
    whole = F.regexp_replace(t, r"\.[0-9]+$", "")
    whole = F.when(whole.rlike("[0-9]$"), whole).otherwise(F.lit("0"))
    general = F.when(t.rlike(_INTEGER_TEXT), whole.try_cast(target))
    # Plain digit strings, by far the most common, skip the regular expressions.
    return F.when(_only(t, "0123456789"), t.try_cast(target)).otherwise(general)


def parse_decimal(text: Column) -> Column:
    """Read trimmed decimal or exponent text, or Infinity/-Infinity/NaN, as a double.

    Anything else (``"4,5"``, ``"four"``, ``""``, Java suffixes like ``"4d"``) is NULL.
    """
    t = F.trim(text)
    ok = t.rlike(_DECIMAL_TEXT) | F.lower(t).isin(*_SPECIAL_WORDS)
    general = F.when(ok, t.try_cast("double"))
    # Digits with at most one point and at least one digit: read directly.
    dots = F.length(t) - F.length(F.translate(t, ".", ""))
    plain = _only(t, "0123456789.") & (dots <= 1) & (F.length(t) > dots)
    return F.when(plain, t.try_cast("double")).otherwise(general)


def _only(t: Column, alphabet: str) -> Column:
    """Non-empty and made only of characters from ``alphabet``."""
    return (F.length(t) > 0) & (F.translate(t, alphabet, "") == "")
