"""Exact-decimal rounding and number formatting.

Spark's ``round`` rounds half away from zero (``bround`` is the half-even one),
and ``format_number`` rounds half-even, so every formatter rounds first and
only then groups digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col_


def mean_rounded(c: str | Column, decimals: int = 2) -> Column:
    """Aggregate: the mean of a decimal with at most ``decimals`` places, rounded once,
    half away from zero, from its exact sum and count. Null when there is no value."""
    c = col_(c)
    total, n = F.sum(c), F.count(c)
    units = (F.abs(total) * F.lit(10**decimals)).cast("decimal(36,0)")
    mean = F.call_function("div", units * 2 + n, n * 2).cast("decimal(20,0)") / F.lit(10**decimals)
    return F.when(n > 0, F.when(total < 0, -mean).otherwise(mean)).cast(f"decimal(20,{decimals})")


def right_aligned(text: Column, width: int, fill: str = " ") -> Column:
    """Fills ``text`` on the left to ``width`` characters; longer text stays whole."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), F.lit(fill))


def round_whole(c: str | Column) -> Column:
    """Rounds half away from zero to a whole number, as bigint."""
    return F.round(col_(c), 0).cast("bigint")


def grouped(c: str | Column, decimals: int = 0, thousands: str = ",", point: str = ".") -> Column:
    """Rounds half away from zero and writes the number with thousands grouping."""
    text = F.format_number(F.round(col_(c), decimals), decimals)
    if (thousands, point) != (",", "."):
        text = F.translate(text, ",.", thousands + point)
    return text


def money(c: str | Column, symbol: str = "$", width: int | None = None) -> Column:
    """``$1,234,567``: whole-peso amount with grouping; ``width`` right-aligns
    the number (not the symbol). Null stays null."""
    text = grouped(c, 0)
    if width is not None:
        text = right_aligned(text, width)
    return F.concat(F.lit(symbol), text)


def plain_whole(c: str | Column) -> Column:
    """Whole number rounded half away from zero, written without grouping."""
    return F.round(col_(c), 0).cast("decimal(38,0)").cast("string")


def shortest_decimal(c: str | Column) -> Column:
    """Shortest text of a decimal: trailing zeros and a leading zero removed,
    so 5.00 gives ``5``, 0.50 ``.5`` and 12.25 ``12.25``."""
    text = col_(c).cast("string")
    no_trailing = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.regexp_replace(no_trailing, r"^(-?)0\.", "$1.")


def zero_filled_grouped(c: str | Column, digits: int = 8) -> Column:
    """Zero-fills to ``digits`` and groups thousands: 4018955 gives ``04,018,955``."""
    c = col_(c)
    filled = right_aligned(c.cast("string"), digits, "0")
    # Group from the right: a comma before each block of three digits.
    grouped_text = F.regexp_replace(filled, r"(\d)(?=(\d{3})+$)", "$1,")
    return F.when(c < 0, grouped(c, 0)).otherwise(grouped_text)
