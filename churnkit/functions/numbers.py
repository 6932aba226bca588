"""Numeric expressions: currency parsing, half-even rounding and text formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.config import WHITESPACE

# Currency symbols, thousands separators and white space are deleted anywhere.
_AMOUNT_NOISE = r"[€$£," + WHITESPACE[1:]
# What is left must be a plain decimal or exponent number.
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_amount(c: Column) -> Column:
    """Parse currency text such as ``€94,619.74`` or ``120,789.93 €`` into a double.

    Unparseable text, the empty string, ``nan`` and ``None`` give null. Commas are
    always deleted, so European notation ``1.234,56`` reads as 1.23456.
    """
    bare = F.regexp_replace(c, _AMOUNT_NOISE, "")
    return F.when(bare.rlike(_PLAIN_NUMBER), bare.try_cast("double"))


def round_half_even(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, on the scaled double.

    ``rint(x * 10^n) / 10^n`` is what whole-column rounding of doubles does;
    ``bround`` works on the decimal expansion and differs at binary ties. Adding
    0.0 turns a negative zero into zero.
    """
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def percent_label(rate: Column) -> Column:
    """Format a rate as a percentage with one decimal, e.g. ``20.4%``; null stays null."""
    pct = F.rint(rate * F.lit(1000.0)) / F.lit(10.0) + F.lit(0.0)
    return F.when(rate.isNotNull(), F.format_string("%.1f%%", pct))


def decimal_text(c: Column, places: int) -> Column:
    """Shortest decimal text of a double already rounded to ``places`` decimals.

    Gives ``0.2037``, ``-4.22``, ``12.07``, ``0.0`` and ``0.0001`` (never ``1.0E-4``).
    """
    fixed = F.format_string(f"%.{places}f", c)
    trimmed = F.regexp_replace(fixed, r"(\.\d*?)0+$", "$1")
    return F.when(c.isNotNull(), F.regexp_replace(trimmed, r"\.$", ".0"))
