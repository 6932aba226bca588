"""Text cleaning expressions: token nulling, Unicode stripping, aliases, title case."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.config import MISSING_TOKENS, WHITESPACE, YES_NO

_OUTER_WHITESPACE = f"^{WHITESPACE}+|{WHITESPACE}+$"


def null_tokens(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null the text when it equals a missing-value token exactly; keep it otherwise."""
    return F.when(~c.isin(list(tokens)), c)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` keeps tabs)."""
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def canonical_labels(c: Column, aliases: Mapping[str, str]) -> Column:
    """Strip, then replace whole values found in ``aliases``; other values pass through."""
    stripped = strip_whitespace(c)
    out = None
    for raw, label in aliases.items():
        out = (F.when(stripped == raw, F.lit(label)) if out is None
               else out.when(stripped == raw, F.lit(label)))
    return stripped if out is None else out.otherwise(stripped)


def title_case_letters(c: Column) -> Column:
    """Strip, then upper-case the first letter of every run of letters, lower-case the rest.

    ``initcap`` only restarts after spaces, so the text is split after every
    non-letter and each piece is capitalised on its own.
    """
    pieces = F.split(strip_whitespace(c), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def yes_no_flag(c: Column, mapping: Mapping[str, int] = YES_NO) -> Column:
    """Strip and lower-case; map yes/no text to 1/0 and anything else to null."""
    t = F.lower(strip_whitespace(c))
    out = None
    for word, value in mapping.items():
        out = (F.when(t == word, F.lit(value)) if out is None
               else out.when(t == word, F.lit(value)))
    return out.cast("int")
