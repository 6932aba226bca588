"""Column -> Column functions. All are built-in Spark expressions (no Python UDFs)."""

from churnkit.functions.bands import activity_label, product_group, right_closed_band
from churnkit.functions.numbers import (
    decimal_text,
    parse_amount,
    percent_label,
    round_half_even,
)
from churnkit.functions.text import (
    canonical_labels,
    null_tokens,
    strip_whitespace,
    title_case_letters,
    yes_no_flag,
)

__all__ = [
    "activity_label", "product_group", "right_closed_band", "decimal_text",
    "parse_amount", "percent_label", "round_half_even", "canonical_labels",
    "null_tokens", "strip_whitespace", "title_case_letters", "yes_no_flag",
]
