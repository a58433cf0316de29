"""Column expressions used by the operators."""

from basketry.functions.dates import utc_date, utc_month
from basketry.functions.text import (
    basket_tokens,
    java_double_text,
    normalize_labels,
    strip_line_end,
)

__all__ = [
    "basket_tokens",
    "java_double_text",
    "normalize_labels",
    "strip_line_end",
    "utc_date",
    "utc_month",
]
