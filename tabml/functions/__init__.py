"""Column expressions shared by the operators; all run inside the JVM."""

from tabml.functions.numeric import (
    coordinate_diff,
    date_parts,
    hour_bucket,
    log10_price,
    safe_double,
    vectorize,
    weekend_flag,
)
from tabml.functions.text import (
    WEEKDAYS,
    count_char,
    field_count_kept,
    field_count_trimmed,
    mask_quoted_delimiters,
    replace_tokens,
    split_outside_quotes,
)

__all__ = [
    "WEEKDAYS",
    "coordinate_diff",
    "count_char",
    "date_parts",
    "field_count_kept",
    "field_count_trimmed",
    "hour_bucket",
    "log10_price",
    "mask_quoted_delimiters",
    "replace_tokens",
    "safe_double",
    "split_outside_quotes",
    "vectorize",
    "weekend_flag",
]
