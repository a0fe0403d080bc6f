"""Column expressions: title case, surrogate keys and typed casts."""

from larder.functions.casts import (
    CENTS,
    MONEY,
    exact_double_sum,
    exact_mean,
    id_text,
    money,
    nearest_long,
    round_cents,
    try_utc_instant,
    utc_day,
    utc_instant,
)
from larder.functions.keys import NULL_PART, key_timestamp_text, surrogate_key
from larder.functions.text import TOKEN_PATTERN, squeeze_spaces, title_case

__all__ = [
    "CENTS",
    "MONEY",
    "exact_double_sum",
    "exact_mean",
    "NULL_PART",
    "TOKEN_PATTERN",
    "id_text",
    "key_timestamp_text",
    "money",
    "nearest_long",
    "round_cents",
    "squeeze_spaces",
    "surrogate_key",
    "title_case",
    "try_utc_instant",
    "utc_day",
    "utc_instant",
]
