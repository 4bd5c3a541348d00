"""Column functions: native Spark expressions applied to whole tables."""

from tillroll.functions.dates import coerce_date, month_key, utc_day, year_key
from tillroll.functions.hashing import seeded_hash
from tillroll.functions.missing import MISSING_TOKENS, is_missing, missing_to_null, normalize_missing
from tillroll.functions.numbers import (
    coerce_number,
    coerce_price,
    coerce_price_value,
    coerce_quantity,
    line_amount,
    whole_units,
)
from tillroll.functions.text import normalize_city, strip_space, title_case

__all__ = [
    "MISSING_TOKENS",
    "coerce_date",
    "coerce_number",
    "coerce_price",
    "coerce_price_value",
    "coerce_quantity",
    "is_missing",
    "line_amount",
    "missing_to_null",
    "month_key",
    "normalize_city",
    "normalize_missing",
    "seeded_hash",
    "strip_space",
    "title_case",
    "utc_day",
    "whole_units",
    "year_key",
]
