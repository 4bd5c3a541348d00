"""Placeholder tokens that mean "no value" in exported text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-field tokens a spreadsheet or pandas CSV export writes for a missing
# value.  Matched exactly: case-sensitive, no trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


_token_literals: list[Column] = []


def _tokens() -> list[Column]:
    """The tokens as literal columns, built once per process and shared."""
    if not _token_literals:
        _token_literals.extend(F.lit(t) for t in MISSING_TOKENS)
    return _token_literals


def missing_to_null(c: Column | str) -> Column:
    """The text value, or NULL when it is NULL or a placeholder token."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*_tokens()), c)


def is_missing(c: Column | str) -> Column:
    """True when the text is NULL or a placeholder token; never NULL itself."""
    return missing_to_null(c).isNull()


def normalize_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace placeholder tokens by NULL in the given text columns."""
    return df.withColumns({c: missing_to_null(c) for c in columns})
