"""Telling rows of a document table apart without numbering them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_column: str, text_column: str) -> Column:
    """128 bits that stand for a row's id and whole text.

    The key is the same wherever and however often a row is read again, so
    results can be joined back without storing a numbered copy of the texts.
    Rows that repeat both id and text share it. A null text counts as empty.
    """
    name = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat(name, F.lit("\x00"), F.coalesce(F.col(text_column), F.lit("")))))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
