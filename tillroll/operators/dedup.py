"""Keep the first row of each key in file order.

A plain dropDuplicates keeps an arbitrary row, so the file order has to be an
explicit column.  Here it is the (batch_id, line_no) position that every
landed row carries.

The first row is found with an aggregation, min(struct(position, row)), not
with a row_number window: the aggregate combines rows map-side before the
shuffle, so a key that holds a large share of the rows (all missing ids form
one key) still sends only one row per input partition across the network,
and no single task has to hold the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.missing import missing_to_null
from tillroll.schemas import FILE_ORDER

#: Name of the normalized-key column the deduplication groups by.
KEY = "_key"


def position(order: Sequence[str] = FILE_ORDER) -> Column:
    """The file position of a row as one orderable struct."""
    return F.struct(*[F.col(c) for c in order])


def keep_first(
    df: DataFrame,
    key: str,
    order: Sequence[str] = FILE_ORDER,
    count_rows: bool = False,
) -> DataFrame:
    """One row per key: the key's first row in file order, values unchanged.

    Keys compare exactly (case and spaces count); NULL and every missing
    token form one single key.  No other column is looked at, so a later row
    with other content is dropped even when the first row is invalid.  Rows
    equal in position are copies, so which copy survives does not matter.

    With count_rows, the result also has `_rows`, the number of input rows of
    the key, which audits use to count duplicates without another pass.
    """
    cols = list(order) + [c for c in df.columns if c not in order]
    aggs = [F.min(F.struct(*[F.col(c) for c in cols])).alias("_first")]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("_rows"))
    firsts = df.groupBy(missing_to_null(key).alias(KEY)).agg(*aggs)
    out = [F.col(f"_first.{c}").alias(c) for c in df.columns]
    if count_rows:
        out.append(F.col("_rows"))
    return firsts.select(*out)
