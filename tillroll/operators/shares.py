"""Group results relative to their whole: ratios, shares, "Other" buckets.

These work on already-aggregated groups (categories, months).  The whole-set
figure (a maximum or a sum) is a scalar subquery: Spark computes it once and
hands the single value to every task, so no group set is ever gathered into
one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.aggregates import money_sum
from tillroll.schemas import AMOUNT_TYPE


def _ratio(part: Column, whole: Column) -> Column:
    """part / whole as doubles; NULL when the whole is 0 or NULL."""
    w = whole.cast("double")
    return F.when(w != 0, part.cast("double") / w)


def ratio_to_max(groups: DataFrame, value: str, width: int) -> DataFrame:
    """Each group's value relative to the largest, and its bar length.

    ratio = value / max(value) as a double (NULL when the maximum is 0) and
    bar = ratio * width truncated toward zero.
    """
    largest = groups.select(F.max(value)).scalar()
    ratio = _ratio(F.col(value), largest)
    return groups.withColumn("ratio", ratio).withColumn("bar", (F.col("ratio") * F.lit(width)).cast("int"))


def share_of_total(groups: DataFrame, value: str, name: str = "share") -> DataFrame:
    """Each group's value as a share of the sum over all groups."""
    whole = groups.select(F.sum(value)).scalar()
    return groups.withColumn(name, _ratio(F.col(value), whole))


def top_n_with_other(
    ranked: DataFrame, key: str, value: str, n: int = 5, position: str = "position", other: str = "Other"
) -> DataFrame:
    """Rows ranked 1..n unchanged, plus one `other` row summing all the rest.

    The extra row has position n + 1 and only exists when there are more
    than n rows.  A real group named like `other` keeps its own row.
    """
    head = ranked.where(F.col(position) <= n).select(key, value, position)
    rest = (
        ranked.where(F.col(position) > n)
        .agg(money_sum(value).alias(value), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select(F.lit(other).alias(key), F.col(value).cast(AMOUNT_TYPE).alias(value), F.lit(n + 1).alias(position))
    )
    return head.unionByName(rest.withColumn(position, F.col(position).cast(head.schema[position].dataType)))


def in_units(c: Column | str, unit: float = 1e6) -> Column:
    """A money column rescaled to a unit (millions by default), as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double") / F.lit(float(unit))
