"""DataFrame operators: deduplication, cleaning, joins, aggregation, ranking."""

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, frames)
