"""Mixing sources to target weights, measured in words.

Every source gets a budget of words. Its documents are put in a random order
by a hash of id and text, and the budget takes whole passes over the source
as long as it lasts; the last pass stops at the exact word where the budget
ends. Where that is follows from prefix sums. Hash keys are spread evenly, so
each source is cut into equal ranges of keys: one window sums within a range,
a second one, over one row per range, adds what lies before it. No task sees
a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import free_name, word_count


def source_budgets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Budget of each source: one row (source, source_size, target) for each.

    `sizes` has a row (source, source_size) for each source. In code-point
    order, null last, the sources take `weights` in turn and share the sum of
    all sizes. A budget stops at `most` times its source's size; what is over
    goes to the others by weight, until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, map(float, weights)))
    weighed = sizes.withColumn("weight", F.get(turn, (F.row_number().over(order) - 1) % len(weights))).cache()
    share = 0.0
    while True:
        full = F.col("weight") * share >= most * F.col("source_size")
        free = F.sum(F.when(~full, F.col("weight")))
        left = F.sum("source_size") - F.coalesce(F.sum(F.when(full, most * F.col("source_size"))), F.lit(0.0))
        now = weighed.agg((left / F.when(free > 0, free)).alias("share")).first()["share"]
        if now is None or now <= share * (1 + 1e-12):
            break
        share = now
    target = F.least(F.col("weight") * share, most * F.col("source_size"))
    return weighed.select("source", "source_size", target.cast("double").alias("target"))


def mix(docs: DataFrame, size: Column, order: Column, weights: Sequence[float] = (5, 2, 1), most: float = 3, rows_per_range: int = 20_000) -> DataFrame:
    """`docs` with the columns mix_size, mix_source_size, mix_target and mix_taken.

    `docs` needs a column `source`; `size` gives a row's words and `order` a
    64-bit hash that stands for it. mix_taken counts the words that the mix
    takes from a row, repeats included: 0 up to `most` times its size. The
    taken words of a source add up to its whole-number budget. Every row
    stays. Rows of one source with equal hashes are taken in the order of
    their sizes, so reruns agree. Empty tables give an empty result.
    """
    new = ("mix_size", "mix_source_size", "mix_target", "mix_taken", "mix_key", "mix_source", "mix_range", "mix_start", "mix_before")
    n_size, n_total, n_target, n_taken, n_key, n_source, n_range, n_start, n_before = (free_name(docs, n) for n in new)
    ranges = max(1, -(-docs.count() // rows_per_range))
    # never null, so that windows and joins can share one exchange
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = docs.withColumns({n_size: size, n_key: order, n_source: named})
    # the key's upper 31 bits, as a share of all keys, name the range
    sized = sized.withColumn(n_range, F.floor(F.shiftrightunsigned(F.col(n_key), 33) * ranges / 2.0**31).cast("int"))
    sums = sized.groupBy("source", n_source, n_range).agg(F.sum(n_size).alias("words")).cache()
    budgets = source_budgets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    budgets = budgets.select(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(n_source), F.col("source_size").alias(n_total), F.col("target").alias(n_target))
    before = Window.partitionBy(n_source).orderBy(n_range).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(n_source, n_range, F.coalesce(F.sum("words").over(before), F.lit(0)).alias(n_start)).join(budgets, n_source)
    inside = Window.partitionBy(n_source, n_range).orderBy(n_key, n_size).rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn(n_before, F.coalesce(F.sum(n_size).over(inside), F.lit(0))).join(starts, [n_source, n_range])
    budget, total = F.floor(F.col(n_target) + 1e-6), F.greatest(F.col(n_total), F.lit(1))
    passes = F.floor(budget / total)
    rest = budget - passes * total - F.col(n_start) - F.col(n_before)
    taken = passes * F.col(n_size) + F.greatest(F.lit(0), F.least(F.col(n_size), rest))
    return placed.withColumn(n_taken, taken.cast("long")).select(*docs.columns, n_size, n_total, n_target, n_taken)


def mix_documents(docs: DataFrame, text: str = "text", id_column: str = "doc_id", **how: float) -> DataFrame:
    """The mixture itself: the columns of `docs`, one row for each time a text is taken.

    A row that the mix takes 2.4 times comes three times; the last copy has
    the first 0.4 of its words, joined by single spaces. Documents without
    words hold nothing to train on and aren't taken.
    """
    mixed = mix(docs, word_count(F.col(text)), F.xxhash64(id_column, text), **how)
    size, _, _, taken = mixed.columns[-4:]
    copy = free_name(mixed, "copy")
    copies = mixed.where(F.col(taken) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.ceil(F.col(taken) / F.col(size)))))
    words = F.col(taken) - (F.col(copy) - 1) * F.col(size)
    cut = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1)), F.lit(1), words.cast("int")), " ")
    return copies.withColumn(text, F.when(words < F.col(size), cut).otherwise(F.col(text))).select(docs.columns)
