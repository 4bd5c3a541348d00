"""Structured Streaming over a landing folder of raw files.

Files of the three raw tables land in <landing>/raw_customers,
<landing>/raw_products and <landing>/raw_orders, in landing order.  One
streaming query reads all three, and each micro-batch is applied to an
IncrementalStore as one run, with the micro-batch id as the run's epoch:

- the query's checkpoint records which files were taken, so a restart
  resumes where it stopped;
- the store skips an epoch it has already committed, so a micro-batch that
  Spark replays after a failure is applied once;
- a file delivered twice brings rows whose keys are already known, so it
  changes nothing but the duplicate counts.

The store keeps order-id state for the whole history; running results
(dedup rows, monthly revenue, audit counts) are read from it at any time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.incremental import IncrementalStore
from tillroll.schemas import META_COLUMNS, RAW_COLUMNS, RAW_TABLES, raw_schema

ALL_SOURCES = tuple(RAW_COLUMNS)


def landing_folder(landing: str, source: str) -> str:
    """Folder where files of one raw table land."""
    return f"{landing.rstrip('/')}/{RAW_TABLES[source]}"


def landing_stream(
    spark: SparkSession,
    landing: str,
    sources: Sequence[str] = ALL_SOURCES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One stream of the landed rows of `sources`.

    Each row carries `source` and its raw values in a struct column named
    after its source (the other sources' structs are NULL).
    """
    parts = []
    for source in sources:
        reader = spark.readStream.schema(raw_schema(source))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        rows = reader.parquet(landing_folder(landing, source))
        parts.append(
            rows.select(
                F.lit(source).alias("source"),
                F.struct(*RAW_COLUMNS[source], *META_COLUMNS).alias(source),
            )
        )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def apply_micro_batch(store: IncrementalStore, sources: Sequence[str], sales: bool = True):
    """A foreachBatch function applying each micro-batch to `store` as one run.

    The first row of a key wins for good, so files must come in the order of
    their batches.  Rows of a new batch older than the latest applied one are
    set aside (store.late_rows) and the stream goes on; a rebuild takes them in.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.has_applied(int(batch_id)):
            return
        batch = batch.persist()  # several steps read it; lost parts are read from the files again
        raw, late = {}, None
        for source in sources:
            rows = batch.where(F.col("source") == source)
            number = F.col(f"{source}.batch_id")
            applied = store.applied_batches().where(F.col("source") == source).select("batch_id")
            last = applied.agg(F.max("batch_id")).first()[0]
            if last is not None:
                older = rows.where(number < last).join(applied, number == applied.batch_id, "left_anti")
                if not older.isEmpty():
                    older = older.select("source", *[F.col(s) if s in batch.columns else F.lit(None).cast(raw_schema(s)).alias(s) for s in ALL_SOURCES])
                    late = older if late is None else late.unionByName(older)
                    rows = rows.where(number >= last).unionByName(rows.where(number < last).join(applied, number == applied.batch_id, "left_semi"))
            raw[source] = rows.select(f"{source}.*")
        store.apply(raw, epoch=int(batch_id), skip_applied=False, sales=sales, late=late)
        batch.unpersist()

    return apply


def start_landing_stream(
    spark: SparkSession,
    landing: str,
    store_root: str,
    checkpoint: str,
    sources: Sequence[str] = ALL_SOURCES,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    sales: bool = True,
) -> StreamingQuery:
    """Start the landing stream into the store at `store_root`.

    With available_now, the query takes every file landed so far and stops
    (a scheduled catch-up run); otherwise it keeps running on a fixed
    processing-time trigger.  With sales=False the store keeps only first
    rows and audit counts (an order dedup stream).
    """
    store = IncrementalStore(spark, store_root)
    writer = (
        landing_stream(spark, landing, sources, max_files_per_trigger)
        .writeStream.foreachBatch(apply_micro_batch(store, sources, sales))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
