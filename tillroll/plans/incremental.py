"""Incremental loads: merge newly landed batches into stored state.

The first row of a key in file order decides that key for good, so state
only ever grows: a run appends the first rows of keys it has not seen
before, the sales rows that became loadable, and small per-run deltas of the
running aggregates.  The stored result therefore always equals a full
rebuild over the same rows, however the batches were grouped into runs.

Layout below the store folder (all Parquet, one folder for each run):

    customers/, products/, orders/   first rows of every key seen, valid or not
    sales/                           loaded sales rows
    pending/, released/              valid orders that began to wait for a parent, and the
                                     keys of those whose parents came
    batches/                         landed batches applied by each run
    marks/                           per order batch: largest valid order date
    monthly/, watermarked/, audit/   per-run deltas of the running aggregates
    sums/, insights/                 sums by customer, product, category and month, and the
                                     six insights from them (snapshot per run, if asked for)
    late/                            rows of files that came after newer ones, set aside
    commits/                         for each finished run the folders that hold all state,
                                     written last

Every run writes into a fresh `attempt` folder and names it in commits/ only
after everything else is written.  Readers only see what the newest commit
names, so a run that stops half way leaves nothing visible and the next run
simply redoes its work.  Each MERGED_RUNS runs become one, and so do as many
merged ones: however many runs there were, a few folders hold the state, and
each row is rewritten a few times at most.  Nothing is ever deleted; folders
that the newest commit doesn't name can be.  One run at a time may write to
a store.

First rows are sorted by the bucket of their key's hash.  A small run looks
for its keys in its own buckets alone, and file statistics skip the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import missing_to_null
from tillroll.operators.aggregates import money_sum
from tillroll.operators.cleaning import (
    ORDER_RULES,
    checked_orders,
    customer_dimension,
    product_dimension,
)
from tillroll.operators.dedup import keep_first
from tillroll.plans.insights import INSIGHT_SETS, insight_groups, merged_groups, report_of_groups
from tillroll.plans.sales import CleanTables, join_sales
from tillroll.schemas import (
    AMOUNT_TYPE,
    META_COLUMNS,
    RAW_COLUMNS,
    RAW_KEYS,
    SALES_COLUMNS,
    SALES_SCHEMA,
    raw_schema,
)
from tillroll.session import stored

#: Days behind the newest order date after which an order counts as late.
WATERMARK_DAYS = 30

#: So many runs of one size are merged into one.
MERGED_RUNS = 8

#: Buckets of key hashes. A run's bucket numbers go through the driver.
BUCKETS = 1024


def _with_key_columns(df: DataFrame, key: str) -> DataFrame:
    """Add never-NULL key columns: the key text and whether it is missing."""
    k = missing_to_null(key)
    return df.withColumns({"_k1": F.coalesce(k, F.lit("")), "_k0": k.isNull()})


def _only_keys(rows: DataFrame, others: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows whose key occurs in `others` (NULL matching NULL), or with left_anti the rest."""
    keys = ["_k1", "_k0"]
    wanted = _with_key_columns(others, key).select(*keys)
    return _with_key_columns(rows, key).join(wanted, keys, how).drop(*keys)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("_k1", "_k0"), F.lit(BUCKETS)).cast("int")


class IncrementalStore:
    """State of incrementally loaded raw tables, kept below one folder."""

    def __init__(self, spark: SparkSession, root: str, insights: bool = False):
        """With `insights`, each run also brings the stored insights up to date."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.keeps_insights = insights

    # -- reading committed state -------------------------------------------------

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _files(self, path: str):
        """The file system that holds `path`, and its name there."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def _exists(self, path: str) -> bool:
        files, folder = self._files(path)
        return files.exists(folder)

    def _parts(self) -> list[tuple[int, str, int]]:
        """(epoch, attempt, times merged) of the folders that hold all state, oldest first."""
        files, pattern = self._files(self._path("commits/*"))
        commits = files.globStatus(pattern) or []  # sorted by name
        for i in reversed(range(len(commits))):
            commit = commits[i].getPath().toString()
            if self._exists(f"{commit}/_SUCCESS"):  # else it stopped half way
                rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(commit).collect()
                return sorted((r.epoch, r.attempt, r.merged) for r in rows)
        return []

    def committed(self) -> list[tuple[int, str]]:
        """(epoch, attempt) of the runs, merged ones included, that hold all state, oldest first.

        Their number grows with the logarithm of the number of runs.
        """
        return [(epoch, attempt) for epoch, attempt, _ in self._parts()]

    def has_applied(self, epoch: int) -> bool:
        """Whether a run with this or a later epoch has finished."""
        return any(epoch <= e for e, _ in self.committed())

    def _run_path(self, table: str, run: tuple[int, str]) -> str:
        return f"{self._path(table)}/epoch={run[0]}/attempt={run[1]}"

    def _has(self, table: str, run: tuple[int, str]) -> bool:
        return self._exists(self._run_path(table, run))

    def _read(self, table: str, schema: T.StructType, runs: Iterable[tuple[int, str]] | None = None) -> DataFrame:
        runs = self.committed() if runs is None else runs
        paths = [self._run_path(table, run) for run in runs if self._has(table, run)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, table: str, epoch: int, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(self._run_path(table, (epoch, attempt)))

    def _merge_runs(self, parts: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
        """Merges the newest runs while MERGED_RUNS of them were merged equally often."""
        while len(parts) >= MERGED_RUNS and parts[-1][2] == parts[-MERGED_RUNS][2]:
            newest = [part[:2] for part in parts[-MERGED_RUNS:]]
            epoch, attempt = newest[-1][0], uuid.uuid4().hex
            for table, merged in self._merged_tables(newest).items():
                if any(self._has(table, run) for run in newest):
                    self._write(merged, table, epoch, attempt)
            parts = [*parts[:-MERGED_RUNS], (epoch, attempt, parts[-1][2] + 1)]
        return parts

    def _merged_tables(self, runs: list[tuple[int, str]]) -> dict[str, DataFrame]:
        """The state that `runs` hold together, by table."""
        firsts = {s: self._read(s, self._stored_schema(s), runs).repartitionByRange("_bucket").sortWithinPartitions("_bucket") for s in RAW_COLUMNS}
        released = self._read("released", _RELEASED_SCHEMA, runs)
        began = self._read("pending", _PENDING_SCHEMA, runs)
        marks = self._read("marks", _MARKS_SCHEMA, runs)
        return firsts | {
            "sales": self._read("sales", _SALES_STATE_SCHEMA, runs),
            "pending": self.pending(runs),
            "released": _only_keys(released, began, "order_id", "left_anti"),
            "batches": self.applied_batches(runs).distinct(),
            "marks": marks.groupBy("batch_id").agg(F.max("max_date").alias("max_date")),
            "monthly": self.monthly_revenue(runs),
            "watermarked": self.watermarked_monthly_revenue(runs),
            "audit": self.order_audit(runs),
            "late": self._read("late", _LATE_SCHEMA, runs),
            "sums": self._read("sums", _SUMS_SCHEMA, runs[-1:]),
            "insights": self._read("insights", _INSIGHTS_SCHEMA, runs[-1:]),
        }

    # -- state tables -------------------------------------------------------------

    @staticmethod
    def first_rows_schema(source: str) -> T.StructType:
        fields = list(raw_schema(source).fields)
        return T.StructType(fields + [T.StructField("_k1", T.StringType()), T.StructField("_k0", T.BooleanType())])

    @classmethod
    def _stored_schema(cls, source: str) -> T.StructType:
        return T.StructType([*cls.first_rows_schema(source).fields, T.StructField("_bucket", T.IntegerType())])

    def first_rows(self, source: str, runs=None) -> DataFrame:
        """First raw row of every key of `source` applied so far (valid or not)."""
        return self._read(source, self.first_rows_schema(source), runs)

    def applied_batches(self, runs=None) -> DataFrame:
        schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("batch_id", T.LongType())])
        return self._read("batches", schema, runs)

    def sales(self, runs=None) -> DataFrame:
        """The loaded sales rows."""
        return self._read("sales", _SALES_STATE_SCHEMA, runs).select(*SALES_COLUMNS)

    def pending(self, runs=None) -> DataFrame:
        """Valid orders that wait for their customer or product."""
        runs = self.committed() if runs is None else runs
        return _only_keys(self._read("pending", _PENDING_SCHEMA, runs), self._read("released", _RELEASED_SCHEMA, runs), "order_id", "left_anti")

    def customers(self, runs=None) -> DataFrame:
        """The clean customer dimension as of the last finished run."""
        return customer_dimension(self.first_rows("customers", runs))

    def products(self, runs=None) -> DataFrame:
        """The clean product dimension as of the last finished run."""
        return product_dimension(self.first_rows("products", runs))

    def monthly_revenue(self, runs=None) -> DataFrame:
        """Revenue per order_month of the loaded rows, summed from per-run deltas."""
        deltas = self._read("monthly", _MONTHLY_SCHEMA, runs)
        return deltas.groupBy("order_month").agg(money_sum().alias("total_amount"))

    def watermarked_monthly_revenue(self, runs=None) -> DataFrame:
        """Monthly revenue without late rows, and the late row count, from deltas."""
        deltas = self._read("watermarked", _WATERMARKED_SCHEMA, runs)
        return deltas.groupBy("order_month").agg(
            money_sum().alias("total_amount"), F.sum("late_rows").cast("long").alias("late_rows")
        )

    def insights(self) -> DataFrame:
        """The six insights as stored by the last finished run; none before the first run."""
        return self._read("insights", _INSIGHTS_SCHEMA, self.committed()[-1:])

    def late_rows(self, source: str) -> DataFrame:
        """Rows of files that came after newer ones and were therefore set aside."""
        return self._read("late", _LATE_SCHEMA).where(F.col("source") == source).select(f"{source}.*")

    def order_audit(self, runs=None) -> DataFrame:
        """Running order audit counts, summed from per-run deltas."""
        deltas = self._read("audit", _AUDIT_SCHEMA, runs)
        return deltas.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _AUDIT_SCHEMA.fieldNames()])

    # -- applying new rows ----------------------------------------------------------

    def _seen_keys(self, source: str, buckets: list[int], runs) -> DataFrame:
        """The keys of first rows in the given buckets."""
        seen = self._read(source, self._stored_schema(source), runs)
        return (seen.where(F.col("_bucket").isin(buckets)) if len(buckets) < BUCKETS else seen).select("_k1", "_k0")

    def _new_first_rows(self, source: str, rows: DataFrame, runs) -> DataFrame:
        """First rows of keys in `rows` that no earlier run has seen.

        The history of seen keys is first cut down to the buckets of this
        run's keys, then to the keys with a semi join whose small side (this
        run's keys) can be broadcast, so the history is never shuffled.
        """
        key = RAW_KEYS[source]
        firsts = _with_key_columns(keep_first(rows, key), key).withColumn("_bucket", _bucket())
        if runs:
            keys = ["_k1", "_k0"]
            buckets = _with_key_columns(rows.select(key), key).select(_bucket()).distinct().collect()
            seen = self._seen_keys(source, [b for b, in buckets], runs).join(firsts.select(*keys), keys, "left_semi")
            firsts = firsts.join(seen, keys, "left_anti")
        return firsts.select(*self._stored_schema(source).fieldNames()).sortWithinPartitions("_bucket")

    def apply(
        self,
        raw: dict[str, DataFrame],
        epoch: int | None = None,
        skip_applied: bool = True,
        sales: bool = True,
        late: DataFrame | None = None,
    ) -> int | None:
        """Apply landed rows of any of the three sources as one run.

        `raw` maps source name to raw rows; missing sources bring nothing.
        With skip_applied, rows of batches an earlier run applied are left
        out (a run over a whole landing table takes only what is new).  An
        explicit `epoch` (a streaming micro-batch id) must grow from run to
        run; one that has_applied() is not applied again.  With sales=False only the
        first rows and the order audit are kept (a dimension or dedup store).
        `late` holds rows to set aside with this run (see late_rows).
        Returns the epoch written, or None when nothing was done.
        """
        parts = self._parts()
        last = parts[-1][0] if parts else -1
        if epoch is None:
            epoch = last + 1
        elif epoch <= last:
            return None
        parts = self._merge_runs(parts)
        runs = [part[:2] for part in parts]
        attempt = uuid.uuid4().hex
        spark = self.spark

        rows: dict[str, DataFrame] = {}
        for source in RAW_COLUMNS:
            df = raw.get(source)
            if df is None:
                df = spark.createDataFrame([], raw_schema(source))
            df = df.select(*RAW_COLUMNS[source], *META_COLUMNS)
            if skip_applied:
                applied = self.applied_batches(runs).where(F.col("source") == source).select("batch_id")
                df = df.join(applied, "batch_id", "left_anti").select(*RAW_COLUMNS[source], *META_COLUMNS)
            rows[source] = df

        # 1. First rows of new keys, written and read back to cut the lineage.
        # A store of sales reads all three tables, so each gets a file even if nothing came.
        given = [source for source in RAW_COLUMNS if sales or raw.get(source) is not None]
        for source in given:
            self._write(self._new_first_rows(source, rows[source], runs), source, epoch, attempt)
        this_run = [(epoch, attempt)]
        new_firsts = {s: self.first_rows(s, this_run if s in given else []) for s in RAW_COLUMNS}
        all_runs = runs + this_run
        checked = checked_orders(new_firsts["orders"])
        if sales:  # many steps read them, so texts are parsed once
            checked = stored(checked, "checked_orders")
        if "orders" in given:
            self._write(self._audit_delta(rows["orders"], checked), "audit", epoch, attempt)
        if sales:
            self._apply_sales(new_firsts, checked, runs, all_runs, epoch, attempt)

        batches = reduce(
            DataFrame.unionByName,
            [rows[s].select(F.lit(s).alias("source"), "batch_id").distinct() for s in given],
        )
        self._write(batches, "batches", epoch, attempt)

        if late is not None:
            self._write(late.select(*_LATE_SCHEMA.fieldNames()), "late", epoch, attempt)

        # Commit: the run becomes visible only now.
        commit = spark.createDataFrame([*parts, (epoch, attempt, 0)], _COMMIT_SCHEMA)
        commit.coalesce(1).write.parquet(f"{self._path('commits')}/{epoch:019d}-{attempt}")
        return epoch

    def _apply_sales(self, new_firsts: dict[str, DataFrame], checked: DataFrame, runs, all_runs, epoch: int, attempt: str) -> None:
        """Load the orders that became loadable and update the running aggregates."""
        this_run = [(epoch, attempt)]
        # New valid orders, and waiting ones whose customer or product came with this run.
        new_valid = checked.where(F.col("reject_reason").isNull()).select(*_PENDING_SCHEMA.fieldNames())
        waiting = self.pending(runs)
        came, made = customer_dimension(new_firsts["customers"]), product_dimension(new_firsts["products"])
        woken = _only_keys(waiting, came, "customer_id").unionByName(
            _only_keys(_only_keys(waiting, came, "customer_id", "left_anti"), made, "product_id")
        )
        candidates = woken.unionByName(new_valid)
        # Only the dimension rows these orders can match are read into the join.
        customers = _only_keys(self.customers(all_runs), candidates, "customer_id")
        products = _only_keys(self.products(all_runs), candidates, "product_id")
        clean = CleanTables(customers, products, candidates)
        loaded = join_sales(clean, keep=("batch_id",))
        self._write(loaded, "sales", epoch, attempt)
        loaded = self._read("sales", _SALES_STATE_SCHEMA, this_run)

        self._write(_only_keys(new_valid, loaded, "order_id", "left_anti"), "pending", epoch, attempt)
        self._write(_only_keys(woken, loaded, "order_id").select("order_id"), "released", epoch, attempt)

        # Per-run deltas of the running aggregates.
        self._write_marks_and_watermarks(new_valid, loaded, runs, epoch, attempt)
        monthly = loaded.groupBy("order_month").agg(money_sum().alias("total_amount"))
        self._write(monthly, "monthly", epoch, attempt)
        if self.keeps_insights:
            self._update_insights(loaded, runs, epoch, attempt)

    def _update_insights(self, loaded: DataFrame, runs, epoch: int, attempt: str) -> None:
        """Add this run's sales to the last run's sums, and derive the insights from those.

        Past sales are read only if the last run kept no sums.
        """
        if runs and not self._has("sums", runs[-1]):
            before = insight_groups(self.sales(runs)).select(*_SUMS_SCHEMA.fieldNames())
        else:
            before = self._read("sums", _SUMS_SCHEMA, runs[-1:])
        new = insight_groups(loaded).select(*_SUMS_SCHEMA.fieldNames())
        self._write(merged_groups(before, new).select(*_SUMS_SCHEMA.fieldNames()), "sums", epoch, attempt)
        sums = self._read("sums", _SUMS_SCHEMA, [(epoch, attempt)])
        self._write(report_of_groups(sums), "insights", epoch, attempt)

    def _audit_delta(self, new_rows: DataFrame, checked: DataFrame) -> DataFrame:
        reason = F.col("reject_reason")
        raw_rows = new_rows.select(F.count(F.lit(1))).scalar()
        counts = checked.agg(
            F.count(F.lit(1)).alias("firsts"),
            *[F.count_if(reason == r).cast("long").alias(r) for r in ORDER_RULES],
            F.count_if(reason.isNull()).cast("long").alias("kept"),
        )
        return counts.select(
            raw_rows.alias("raw_rows"),
            (raw_rows - F.col("firsts")).alias("duplicates"),
            *ORDER_RULES,
            "kept",
        )

    def _write_marks_and_watermarks(self, new_valid: DataFrame, loaded: DataFrame, runs, epoch: int, attempt: str) -> None:
        """Record per-batch largest order dates and judge loaded rows by watermark.

        The watermark of order batch b is the largest order date of valid
        orders in batches before b, minus WATERMARK_DAYS.  Batches land in
        order, so when b arrives its watermark is final.
        """
        marks = new_valid.groupBy("batch_id").agg(F.max("order_date").alias("max_date"))
        self._write(marks, "marks", epoch, attempt)
        all_marks = self._read("marks", _MARKS_SCHEMA, runs + [(epoch, attempt)])
        per_batch = all_marks.groupBy("batch_id").agg(F.max("max_date").alias("max_date"))
        earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        watermarks = per_batch.select(
            "batch_id", F.date_sub(F.max("max_date").over(earlier), WATERMARK_DAYS).alias("watermark")
        )
        judged = loaded.join(watermarks, "batch_id", "left")
        late = F.coalesce(F.col("order_date") < F.col("watermark"), F.lit(False))
        delta = judged.groupBy("order_month").agg(
            F.coalesce(money_sum(F.when(~late, F.col("total_amount"))), F.lit(0).cast(AMOUNT_TYPE)).alias("total_amount"),
            F.count_if(late).cast("long").alias("late_rows"),
        )
        self._write(delta, "watermarked", epoch, attempt)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_PENDING_SCHEMA = _struct(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.DoubleType()),
    ("order_date", T.DateType()),
    ("batch_id", T.LongType()),
    ("line_no", T.LongType()),
    ("landed_at", T.TimestampType()),
)

_RELEASED_SCHEMA = _struct(("order_id", T.StringType()))

_COMMIT_SCHEMA = _struct(("epoch", T.LongType()), ("attempt", T.StringType()), ("merged", T.IntegerType()))

_SALES_STATE_SCHEMA = T.StructType(list(SALES_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])

_MONTHLY_SCHEMA = _struct(("order_month", T.StringType()), ("total_amount", AMOUNT_TYPE))
_WATERMARKED_SCHEMA = _struct(("order_month", T.StringType()), ("total_amount", AMOUNT_TYPE), ("late_rows", T.LongType()))
_SUMS_SCHEMA = _struct(
    ("grouping_set", T.StringType()),
    *[(c, T.StringType()) for cols in INSIGHT_SETS.values() for c in cols],
    ("revenue", AMOUNT_TYPE),
    ("units", T.LongType()),
    ("n_rows", T.LongType()),
)
_INSIGHTS_SCHEMA = _struct(
    ("insight", T.StringType()), ("position", T.IntegerType()), ("label", T.StringType()), ("value", T.DoubleType())
)
_LATE_SCHEMA = _struct(("source", T.StringType()), *[(s, raw_schema(s)) for s in RAW_COLUMNS])
_MARKS_SCHEMA = _struct(("batch_id", T.LongType()), ("max_date", T.DateType()))
_AUDIT_SCHEMA = _struct(
    ("raw_rows", T.LongType()),
    ("duplicates", T.LongType()),
    *[(r, T.LongType()) for r in ORDER_RULES],
    ("kept", T.LongType()),
)


def batch_cuts(raw: DataFrame, runs: int) -> list[int]:
    """Batch ids splitting a landing table into `runs` runs of similar size.

    Returns the largest batch id of each run but the last; computed from an
    approximate quantile summary, so only `runs` numbers reach the driver.
    """
    if runs <= 1:
        return []
    probs = [i / runs for i in range(1, runs)]
    cuts = raw.approxQuantile("batch_id", probs, 0.001)
    return sorted({int(c) for c in cuts})
