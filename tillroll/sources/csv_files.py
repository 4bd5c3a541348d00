"""Headered CSV files: landing files in, sales table exports out.

The dialect is the one spreadsheet tools write: a header line, comma
separated, quotes doubled inside quoted fields, NULL as an empty field and
text never trimmed.  Columns are bound by header name, never by position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import SALES_SCHEMA

_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Most rows of a written file. A reader that allows line breaks inside quotes can't split a file.
FILE_ROWS = 500_000

#: Most columns that a delivered file may have.
MOST_COLUMNS = 32


def _bound_by_header(columns: Sequence[str]):
    """Gives each file's records the wanted columns, as its own first record names them.

    A file is read from its start by one task, so its header comes before its
    other records. Columns are taken as a whole; no record is looked at alone.
    """

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, at, line = None, [], 0
        for batch in batches:
            paths = batch.column(0)
            start = 0
            while start < len(batch):
                same = pc.equal(paths.slice(start), paths[start])
                end = start + (pc.index(same, False).as_py() if not pc.all(same).as_py() else len(same))
                if paths[start].as_py() != path:
                    path, line = paths[start].as_py(), 2
                    header = [str(batch.column(i)[start]).removeprefix("\ufeff") for i in range(2, batch.num_columns)]
                    if missing := [c for c in columns if c not in header]:
                        raise ValueError(f"{path} lacks the columns {missing}")
                    at = [header.index(c) + 2 for c in columns]
                    start += 1
                part = batch.slice(start, end - start)
                lines = pa.array(range(line, line + len(part)), pa.int64())
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in at), part.column(0), lines, part.column(1)], [*columns, "path", "line_no", "landed_at"])
                line += len(part)
                start = end

    return bind


def read_csv_landing(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Read delivered CSV files as all-text rows with a file order.

    Quoted fields may hold line breaks, commas and quotes. Each file's header
    says where its columns are, so files may order them differently or have
    further ones. A missing column is an error.

    Files count in the order of their full paths: batch_id numbers them from 1,
    and line_no is the record's place in its file, from 2 on. landed_at is the
    file's modification time. As a line break may stand inside quotes, a file
    can't be split: each is one task's work, and many small files share a task.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    names = [f"c{i}" for i in range(MOST_COLUMNS)]
    reader = spark.read.options(**_DIALECT | {"header": "false", "multiLine": "true", "recursiveFileLookup": "true"})
    fields = reader.schema(", ".join(f"{c} string" for c in names)).csv(paths)
    fields = fields.select("_metadata.file_path", "_metadata.file_modification_time", *names)
    shape = ", ".join([*(f"{c} string" for c in columns), "path string, line_no long, landed_at timestamp"])
    rows = fields.mapInArrow(_bound_by_header(columns), shape)
    # The list of files, which Spark's driver holds to plan the scan; their content isn't read for it.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select(F.col("_metadata.file_path").alias("path"))
    numbered = files.distinct().withColumn("batch_id", F.row_number().over(Window.orderBy("path")).cast("long"))
    return rows.join(F.broadcast(numbered), "path").select(*columns, "batch_id", "line_no", "landed_at")


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV files, replacing the folder: no index column, NULL
    as an empty field, text untrimmed and quoted when it holds a comma, quote
    or line break (quotes doubled). No file holds more than FILE_ROWS rows."""
    df.write.mode("overwrite").options(**_DIALECT).option("nullValue", "").option("maxRecordsPerFile", FILE_ROWS).csv(path)


def write_sales_csv(sales: DataFrame, path: str) -> None:
    """Write the sales table as headered CSV files, replacing the folder.

    Dates are yyyy-MM-dd, price and total_amount keep two decimals, NULL is
    an empty field and text is written untrimmed, quoted when it holds a
    comma, quote or line break.
    """
    out = sales.select(
        *[
            F.date_format(f.name, "yyyy-MM-dd").alias(f.name)
            if f.name == "order_date"
            else F.col(f.name).cast("string").alias(f.name)
            for f in SALES_SCHEMA.fields
        ]
    )
    write_csv(out, path)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported sales CSV files back, typed as the sales table."""
    df = spark.read.options(**_DIALECT).option("multiLine", "true").option("inferSchema", "false").csv(path)
    typed = []
    for f in SALES_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "order_date":
            c = F.to_date(c, "yyyy-MM-dd")
        else:
            c = c.cast(f.dataType)
        typed.append(F.when(F.col(f.name) != "", c).alias(f.name))
    return df.select(*typed)
