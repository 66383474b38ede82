"""Per-series CSV folders: writing raw and processed quotes, reading them back.

Each series has one folder with one headered file, ``<root>/<series>/quotes.csv``.
The tasks that hold the series write their files and replace those of an earlier write.
A list below ``<root>/_files`` then names all files of the write, so series that an earlier
write had and this one has not no longer count.  The series name is always taken from the
folder as text, never inferred as a number, and values are cast by column name.
"""

from __future__ import annotations

import csv
import io
import time
import uuid
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from comove.functions.shipping import ship_package
from comove.schemas import BARS, MEASURES
from comove.sources.storage import file_system, folder_exists

FILE_NAME = "quotes.csv"


def decode_path(path: Column) -> Column:
    """A percent-encoded path as text; a literal '+' survives."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


class _SeriesFile:
    """One series' CSV file, written beside the old one and moved over it when complete."""

    def __init__(self, folder: str, columns: list[str]):
        self.system, self.folder = file_system(folder)
        self.system.create_dir(self.folder)
        self.draft = f"{self.folder}/_{uuid.uuid4().hex}"
        self.sink = io.TextIOWrapper(self.system.open_output_stream(self.draft), encoding="utf-8", newline="")
        self.rows = csv.writer(self.sink, lineterminator="\n")
        self.rows.writerow(columns)

    def close(self) -> None:
        self.sink.close()
        self.system.move(self.draft, f"{self.folder}/{FILE_NAME}")


def write_series_folders(df: DataFrame, root: str, sort_by: tuple[str, ...] = ("date",)) -> None:
    """Write one date-sorted headered CSV per series below ``root``, overwriting.

    Rows are hash-partitioned by series so each series lands in one task and one
    file; a series holds at most one row per day, which bounds the file.  Rows are
    written as they arrive.
    """
    ship_package()
    data_columns = [F.col(c).cast("string").alias(c) for c in df.columns if c != "series"]
    rows = df.repartition("series").sortWithinPartitions("series", *sort_by).select("series", *data_columns)

    def write(batches):
        current, file, done = None, None, []
        for batch in batches:
            for series, rows in groupby(zip(*(column.to_pylist() for column in batch.columns)), itemgetter(0)):
                if series != current:
                    if file:
                        file.close()
                    current, file = series, _SeriesFile(f"{root}/{series}", batch.schema.names[1:])
                    done.append(series)
                file.rows.writerows(row[1:] for row in rows)
        if file:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["series"])

    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    written = rows.mapInArrow(write, "series string").select(F.lit(name).alias("write"), "series", F.lit(FILE_NAME).alias("file"))
    # One file, which appears whole or not at all.  An empty write has one row without series.
    none = df.sparkSession.createDataFrame([(name, None, None)], "write string, series string, file string")
    written.unionByName(none).repartition(1).write.mode("append").parquet(f"{root}/_files")


def read_series_folders(spark: SparkSession, root: str) -> DataFrame | None:
    """Every CSV file one level below a series folder, as text with ``series``.

    Where :func:`write_series_folders` made the tree, the files of its last write count.
    Headers are checked file by file against the column names, so a file with a
    different column order fails the read instead of binding values to the
    wrong columns.  Returns None when there are no files.
    """
    try:
        raw = (
            spark.read.option("header", True)
            .option("enforceSchema", False)
            .option("inferSchema", False)
            .csv(f"{root}/*/*.csv")
        )
    except AnalysisException:
        return None
    data_columns = [c for c in raw.columns if c != "series"]
    rows = raw.select(
        decode_path(F.element_at(F.split("_metadata.file_path", "/"), -2)).alias("series"),
        *data_columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_modified"),
    )
    if not folder_exists(spark, f"{root}/_files"):
        return rows
    files = spark.read.parquet(f"{root}/_files")
    last = files.agg(F.max("write")).first()[0]
    current = files.where(F.col("write") == last).select("series", F.col("file").alias("_name"))
    named = rows.withColumn("_name", decode_path(F.element_at(F.split("_file", "/"), -1)))
    return named.join(current, ["series", "_name"], "left_semi").drop("_name")


def load_processed(spark: SparkSession, root: str) -> DataFrame:
    """Processed per-series CSV folders as typed bars keyed by series and date.

    Columns are cast by name: ``date`` to date and the five measures to double
    (unreadable text gives NULL).  Several files in one folder are unioned with
    repeats kept.  A missing or empty tree gives an empty table of this schema.
    """
    raw = read_series_folders(spark, root)
    if raw is None:
        return spark.createDataFrame([], BARS)
    return raw.select(
        F.col("series").cast("string"),
        F.col("date").try_cast("date").alias("date"),
        *[F.col(m).try_cast("double").alias(m) for m in MEASURES],
    )
