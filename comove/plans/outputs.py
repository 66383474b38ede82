"""Jobs that write per-series CSV folders: raw ingestion and processed bars.

Both write headered CSV per series with Spark's partitioned writer and return
the written table read back by column name, so the returned result is exactly
what a downstream reader sees and its lineage starts at the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.functions.parsing import iso_date_prefix, not_nan
from comove.operators.currency import catalog_series
from comove.operators.joins import broadcast_if_small
from comove.plans.study import QuoteStudy
from comove.schemas import STUDY_END, STUDY_START
from comove.sources.csv_folders import load_processed, read_series_folders, write_series_folders
from comove.sources.storage import new_work_dir
from comove.sources.tables import load_tables

INGEST_VALUES = ("adj_close", "close", "high", "low", "open", "volume")


def ingest_quotes(numeric_rows: DataFrame, catalog: DataFrame, start: str = STUDY_START,
                  end: str = STUDY_END) -> DataFrame:
    """The catalog's tickers over ``[start, end)``, one row per ticker and date.

    Rows with a ticker are matched exactly to the catalog; the date is the
    first ten characters of ``quote_date``.  For each ticker and date the row of
    the latest received file wins (then the greatest path); values are copied
    as doubles with NaN as NULL.  Tickers without rows produce nothing.
    """
    names = catalog_series(catalog).select("ticker", "index_name", "series")
    rows = numeric_rows.where(F.col("ticker").isNotNull()).select(
        "ticker",
        "file_modified",
        "file_path",
        iso_date_prefix("quote_date").alias("date"),
        *[not_nan(F.col(c).cast("double")).alias(c) for c in INGEST_VALUES],
    )
    rows = rows.where(
        (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date"))
    )
    latest = rows.groupBy("ticker", "date").agg(
        F.max(F.struct("file_modified", "file_path", *INGEST_VALUES)).alias("w")
    )
    joined = latest.join(broadcast_if_small(names, bound=catalog), "ticker")
    return joined.select(
        "ticker", "index_name", "series", "date", *[F.col(f"w.{c}").alias(c) for c in INGEST_VALUES]
    )


def write_raw_folders(quotes: DataFrame, root: str) -> None:
    """One headered CSV folder per series below ``root``, overwriting."""
    write_series_folders(quotes, root)


def read_raw_folders(spark: SparkSession, root: str) -> DataFrame:
    """Ingested raw folders back as typed rows, cast by column name."""
    raw = read_series_folders(spark, root)
    if raw is None:
        return spark.createDataFrame(
            [], "ticker string, index_name string, series string, date date, "
            + ", ".join(f"{c} double" for c in INGEST_VALUES)
        )
    return raw.select(
        "ticker",
        "index_name",
        "series",
        F.col("date").try_cast("date").alias("date"),
        *[F.col(c).try_cast("double").alias(c) for c in INGEST_VALUES],
    )


def ingest_quotes_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the catalog's tickers and write ``raw/<series>/`` below ``output_dir``.

    Returns the written folders read back.  The default is a new folder below the shared one.
    """
    t = load_tables(spark, data_dir)
    root = f"{output_dir or new_work_dir(spark, 'ingested')}/raw"
    write_raw_folders(ingest_quotes(t.quotes_numeric, t.index_catalog), root)
    return read_raw_folders(spark, root)


def write_processed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> str:
    """Run quote processing and write one date-sorted CSV to each ``processed/<series>/``.

    Returns the root folder of the written tree.
    """
    processed = QuoteStudy.from_folder(spark, data_dir).processed
    root = f"{output_dir or new_work_dir(spark, 'bars')}/processed"
    write_series_folders(processed, root)
    return root


def preprocess_quotes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean, de-duplicated, filled and converted bars, written per series and read back."""
    return load_processed(spark, write_processed(spark, data_dir, output_dir))


def load_processed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed folders, then read them back into one typed table."""
    return load_processed(spark, write_processed(spark, data_dir))
