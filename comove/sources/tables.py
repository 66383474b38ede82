"""Loading the input tables of a quote-processing run from a folder of Parquet files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("quotes_numeric", "quotes_text", "fx_daily", "index_catalog", "panels")


@dataclass(frozen=True)
class QuoteTables:
    """The raw inputs: two vendor dialects, exchange rates, catalog and panels."""

    quotes_numeric: DataFrame
    quotes_text: DataFrame
    fx_daily: DataFrame
    index_catalog: DataFrame
    panels: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Tables whose rows carry per-row parsing work worth spreading over all cores.
ROW_TABLES = ("quotes_numeric", "quotes_text")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than there are cores.

    A single small file (one Parquet row group) is one task, which would run
    all parsing and partial aggregation on one core.  Large inputs already
    have many splits and pass through unchanged, so no shuffle is added there.
    Filters and column pruning still reach the scan below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_small_input(df) if name in ROW_TABLES else df


def load_tables(spark: SparkSession, data_dir: str) -> QuoteTables:
    """Lazily open every input table found as ``<data_dir>/<name>.parquet``."""
    return QuoteTables(**{name: read_table(spark, data_dir, name) for name in TABLE_NAMES})
