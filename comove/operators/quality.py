"""Data-quality reports on vendor files, catalog coverage and rate coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.functions.parsing import abbreviated_number, is_valid_number, iso_date_prefix, strip_space, us_date
from comove.operators.currency import catalog_series
from comove.sources.vendor_rows import is_qualifying_file, series_folder


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _blank(c: str) -> Column:
    col = F.col(c)
    return col.isNull() | (strip_space(col) == "")


def _file_report(rows: DataFrame, dialect: str, date: Column, raw_date: str,
                 incomplete: Column, malformed: Column, high: Column, low: Column,
                 close: Column) -> DataFrame:
    whole_row = F.struct(*[F.col(c) for c in rows.columns])
    return rows.groupBy("file_path").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row).alias("_distinct"),
        _count_if(incomplete).alias("incomplete_rows"),
        F.sum(malformed).cast("long").alias("malformed_values"),
        _count_if(high < low).alias("high_below_low"),
        _count_if(close <= 0).alias("nonpositive_close"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    ).select(
        "file_path",
        F.split("file_path", "/", -1).getItem(1).alias("series"),
        F.lit(dialect).alias("dialect"),
        (~is_qualifying_file()).alias("ignored"),
        "file_modified",
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "incomplete_rows",
        "malformed_values",
        "high_below_low",
        "nonpositive_close",
        "first_date",
        "last_date",
    )


def validate_quote_files(numeric_rows: DataFrame, text_rows: DataFrame) -> DataFrame:
    """One line per vendor file: size, date range and counts of problem rows.

    Files that processing ignores are listed with ``ignored = true``.  NULL and
    NaN count as blank; ``malformed_values`` counts non-blank values that cannot
    be read.
    """
    n_measures = ("open", "high", "low", "close", "volume")
    n_date = iso_date_prefix("quote_date")
    n_incomplete = n_date.isNull()
    for c in n_measures:
        n_incomplete = n_incomplete | ~is_valid_number(c)
    n_malformed = F.when(~_blank("quote_date") & n_date.isNull(), 1).otherwise(0)
    valid = {c: F.when(is_valid_number(c), F.col(c)) for c in ("high", "low", "close")}
    numeric = _file_report(
        numeric_rows, "numeric", n_date, "quote_date", n_incomplete, n_malformed,
        valid["high"], valid["low"], valid["close"],
    )

    t_numbers = {"open": "open", "high": "high", "low": "low", "close": "price", "volume": "vol"}
    t_date = us_date("date_text")
    parsed = {m: abbreviated_number(src) for m, src in t_numbers.items()}
    t_incomplete = t_date.isNull()
    for m in t_numbers:
        t_incomplete = t_incomplete | parsed[m].isNull()
    t_malformed = F.when(~_blank("date_text") & t_date.isNull(), 1).otherwise(0)
    for m, src in t_numbers.items():
        t_malformed = t_malformed + F.when(~_blank(src) & parsed[m].isNull(), 1).otherwise(0)
    text = _file_report(
        text_rows, "text", t_date, "date_text", t_incomplete, t_malformed,
        parsed["high"], parsed["low"], parsed["close"],
    )
    return numeric.unionByName(text)


def raw_folders(numeric_rows: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Series folders with the number of qualifying files in each."""
    paths = numeric_rows.select("file_path").unionByName(text_rows.select("file_path"))
    return (
        paths.where(is_qualifying_file())
        .groupBy(series_folder().alias("series"))
        .agg(F.count_distinct("file_path").alias("files"))
    )


def catalog_coverage(catalog: DataFrame, numeric_rows: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Catalog tickers matched to raw series folders.

    ``status`` is 'ok' (catalog row with a folder), 'no_files' (no folder) or
    'no_catalog' (folder without a catalog row).  Matching is exact.
    """
    names = catalog_series(catalog).select("series", "ticker", "market_group", "pair")
    folders = raw_folders(numeric_rows, text_rows)
    joined = names.join(folders, "series", "full_outer")
    status = (
        F.when(F.col("ticker").isNull(), "no_catalog")
        .when(F.col("files").isNull(), "no_files")
        .otherwise("ok")
    )
    return joined.select(
        "series",
        "ticker",
        "market_group",
        "pair",
        status.alias("status"),
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
    )


def fx_coverage(rate_use: DataFrame) -> DataFrame:
    """Per converted series: filled days, days without a rate and stale-rate days."""
    return rate_use.groupBy("series").agg(
        F.first("pair").alias("pair"),
        F.count(F.lit(1)).alias("days"),
        _count_if(F.col("rate_date").isNull()).alias("days_without_rate"),
        _count_if(F.col("rate_date") < F.col("date")).alias("stale_days"),
        F.first("first_rate_date").alias("first_rate_date"),
    )
