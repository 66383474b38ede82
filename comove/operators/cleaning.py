"""Cleaning and resolution of vendor deliveries.

A series folder may hold several files with overlapping dates: later files repeat
recent days, correct some values and add late rows.  These operators keep only
complete rows, resolve each ``(series, date)`` to the row of the most recently
received file, list revisions between deliveries, give point-in-time views and
set aside every dropped row with a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.functions.parsing import abbreviated_number, is_valid_number, strip_space
from comove.schemas import MEASURES
from comove.sources.vendor_rows import (
    is_qualifying_file,
    iso_date_prefix,
    series_folder,
    us_date,
)

QUOTE_COLUMNS = ("series", "date") + MEASURES + ("source_file", "source_modified")


def is_complete(*columns: str) -> Column:
    """True when every named column is neither NULL nor NaN."""
    cond = F.lit(True)
    for c in columns:
        present = F.col(c).isNotNull() if c == "date" else is_valid_number(c)
        cond = cond & present
    return cond


def clean_quotes(raw_tree: DataFrame) -> DataFrame:
    """Rows of the canonical raw table whose date and five measures are all present.

    Repeats and rows of the same date from several files all stay; values are
    not range-checked.
    """
    return raw_tree.where(is_complete("date", *MEASURES))


def _latest_delivery() -> Column:
    # Ordering key of a delivery: received time, then file path; the measures
    # make the choice deterministic when one file holds two rows for a date.
    return F.struct(
        F.col("file_modified"),
        F.col("file_path"),
        *[F.col(m) for m in MEASURES],
    )


def dedup_quotes(clean: DataFrame) -> DataFrame:
    """One current quote per series and date: the latest received file wins.

    Ties on ``file_modified`` go to the greatest ``file_path``.  The reduction is
    a ``max`` over a struct, so Spark pre-aggregates before the shuffle and a
    series with many refresh files is spread over tasks by ``(series, date)``.
    """
    win = clean.groupBy("series", "date").agg(F.max(_latest_delivery()).alias("w"))
    return win.select(
        "series",
        "date",
        *[F.col(f"w.{m}").alias(m) for m in MEASURES],
        F.col("w.file_path").alias("source_file"),
        F.col("w.file_modified").alias("source_modified"),
    )


def quotes_as_of(clean: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Point-in-time quotes using only files received at or before ``as_of``.

    The bound is on ``file_modified`` (same wall clock, no time zone), so the
    filter reaches the Parquet scan.
    """
    bound = F.lit(str(as_of)).cast("timestamp_ntz")
    return dedup_quotes(clean.where(F.col("file_modified") <= bound))


def deliveries_by_date(clean: DataFrame) -> DataFrame:
    """Per series and date: clean rows, files, distinct value tuples, earliest and current delivery.

    The distinct values of a date are few, so they are gathered as sets, which Spark
    builds before the shuffle; two distinct counts would triple every row instead.
    """
    earliest = F.struct(F.col("file_modified"), F.col("file_path"), F.col("close"))
    # Adding 0.0 makes -0.0 equal to 0.0 in a set.
    values = F.struct(*[(F.col(m) + 0.0).alias(m) for m in MEASURES])
    return clean.groupBy("series", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("file_path")).cast("long").alias("n_files"),
        F.size(F.collect_set(values)).cast("long").alias("n_versions"),
        F.min(earliest).alias("first"),
        F.max(_latest_delivery()).alias("current"),
    )


IS_REVISED = "n_files > 1 AND n_versions > 1"


def revision_log(clean: DataFrame) -> DataFrame:
    """Series and dates whose clean rows disagree between deliveries.

    ``n_files`` counts files with a clean row, ``n_versions`` distinct value
    tuples; ``first_close`` comes from the earliest file and ``current_close``
    is the close that :func:`dedup_quotes` keeps.  With at least two files and
    two versions, some pair of rows from different files always disagrees.
    """
    return deliveries_by_date(clean).where(IS_REVISED).select(
        "series",
        "date",
        "n_files",
        "n_versions",
        F.col("first.close").alias("first_close"),
        F.col("current.close").alias("current_close"),
    )


def _blank_text(c: str) -> Column:
    col = F.col(c)
    return col.isNull() | (strip_space(col) == "")


def quarantine_bad_rows(numeric_rows: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Every qualifying raw row that cleaning drops, with the first failing reason.

    Reasons, checked in order: ``bad_date`` (blank or unreadable date),
    ``missing_value`` (a measure NULL, NaN or blank) and ``bad_number`` (a
    non-blank number that cannot be read).  Kept plus quarantined rows equal the
    qualifying input.
    """
    numeric_measures = ("open", "high", "low", "close", "volume")
    numeric_missing = F.lit(False)
    for c in numeric_measures:
        numeric_missing = numeric_missing | ~is_valid_number(c)
    numeric = numeric_rows.where(is_qualifying_file()).select(
        "file_path",
        series_folder().alias("series"),
        F.lit("numeric").alias("dialect"),
        F.col("quote_date").alias("raw_date"),
        F.when(iso_date_prefix("quote_date").isNull(), "bad_date")
        .when(numeric_missing, "missing_value")
        .alias("reason"),
    )

    text_measures = ("open", "high", "low", "price", "vol")
    text_missing = F.lit(False)
    text_bad = F.lit(False)
    for c in text_measures:
        text_missing = text_missing | _blank_text(c)
        text_bad = text_bad | (~_blank_text(c) & abbreviated_number(c).isNull())
    text = text_rows.where(is_qualifying_file()).select(
        "file_path",
        series_folder().alias("series"),
        F.lit("text").alias("dialect"),
        F.col("date_text").alias("raw_date"),
        F.when(us_date("date_text").isNull(), "bad_date")
        .when(text_missing, "missing_value")
        .when(text_bad, "bad_number")
        .alias("reason"),
    )
    return numeric.unionByName(text).where(F.col("reason").isNotNull())
