"""Scans of raw vendor quote rows in the two CSV dialects.

Vendor files arrive as ``raw/<series folder>/<file>.csv``; each row carries the
path of the file it came from.  Only files directly inside a series folder with
a name ending in ``.csv`` count.  The numeric dialect holds typed prices; the
text dialect holds strings with thousands separators and abbreviated volumes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.functions.parsing import (
    iso_date_prefix,
    not_nan,
    number_from_text,
    number_text,
    us_date,
)
from comove.schemas import MEASURES

# A qualifying vendor file: exactly one folder below raw/, name ending in .csv.
QUALIFYING_FILE = r"^raw/[^/]+/[^/]+\.csv$"

CANONICAL_COLUMNS = (
    "series",
    "dialect",
    "file_path",
    "file_modified",
    "date",
) + MEASURES


# Text-dialect source columns and the canonical measure each one becomes.
TEXT_NUMBER_COLUMNS = (
    ("open", "open"),
    ("high", "high"),
    ("low", "low"),
    ("price", "close"),
    ("vol", "volume"),
)


def is_qualifying_file(path: Column | str = "file_path") -> Column:
    """True for files directly inside ``raw/<folder>/`` ending in ``.csv``."""
    col = F.col(path) if isinstance(path, str) else path
    # The prefix test is pushed to the Parquet scan; the pattern refines it.
    return col.startswith("raw/") & col.rlike(QUALIFYING_FILE)


def series_folder(path: Column | str = "file_path") -> Column:
    """The second path segment, which names the series, exactly as written."""
    col = F.col(path) if isinstance(path, str) else path
    return F.split(col, "/", -1).getItem(1)


def scan_numeric_quotes(rows: DataFrame) -> DataFrame:
    """Numeric-dialect rows as typed quotes, one output row per qualifying input row.

    The date is the first ten characters of ``quote_date`` read as ``yyyy-MM-dd``;
    prices are copied with NaN turned into NULL; volume becomes a double.
    """
    return rows.where(is_qualifying_file()).select(
        series_folder().alias("series"),
        "file_path",
        "file_modified",
        iso_date_prefix("quote_date").alias("date"),
        not_nan("adj_close").alias("adj_close"),
        not_nan("close").alias("close"),
        not_nan("high").alias("high"),
        not_nan("low").alias("low"),
        not_nan("open").alias("open"),
        F.col("volume").cast("double").alias("volume"),
    )


def scan_text_quotes(rows: DataFrame) -> DataFrame:
    """Text-dialect rows as typed quotes.

    ``date_text`` is read as ``M/d/yyyy``; ``price`` is the close and ``vol`` the
    volume; every number is parsed by :func:`abbreviated_number`.
    """
    # Two projections: the normalised text is computed once per column, which
    # keeps the generated code small and avoids repeating the regex work.
    texts = rows.where(is_qualifying_file()).select(
        series_folder().alias("series"),
        "file_path",
        "file_modified",
        us_date("date_text").alias("date"),
        *[number_text(src).alias(f"_{dst}") for src, dst in TEXT_NUMBER_COLUMNS],
    )
    # Spark moves later filters on plain columns below the parsing and parses once more for
    # them; it leaves those on the columns of an unpacked row where they are.
    numbers = F.struct(*[number_from_text(f"_{dst}").alias(dst) for _, dst in TEXT_NUMBER_COLUMNS])
    return texts.select("series", "file_path", "file_modified", "date", F.inline(F.array(numbers)))


def scan_raw_tree(numeric_rows: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Both dialects in one canonical table, matched by column name.

    Repeats and incomplete rows are kept; ``dialect`` says where a row came from.
    """
    numeric = scan_numeric_quotes(numeric_rows).withColumn("dialect", F.lit("numeric"))
    text = scan_text_quotes(text_rows).withColumn("dialect", F.lit("text"))
    return numeric.select(*CANONICAL_COLUMNS).unionByName(text.select(*CANONICAL_COLUMNS))
