"""Vendor CSV files on disk, read by each file's own header.

The two dialects name their columns differently, some files decorate the names with
a ticker (``('Close', '^X')``), and the column order varies.  Lines are therefore
split into cells first and each cell is looked up by its name in the header of
its own file.  The result has the columns that :mod:`comove.sources.vendor_rows` scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.operators.cleaning import clean_quotes
from comove.schemas import MEASURES
from comove.sources.csv_folders import decode_path
from comove.sources.vendor_rows import scan_raw_tree

# Header names of each dialect and the columns they become.
NUMERIC_HEADER = {
    "Date": "quote_date",
    "Adj Close": "adj_close",
    "Close": "close",
    "High": "high",
    "Low": "low",
    "Open": "open",
    "Volume": "volume",
}
TEXT_HEADER = {
    "Date": "date_text",
    "Price": "price",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Vol.": "vol",
    "Change %": "change_pct",
}
# A cell behind its comma: in quotes, where a doubled quote stands for one, or plain.
CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
DECORATED_NAME = r"^\(\s*'([^']*)'"


def _cells(line: str) -> Column:
    """All cells of a CSV line, however many; NULL for an empty one."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(CELL), 1)
    inner = lambda cell: F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.transform(cells, lambda cell: F.when(cell.startswith('"'), inner(cell)).otherwise(F.nullif(cell, F.lit(""))))


def _column_name(cell: Column) -> Column:
    decorated = F.regexp_extract(cell, DECORATED_NAME, 1)
    return F.when(decorated != "", decorated).otherwise(F.trim(cell))


def _named(rows: DataFrame, header: dict[str, str]) -> DataFrame:
    """The rows of files whose header has every name of ``header``, with a column for each."""
    names = F.array(*[F.lit(name) for name in header])
    known = rows.where(F.size(F.array_except(names, "header")) == 0)
    values = [
        F.get("cells", (F.array_position("header", name) - 1).cast("int")).alias(column)
        for name, column in header.items()
    ]
    return known.select("file_path", "file_modified", *values)


def read_vendor_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All vendor CSV files below ``root`` as numeric-dialect and text-dialect rows.

    ``file_path`` is relative to ``root``.  A line is a header when one of its cells
    is named ``Date``.  Files without the full header of a dialect are left out.
    """
    # The parts of the path below root, however the file system writes root itself.
    path = decode_path(F.col("_metadata.file_path"))
    folder = root.rstrip("/").rsplit("/", 1)[-1]
    lines = spark.read.option("recursiveFileLookup", True).text(root).select(
        F.element_at(F.split(path, f"/\\Q{folder}\\E/", 2), 2).alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
        _cells("value").alias("cells"),
    )
    named = lines.withColumn("header", F.transform("cells", _column_name))
    is_header = F.coalesce(F.array_contains("header", "Date"), F.lit(False))
    headers = named.where(is_header).groupBy("file_path").agg(F.min("header").alias("header"))
    rows = named.where(~is_header).drop("header").join(headers, "file_path")
    numeric, text = _named(rows, NUMERIC_HEADER), _named(rows, TEXT_HEADER)
    prices = [c for c in NUMERIC_HEADER.values() if c != "quote_date"]
    return numeric.withColumns({c: F.col(c).try_cast("double") for c in prices}), text


def read_clean_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Complete typed quotes of all vendor CSV files below ``root``, repeats kept."""
    return clean_quotes(scan_raw_tree(*read_vendor_files(spark, root))).select(
        "series", "dialect", "file_path", "date", *MEASURES
    )
