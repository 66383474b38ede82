"""Canonical column names and schemas shared by all operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The five daily measures of a bar, in canonical order.
MEASURES = ("open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")

# Order of the scaled feature array used by the forecasting models.
FEATURE_ORDER = ("close", "high", "low", "open", "volume")

# Currency-rate columns, matched by name to the price they convert.
RATE_FOR_PRICE = {
    "open": "rate_open",
    "high": "rate_high",
    "low": "rate_low",
    "close": "rate_close",
}
RATES = tuple(RATE_FOR_PRICE.values())

BARS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

QUOTE_ROWS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("dialect", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

# The study period of the original analysis: 2010-01-01 up to 2023-12-31.
STUDY_START = "2010-01-01"
STUDY_END = "2023-12-31"
