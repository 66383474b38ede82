"""Calendar operators: date bounds, daily filling, gaps and calendar features.

Windows here are partitioned by series.  They run after de-duplication, when a
series holds at most one row per calendar day, so the largest window partition
is bounded by the length of the date range, however many files a series has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.schemas import MEASURES


def date_bounds(clean: DataFrame, key: str = "series") -> DataFrame:
    """First and last date, distinct dates and row count per series."""
    return clean.groupBy(key).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_dates"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def forward_fill(
    bars: DataFrame,
    key: str = "series",
    measures: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """Put each series on a daily calendar, carrying the last row forward.

    ``bars`` must hold one row per key and date.  Every day from the key's
    first to last date gets the measures of the latest row on or before it;
    ``is_filled`` marks days that had no row.  The calendar is generated from
    each row up to the day before the next row, so no join is needed.
    """
    w = Window.partitionBy(key).orderBy("date")
    nxt = F.lead("date").over(w)
    spans = bars.select(
        key,
        F.col("date").alias("_from"),
        F.coalesce(F.date_sub(nxt, 1), F.col("date")).alias("_to"),
        *measures,
    )
    days = spans.select(
        key,
        F.explode(F.sequence("_from", "_to")).alias("date"),
        "_from",
        *measures,
    )
    return days.select(
        key,
        "date",
        *measures,
        (F.col("date") != F.col("_from")).alias("is_filled"),
    )


def calendar_gaps(bars: DataFrame, key: str = "series") -> DataFrame:
    """Maximal runs of calendar days without a row, strictly inside each series."""
    w = Window.partitionBy(key).orderBy("date")
    nxt = bars.select(key, "date", F.lead("date").over(w).alias("_next"))
    return nxt.where(F.datediff("_next", "date") > 1).select(
        key,
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "date") - 1).cast("int").alias("days"),
    )


def calendar_features(bars: DataFrame, key: str = "series") -> DataFrame:
    """Year, month and day of week (Sunday = 1 ... Saturday = 7) of each row."""
    return bars.select(
        key,
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.dayofweek("date").cast("int").alias("day_of_week"),
    )


def first_rows(bars: DataFrame, n: int = 5, key: str = "series") -> DataFrame:
    """The ``n`` earliest rows of each series, numbered from 1 in ``pos``."""
    w = Window.partitionBy(key).orderBy("date")
    ranked = bars.withColumn("pos", F.row_number().over(w))
    return ranked.where(F.col("pos") <= n).select(key, F.col("pos").cast("int"), *[c for c in bars.columns if c != key])


def resample_bars(bars: DataFrame, key: str = "series") -> DataFrame:
    """Weekly (from Monday) and monthly bars of the trading days in ``bars``, with returns.

    Days on which a price is NULL don't count.  ``ret`` compares a close with that of the row
    before, however long ago; NULL where there is none or it is 0.  A series' rows are
    aggregated before they are shuffled.
    """
    prices = ("open", "high", "low", "close")
    days = bars.where(" AND ".join(f"{p} IS NOT NULL" for p in prices))
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in ("week", "month")]
    periods = days.select(key, "date", *MEASURES, F.inline(F.array(*starts)))
    merged = periods.groupBy(key, "period", "period_start").agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"), F.sum("volume").alias("volume"), F.count("*").cast("int").alias("n_days"),
    )
    before = F.lag("close").over(Window.partitionBy(key, "period").orderBy("period_start"))
    return merged.withColumn("ret", F.try_divide("close", before) - 1)
