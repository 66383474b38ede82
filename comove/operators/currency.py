"""Exchange-rate calendars and currency conversion of local index levels.

Rates are daily per currency pair.  A price on day ``d`` is converted with the
pair's latest valid rate on or before ``d`` (a backward as-of join).  The rate
calendar has one row per pair and day, so its size is pairs x days and does not
grow with the number of series; it is joined to the bars by ``(pair, date)``
as a broadcast after a size check, which also keeps a popular pair from
becoming one hot shuffle key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.parsing import is_valid_number, series_slug
from comove.operators.joins import broadcast_if_small
from comove.schemas import MEASURES, RATE_FOR_PRICE, RATES, STUDY_END


def daily_rates(fx: DataFrame) -> DataFrame:
    """One row per pair and calendar date of ``rate_time``.

    Each rate column separately takes the value of the latest row of that day
    with a valid (non-NULL, non-NaN) value in that column.
    """
    day = F.col("rate_time").cast("date")
    aggs = [
        F.max(F.when(is_valid_number(r), F.struct(F.col("rate_time"), F.col(r)))).getField(r).alias(r)
        for r in RATES
    ]
    return fx.groupBy("pair", day.alias("date")).agg(*aggs)


def fx_rate_calendar(fx: DataFrame, through: str | None = STUDY_END) -> DataFrame:
    """A rate for every pair and day, from its first date to ``through`` (None: its own last date).

    Each column is carried forward separately from the latest valid value on or
    before the day; NULL before the first one.  Repeated rows change nothing.
    """
    daily = daily_rates(fx)
    firsts = daily.groupBy("pair").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    end = F.lit(through).cast("date") if through else F.col("_last")
    days = firsts.select(
        "pair",
        F.explode(F.when(F.col("_first") <= end, F.sequence("_first", end))).alias("date"),
    )
    w = Window.partitionBy("pair").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(daily, ["pair", "date"], "left")
    return joined.select(
        "pair",
        "date",
        *[F.last(r, ignorenulls=True).over(w).alias(r) for r in RATES],
    )


def calendar_rows_bound(fx: DataFrame, through: str = STUDY_END) -> int:
    """Upper bound on rate-calendar rows: pairs x days from the first rate to the end.

    One small aggregate over the rate table, which does not grow with the
    number of series.
    """
    day = F.col("rate_time").cast("date")
    row = fx.agg(
        F.count_distinct("pair").alias("pairs"),
        F.min(day).alias("first"),
        F.max(day).alias("last"),
    ).first()
    if row is None or not row["pairs"] or row["first"] is None:
        return 0
    end = max(dt.date.fromisoformat(through), row["last"])
    return int(row["pairs"]) * ((end - row["first"]).days + 1)


def catalog_series(catalog: DataFrame) -> DataFrame:
    """Catalog rows with the series folder name derived from the index name."""
    return catalog.select(
        "ticker",
        "index_name",
        series_slug("index_name").alias("series"),
        "market_group",
        "pair",
    )


def series_pairs(catalog: DataFrame) -> DataFrame:
    """``(series, pair)`` for every catalog series that needs conversion."""
    return (
        catalog_series(catalog)
        .where(F.col("pair").isNotNull())
        .groupBy("series")
        .agg(F.min("pair").alias("pair"))
    )


def convert_currency(
    filled: DataFrame,
    catalog: DataFrame,
    fx: DataFrame,
    keep_unconverted: bool = True,
) -> DataFrame:
    """Multiply each price by its same-named rate: open by rate_open, and so on.

    The pair comes from the catalog row whose series matches; series without a
    pair are kept unchanged when ``keep_unconverted`` and dropped otherwise.
    A rate is the pair's latest valid one on or before the day, whatever the date.
    Volume is never converted.  The result has a ``pair`` column.
    """
    # The last day with a rate comes along with each series, so that no join has the pair
    # alone as its key: a third of all bars may share one.
    last_days = fx.groupBy("pair").agg(F.max(F.col("rate_time").cast("date")).alias("_last_day"))
    pairs = broadcast_if_small(series_pairs(catalog).join(last_days, "pair", "left"), bound=catalog)
    how = "left" if keep_unconverted else "inner"
    bars = filled.join(pairs, "series", how).withColumn("_rate_day", F.least("date", "_last_day"))

    calendar = fx_rate_calendar(fx, through=None).withColumnRenamed("date", "_rate_day")
    bars = bars.join(broadcast_if_small(calendar, known_rows=calendar_rows_bound(fx)), ["pair", "_rate_day"], "left")

    out = []
    for m in MEASURES:
        if m in RATE_FOR_PRICE:
            converted = F.col(m) * F.col(RATE_FOR_PRICE[m])
            out.append(F.when(F.col("pair").isNull(), F.col(m)).otherwise(converted).alias(m))
        else:
            out.append(F.col(m))
    extra = [c for c in filled.columns if c not in ("series", "date") + MEASURES]
    return bars.select("series", "pair", "date", *out, *extra)


def rate_usage(filled: DataFrame, catalog: DataFrame, fx: DataFrame, through: str = STUDY_END) -> DataFrame:
    """Per converted series and day, the date of the close rate it uses (NULL if none).

    This is the close-rate as-of lookup behind conversion, exposed so that gaps
    in rate coverage can be reported.
    """
    daily = daily_rates(fx).where(F.col("rate_close").isNotNull())
    end = F.lit(through).cast("date")
    firsts = daily.groupBy("pair").agg(F.min("date").alias("_first"), F.max("date").alias("_max"))
    days = firsts.select(
        "pair",
        F.explode(F.sequence("_first", F.greatest("_max", end))).alias("date"),
    )
    w = Window.partitionBy("pair").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    rate_day = (
        days.join(daily.select("pair", "date", F.col("date").alias("_rate_date")), ["pair", "date"], "left")
        .select("pair", "date", F.last("_rate_date", ignorenulls=True).over(w).alias("rate_date"))
    )
    bounds = firsts.select(
        "pair",
        F.col("_first").alias("first_rate_date"),
        F.col("_max"),
        F.greatest("_max", end).alias("_end"),
    )
    rows = calendar_rows_bound(fx, through)
    pairs = broadcast_if_small(series_pairs(catalog).join(bounds, "pair", "left"), bound=catalog)
    bars = filled.select("series", "date").join(pairs, "series")
    bars = bars.join(broadcast_if_small(rate_day, known_rows=rows), ["pair", "date"], "left")
    final = F.when(F.col("date") > F.col("_end"), F.col("_max"))
    return bars.select(
        "series",
        "pair",
        "date",
        F.coalesce(F.col("rate_date"), final).alias("rate_date"),
        "first_rate_date",
    )


def sharp_rate_moves(fx: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Days on which a pair's close rate moves by ``threshold`` or more, up or down.

    A day without a valid rate keeps the one before it, so only days with a rate of
    their own can move.  ``rate_change`` is relative to the day before; a pair's
    first rate and a rate after zero have none.
    """
    w = Window.partitionBy("pair").orderBy("date")
    valid = daily_rates(fx.where(F.col("pair").isNotNull())).where(F.col("rate_close").isNotNull())
    moves = valid.select(
        "pair", "date", F.lag("rate_close").over(w).alias("rate_before"), F.col("rate_close").alias("rate_after")
    )
    change = F.try_divide("rate_after", "rate_before") - 1
    return moves.withColumn("rate_change", change).where(F.abs("rate_change") >= threshold)


def devaluation_events(filled: DataFrame, catalog: DataFrame, fx: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Sharp rate moves with what they did to every series converted at that rate.

    ``filled`` holds daily bars in local currency.  A series shows with its return
    on the day before and after conversion; where the close before is 0 both are NULL.
    An event without a series gives one row with NULL series and returns.
    """
    events = sharp_rate_moves(fx, threshold)
    closes = filled.select("series", "date", *MEASURES, F.col("close").alias("local_close"))
    w = Window.partitionBy("series").orderBy("date")
    before = lambda c: F.lag(c).over(w)
    bars = convert_currency(closes, catalog, fx, keep_unconverted=False).select(
        "series",
        "pair",
        "date",
        before("date").alias("_day_before"),
        (F.try_divide("local_close", before("local_close")) - 1).alias("local_return"),
        (F.try_divide("close", before("close")) - 1).alias("converted_return"),
    )
    days = broadcast_if_small(events.select("pair", "date"), known_rows=calendar_rows_bound(fx))
    hits = bars.where(F.col("_day_before") == F.date_sub("date", 1)).join(days, ["pair", "date"], "left_semi")
    return events.join(hits, ["pair", "date"], "left").select(
        "pair", "date", "rate_before", "rate_after", "rate_change", "series", "local_return", "converted_return"
    )
