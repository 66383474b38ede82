"""The descriptive study of every panel, as written tables plus a summary.

The study scales each series, aligns panel members, computes returns, Granger
tests, correlation matrices, trend panels, rolling volatility, EGARCH fits and
DCC forecasts.  Every detail table is written below one report folder; the
returned summary has one row per panel and is computed from the written tables,
so nothing is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.operators import causality as G
from comove.operators import panels as P
from comove.operators import statistics as S
from comove.operators import volatility as VO
from comove.plans.study import QuoteStudy
from comove.schemas import MEASURES
from comove.sources.storage import ensure_checkpoint_dir, new_work_dir


# The tables that the one-row-per-panel overview is computed from.
OVERVIEW_TABLES = ("aligned_dates", "granger", "target_correlation", "rolling_volatility", "egarch", "dcc_forecast")


def write_descriptive_tables(study: QuoteStudy, root: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Compute and write the named tables of the descriptive study (all by default); return them read back."""
    spark = study.tables.quotes_numeric.sparkSession
    ensure_checkpoint_dir(spark)
    returns = study.returns.checkpoint()
    aligned = study.aligned_bars
    pairs = P.target_driver_pairs(returns)
    tables = {
        "aligned_dates": P.align_series(study.members, study.processed, study.tables.panels),
        "returns": returns,
        "granger": G.granger_significance(G.granger_causality(pairs)),
        "target_correlation": S.pair_correlation(pairs, ("panel", "series")),
        "correlation_matrix": S.correlation_matrix(aligned.select("panel", "series", "date", "close")),
        "trend_panels": S.measure_panel(study.aligned_scaled_bars),
        "rolling_volatility": S.rolling_std(aligned, ("panel", "series"), MEASURES, 700),
        "egarch": VO.fit_egarch(returns),
        "dcc_forecast": VO.forecast_dcc(P.prepare_model_returns(returns)),
    }
    out = {}
    for name in names or tables:
        df = tables[name]
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        out[name] = spark.read.parquet(f"{root}/{name}")
    return out


def panel_summary(t: dict[str, DataFrame], members: DataFrame) -> DataFrame:
    """One line per panel from the written study tables."""
    target = members.where("is_target").select("panel", F.col("series").alias("target"), "n_series")
    dates = t["aligned_dates"].groupBy("panel").agg(
        F.count(F.lit(1)).alias("n_dates"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    corr = t["target_correlation"].groupBy("panel").agg(
        F.avg("corr").alias("mean_driver_corr"),
        F.max(F.struct(F.col("corr"), F.col("series"))).alias("_best"),
    )
    into_target = t["granger"].join(target, "panel").where(F.col("effect") == F.col("target"))
    granger = into_target.groupBy("panel").agg(
        F.count_distinct(F.when(F.col("significant"), F.col("cause"))).alias("drivers_granger_causing_target"),
        F.min("p_value").alias("min_granger_p"),
    )
    w = Window.partitionBy("panel").orderBy(F.col("date").desc())
    vol = (
        t["rolling_volatility"].join(target, "panel").where(F.col("series") == F.col("target"))
        .where(F.col("close_vol").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("panel", F.col("close_vol").alias("target_close_vol_700"))
    )
    egarch = t["egarch"].join(target, "panel").where(F.col("series") == F.col("target")).select(
        "panel", F.col("alpha").alias("target_egarch_alpha"), F.col("beta").alias("target_egarch_beta")
    )
    forecast = (
        t["dcc_forecast"].join(target, "panel")
        .where((F.col("horizon") == 1) & (F.col("series_a") != F.col("series_b")))
        .where((F.col("series_a") == F.col("target")) | (F.col("series_b") == F.col("target")))
        .groupBy("panel")
        .agg(F.avg("corr").alias("mean_target_corr_forecast_1d"))
    )
    out = (
        target.join(dates, "panel", "left")
        .join(corr, "panel", "left")
        .join(granger, "panel", "left")
        .join(vol, "panel", "left")
        .join(egarch, "panel", "left")
        .join(forecast, "panel", "left")
    )
    return out.select(
        "panel",
        "target",
        "n_series",
        "n_dates",
        "first_date",
        "last_date",
        "mean_driver_corr",
        F.col("_best.series").alias("best_driver"),
        F.col("_best.corr").alias("best_driver_corr"),
        F.coalesce("drivers_granger_causing_target", F.lit(0)).alias("drivers_granger_causing_target"),
        "min_granger_p",
        "target_close_vol_700",
        "target_egarch_alpha",
        "target_egarch_beta",
        "mean_target_corr_forecast_1d",
    )


def descriptive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole descriptive study; write its tables and return the panel summary."""
    study = QuoteStudy.from_folder(spark, data_dir)
    root = out_dir or new_work_dir(spark, "descriptive")
    tables = write_descriptive_tables(study, root)
    members = study.members.select("panel", "series", "is_target", "n_series")
    members.write.mode("overwrite").parquet(f"{root}/members")
    summary = panel_summary(tables, spark.read.parquet(f"{root}/members"))
    summary.write.mode("overwrite").parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")


def _map_of(rows: DataFrame, keys: DataFrame, value: str, name: str) -> DataFrame:
    """One map per panel from every series in ``keys`` to its ``value`` in ``rows``, NULL where it has none."""
    entries = keys.select("panel", "series").distinct().join(rows.select("panel", "series", value), ["panel", "series"], "left")
    return entries.groupBy("panel").agg(F.map_from_entries(F.collect_list(F.struct("series", value))).alias(name))


def panel_overview(t: dict[str, DataFrame], members: DataFrame) -> DataFrame:
    """One line per panel with aligned dates, from the written study tables.

    The maps hold every remaining driver (``egarch_persistence``: every member), with
    NULL where a statistic or model has no value; so no panel is lost to a failed fit.
    """
    target = members.where("is_target").select("panel", F.col("series").alias("target"))
    drivers = members.where("NOT is_target")
    dates = t["aligned_dates"].groupBy("panel").agg(
        F.count(F.lit(1)).alias("n_dates"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    screen = G.granger_panel_screen(t["granger"]).join(target, "panel").where("effect = target")
    last = t["rolling_volatility"].withColumnRenamed("series", "target").join(
        dates.select("panel", F.col("last_date").alias("date")), ["panel", "date"]
    )
    forecast = (
        t["dcc_forecast"]
        .join(target, "panel")
        .where("horizon = 1 AND series_a <> series_b AND target IN (series_a, series_b)")
        .withColumn("series", F.when(F.col("series_a") == F.col("target"), F.col("series_b")).otherwise(F.col("series_a")))
    )
    out = dates.join(target, "panel").join(
        last.select("panel", "target", F.col("close_vol").alias("target_volatility")), ["panel", "target"], "left"
    )
    for rows, keys, value, name in (
        (t["target_correlation"], drivers, "corr", "driver_corr"),
        (screen.withColumnRenamed("cause", "series"), drivers, "n_significant", "granger_lags"),
        (t["egarch"], members, "beta", "egarch_persistence"),
        (forecast, drivers, "corr", "dcc_corr"),
    ):
        out = out.join(_map_of(rows, keys, value, name), "panel", "left")
    return out.select(
        "panel", "target", "n_dates", "first_date", "last_date",
        "driver_corr", "granger_lags", "target_volatility", "egarch_persistence", "dcc_corr",
    )


def descriptive_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The descriptive study in one row per panel, with the values of every member in maps."""
    study = QuoteStudy.from_folder(spark, data_dir)
    tables = write_descriptive_tables(study, new_work_dir(spark, "overview"), OVERVIEW_TABLES)
    return panel_overview(tables, study.members.select("panel", "series", "is_target").distinct())
