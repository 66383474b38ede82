"""Runnable jobs: each takes a SparkSession and a folder of input tables.

A job reads ``<data_dir>/<table>.parquet`` for the tables it needs and returns
the result as a DataFrame; nothing is collected.  Jobs are thin compositions of
the operators in :mod:`comove.operators`; their docstrings say what the result
means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.functions.parsing import abbreviated_number, quote_date, series_slug
from comove.operators import calendar as C
from comove.operators import causality as G
from comove.operators import comovement as CM
from comove.operators import cleaning as K
from comove.operators import currency as X
from comove.operators import panels as P
from comove.operators import quality as Q
from comove.operators import regression as M
from comove.operators import statistics as S
from comove.operators import transmission as T
from comove.operators import volatility as VO
from comove.plans.study import QuoteStudy
from comove.operators.features import assemble_features as assemble_features_op
from comove.operators.features import chronological_split, min_max_scale_fitted
from comove.operators.features import lag_features as lag_features_op
from comove.operators.features import unpack_vector as unpack_vector_op
from comove.schemas import FEATURE_ORDER, MEASURES
from comove.plans.incremental import replay_deliveries
from comove.sources.storage import ensure_checkpoint_dir, new_work_dir
from comove.streaming.quote_stream import current_quotes as current_quotes_from_sink
from comove.streaming.quote_stream import start_quote_stream
from comove.sources import vendor_rows as V
from comove.sources.tables import load_tables, read_table

# Point in time used by the as-of job: 2024-03-01 00:00:00, wall clock of file_modified.
AS_OF = "2024-03-01 00:00:00"


def _study(spark: SparkSession, data_dir: str) -> QuoteStudy:
    return QuoteStudy.from_folder(spark, data_dir)


# --- reading vendor rows ---------------------------------------------------------

def scan_numeric_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric-dialect vendor rows as typed quotes, series named by the folder."""
    return V.scan_numeric_quotes(read_table(spark, data_dir, "quotes_numeric"))


def scan_text_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-dialect vendor rows with dates, separators and K/M/B volumes parsed."""
    return V.scan_text_quotes(read_table(spark, data_dir, "quotes_text"))


def scan_raw_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dialects as one canonical quote table labelled by series and dialect."""
    return _study(spark, data_dir).raw


def parse_abbreviated_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct number text of the text dialect with its parsed value."""
    rows = read_table(spark, data_dir, "quotes_text")
    texts = rows.select(F.explode(F.array("price", "open", "high", "low", "vol")).alias("raw"))
    distinct = texts.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", abbreviated_number("raw").alias("value"))


def parse_quote_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct vendor date text of either dialect with its calendar date."""
    numeric = read_table(spark, data_dir, "quotes_numeric").select(F.col("quote_date").alias("raw"))
    text = read_table(spark, data_dir, "quotes_text").select(F.col("date_text").alias("raw"))
    distinct = numeric.unionByName(text).where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", quote_date("raw").alias("date"))


def series_slug_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog index's series folder name, derived from its display name."""
    catalog = read_table(spark, data_dir, "index_catalog")
    return catalog.select("ticker", "index_name", series_slug("index_name").alias("series"))


# --- cleaning and delivery resolution --------------------------------------------

def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quotes of both dialects without incomplete rows, all deliveries kept."""
    return _study(spark, data_dir).clean


def dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current quote per series and date, from the latest received file."""
    return _study(spark, data_dir).current


def revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and dates revised between deliveries, with first and current close."""
    return K.revision_log(_study(spark, data_dir).clean)


def quotes_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Quotes as they looked using only files received by ``as_of``."""
    return K.quotes_as_of(_study(spark, data_dir).clean, as_of)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cleaning drops, with the first reason it fails, written to a table of its own."""
    t = load_tables(spark, data_dir)
    path = new_work_dir(spark, "quarantine")
    K.quarantine_bad_rows(t.quotes_numeric, t.quotes_text).write.parquet(path)
    return spark.read.parquet(path)


# --- calendar ---------------------------------------------------------------------

def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last clean date, distinct dates and clean rows per series."""
    return C.date_bounds(_study(spark, data_dir).clean)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current quotes on a daily calendar, last quote carried forward."""
    current = _study(spark, data_dir).current.select("series", "date", *MEASURES)
    return C.forward_fill(current)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of calendar days without a quote inside each series' history."""
    return C.calendar_gaps(_study(spark, data_dir).current)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of week of every processed bar."""
    return C.calendar_features(_study(spark, data_dir).processed)


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` processed bars of every series."""
    return C.first_rows(_study(spark, data_dir).processed, n)


# --- currency -----------------------------------------------------------------------

def fx_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rate for every pair and calendar day, carried forward from the last valid one."""
    return X.fx_rate_calendar(read_table(spark, data_dir, "fx_daily"))


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled local-currency series converted to US dollars with same-day rates."""
    t = load_tables(spark, data_dir)
    study = QuoteStudy(t)
    filled = C.forward_fill(study.current.select("series", "date", *MEASURES)).drop("is_filled")
    return X.convert_currency(filled, t.index_catalog, t.fx_daily, keep_unconverted=False)


def fx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted series, filled days that have no usable exchange rate."""
    t = load_tables(spark, data_dir)
    study = QuoteStudy(t)
    filled = C.forward_fill(study.current.select("series", "date", *MEASURES))
    return Q.fx_coverage(X.rate_usage(filled, t.index_catalog, t.fx_daily))


def rate_devaluation_events(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Days of sharp rate moves, with the returns of the series converted at that rate."""
    t = load_tables(spark, data_dir)
    filled = C.forward_fill(QuoteStudy(t).current.select("series", "date", *MEASURES))
    return X.devaluation_events(filled, t.index_catalog, t.fx_daily, threshold)


# --- processed bars -------------------------------------------------------------

def processed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated, filled and converted daily bars of every series."""
    return _study(spark, data_dir).processed


def series_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns of every series on its own filled calendar."""
    return P.series_returns(_study(spark, data_dir).processed)


# --- panels ---------------------------------------------------------------------------

def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which every remaining member of a panel has a complete bar."""
    study = _study(spark, data_dir)
    return P.align_series(study.members, study.processed, study.tables.panels)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of each panel member over the panel's aligned dates."""
    return _study(spark, data_dir).returns


def prepare_model_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel returns without the first zero, multiplied by 300, for volatility models."""
    return _study(spark, data_dir).model_returns


# --- statistics -----------------------------------------------------------------------

def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of raw and scaled measures per series."""
    scaled = _study(spark, data_dir).scaled
    names = list(MEASURES) + [f"scaled_{m}" for m in MEASURES]
    return S.describe(scaled, ("series",), tuple(names))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation, range and skewness per panel member on aligned dates."""
    rows = _study(spark, data_dir).aligned_bars
    return S.summary_stats(rows, ("panel", "series"), MEASURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric correlation matrix of member closes on each panel's aligned dates."""
    rows = _study(spark, data_dir).aligned_bars.select("panel", "series", "date", "close")
    return S.correlation_matrix(rows)


def target_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each driver's returns with its panel target's."""
    pairs = P.target_driver_pairs(_study(spark, data_dir).returns)
    return S.pair_correlation(pairs, ("panel", "series"))


def lead_lag_correlation(spark: SparkSession, data_dir: str, max_lag: int = 5) -> DataFrame:
    """Target returns against each driver's returns 0..max_lag aligned days earlier."""
    pairs = S.lead_lag_pairs(_study(spark, data_dir).returns, max_lag)
    return S.pair_correlation(pairs, ("panel", "driver", "lag"))


def rolling_correlation(spark: SparkSession, data_dir: str, window: int = 30) -> DataFrame:
    """Trailing correlation of each driver's returns with the target's."""
    pairs = P.target_driver_pairs(_study(spark, data_dir).returns)
    return S.rolling_correlation(pairs, ("panel", "series"), window)


def rolling_volatility(spark: SparkSession, data_dir: str, window: int = 700) -> DataFrame:
    """Trailing standard deviation of each measure of each panel member."""
    rows = _study(spark, data_dir).aligned_bars
    return S.rolling_std(rows, ("panel", "series"), MEASURES, window)


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of each panel member's daily returns."""
    values = _study(spark, data_dir).returns.select("panel", "series", F.col("ret").alias("value"))
    return S.histogram(values, ("panel", "series"), bins)


# Quantile levels reported for risk screening.
RETURN_QUANTILES = {"q01": 0.01, "q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99}


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tail and median quantiles of every series' daily returns."""
    values = P.series_returns(_study(spark, data_dir).processed).select(
        "series", F.col("ret").alias("value")
    )
    return S.quantiles(values, ("series",), RETURN_QUANTILES)


def measure_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All members' raw and scaled values side by side per panel, date and measure."""
    study = _study(spark, data_dir)
    return S.measure_panel(study.aligned_scaled_bars)


# --- quality reports ----------------------------------------------------------------

def validate_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, date range and problem-row counts of every raw vendor file."""
    t = load_tables(spark, data_dir)
    return Q.validate_quote_files(t.quotes_numeric, t.quotes_text)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tickers matched to raw folders, with tickers or folders left unmatched."""
    t = load_tables(spark, data_dir)
    return Q.catalog_coverage(t.index_catalog, t.quotes_numeric, t.quotes_text)


def series_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per series folder: deliveries, drops, revisions, fills, rate gaps."""
    t = load_tables(spark, data_dir)
    study = QuoteStudy(t)
    raw_rows = study.raw.groupBy("series").agg(
        F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("raw_rows")
    )
    by_date = K.deliveries_by_date(study.clean)
    days = F.datediff(F.max("date"), F.min("date")) + 1
    clean = by_date.groupBy("series").agg(
        F.sum("n_rows").alias("clean_rows"),
        F.count(F.lit(1)).alias("dates"),
        F.count_if(F.expr(K.IS_REVISED)).alias("revised_dates"),
        (days - F.count(F.lit(1))).alias("filled_days"),
    )
    fill_rows = C.forward_fill(study.current.select("series", "date", *MEASURES))
    missing = Q.fx_coverage(X.rate_usage(fill_rows, t.index_catalog, t.fx_daily)).select(
        "series", F.col("days_without_rate").alias("missing_rate_days")
    )
    catalog = X.catalog_series(t.index_catalog).select("series").distinct().withColumn("in_catalog", F.lit(True))
    out = (
        raw_rows.join(clean, "series", "left")
        .join(missing, "series", "left")
        .join(catalog, "series", "left")
    )
    return out.select(
        "series",
        "files",
        "raw_rows",
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        F.coalesce("dates", F.lit(0)).cast("long").alias("dates"),
        F.coalesce("revised_dates", F.lit(0)).cast("long").alias("revised_dates"),
        F.coalesce("filled_days", F.lit(0)).cast("long").alias("filled_days"),
        F.coalesce("missing_rate_days", F.lit(0)).cast("long").alias("missing_rate_days"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


# --- causality ----------------------------------------------------------------------

def granger_causality(spark: SparkSession, data_dir: str, max_lag: int = 25) -> DataFrame:
    """Granger tests at lags 1..max_lag in both directions for every target and driver."""
    pairs = P.target_driver_pairs(_study(spark, data_dir).returns)
    return G.granger_causality(pairs, max_lag)


def granger_significance(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Each Granger test marked significant or not at level ``alpha``."""
    return G.granger_significance(granger_causality(spark, data_dir), alpha)


def granger_panel_screen(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Strongest lag, first significant lag and count of significant lags per direction."""
    return G.granger_panel_screen(granger_significance(spark, data_dir, alpha), alpha)


def choose_panel_drivers(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """For every local index, the ``k`` global indices whose past returns predict it best."""
    study = _study(spark, data_dir)
    catalog = X.catalog_series(study.tables.index_catalog).where(F.col("market_group").isin("local", "global"))
    roles = catalog.select("series", (F.col("market_group") == "local").alias("is_target")).distinct()
    return G.best_predictors(P.series_returns(study.processed), roles, roles.count(), k)


def variance_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each panel member's forecast variance comes from shocks in each other one."""
    return G.variance_decomposition(_study(spark, data_dir).model_returns)


def shock_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each panel target does in the days after a driver crashes or surges."""
    study = _study(spark, data_dir)
    return T.shock_responses(study.aligned_bars, study.members)


def cointegration_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each panel target's price level is tied to a driver's in the long run."""
    study = _study(spark, data_dir)
    return T.cointegration_tests(P.target_driver_pairs(study.aligned_bars, "close"), study.members)


def driver_forecast_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each panel's drivers help forecast its target's returns in years not yet seen."""
    study = _study(spark, data_dir)
    return T.driver_forecast_gain(study.model_returns, study.members, study.current)


# --- volatility -----------------------------------------------------------------------

def fit_garch(spark: SparkSession, data_dir: str) -> DataFrame:
    """GARCH(1,1) with constant mean fitted to each panel member's model returns."""
    return VO.fit_garch(_study(spark, data_dir).model_returns)


def fit_egarch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric EGARCH(1,1) fitted to each panel member's rescaled daily returns."""
    return VO.fit_egarch(_study(spark, data_dir).returns)


def garch_variance_at_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional variances of panel members at fixed GARCH(1,1) parameters."""
    return VO.garch_variance_at_params(_study(spark, data_dir).model_returns)


def egarch_variance_at_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log conditional variances of panel members at fixed EGARCH(1,1) parameters."""
    return VO.egarch_variance_at_params(_study(spark, data_dir).model_returns)


def dcc_correlation_at_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-pair correlations at fixed DCC parameters from fixed-parameter GARCH residuals."""
    paths = VO.garch_variance_at_params(_study(spark, data_dir).model_returns, keep_missing=True)
    return VO.dcc_correlation_at_params(paths)


def fit_dcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """DCC correlation model fitted on each panel's GARCH(1,1) margins."""
    return VO.fit_dcc(_study(spark, data_dir).model_returns)


def dcc_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted time-varying correlation of every member pair of every panel."""
    return VO.dcc_correlations(_study(spark, data_dir).model_returns)


def forecast_dcc(spark: SparkSession, data_dir: str, horizon: int = 2) -> DataFrame:
    """Conditional variance, covariance and correlation forecasts per panel."""
    return VO.forecast_dcc(_study(spark, data_dir).model_returns, horizon)


def panel_volatility_regimes(spark: SparkSession, data_dir: str, multiple: float = 2.0) -> DataFrame:
    """Stress dates: a member's fitted variance exceeds ``multiple`` times its long-run level."""
    study = _study(spark, data_dir)
    return VO.stress_periods(study.model_returns, study.members, multiple)


def volatility_transmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether turbulence in one market is followed by turbulence in another, by lags 1 to 25."""
    study = _study(spark, data_dir)
    return T.volatility_transmission(VO.garch_margins(study.model_returns), study.members, study.current)


def garch_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """GARCH loss limits and variance forecasts tested on each member's last fifth of days."""
    return VO.backtest_garch(_study(spark, data_dir).model_returns)


# --- model inputs -----------------------------------------------------------------------

def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure of every processed series scaled to [0, 1] over its whole history."""
    scaled = _study(spark, data_dir).scaled
    return scaled.select("series", "date", *[f"scaled_{m}" for m in FEATURE_ORDER])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five scaled measures of each processed bar as one feature array."""
    return _study(spark, data_dir).features


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled close as label with the feature arrays of the three previous days."""
    return _study(spark, data_dir).training_rows.drop("split")


def unpack_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows' feature arrays as flat columns, such as ``lag_2_low``."""
    rows = _study(spark, data_dir).training_rows.drop("split")
    for lag in ("lag_1", "lag_2", "lag_3"):
        rows = unpack_vector_op(rows, lag, tuple(f"{lag}_{m}" for m in FEATURE_ORDER)).drop(lag)
    return rows


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly bars and returns of every series from its real trading days."""
    return C.resample_bars(_study(spark, data_dir).processed_with_flags.where("NOT is_filled"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible hash-based 80/20 split of every series' training rows."""
    return _study(spark, data_dir).training_rows.select("series", "date", "split")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R-squared per series of a three-day-old close forecast on test rows."""
    test = _study(spark, data_dir).split_rows("test")
    scored = test.select("series", "label", F.col("lag_3")[0].alias("prediction"))
    return M.regression_metrics(scored, ("series",))


# --- boosted-tree forecasts ----------------------------------------------------------------

def _models(spark: SparkSession, study: QuoteStudy, models_dir: str | None) -> DataFrame:
    """The models stored in ``models_dir``, or newly trained ones stored in a new folder."""
    if models_dir is None:
        models_dir = new_work_dir(spark, "models")
        M.fit_series_models(study.split_rows("train")).write.parquet(models_dir)
    return spark.read.parquet(models_dir)


def fit_gbt(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """One boosted-tree model per series on lag-3 features, with its fit on the train rows.

    The models are written to ``models_dir`` (a new folder; by default one below the
    shared folder), from where the scoring jobs can load them.
    """
    models_dir = models_dir or new_work_dir(spark, "models")
    M.fit_series_models(_study(spark, data_dir).split_rows("train")).write.parquet(models_dir)
    return spark.read.parquet(models_dir).select(
        "series", "n_train", "num_trees", "max_depth", "train_rmse", "train_r2"
    )


def predict(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Every series' test rows scored by that series' own model (stored or newly trained)."""
    study = _study(spark, data_dir)
    scored = M.score(study.split_rows("test"), _models(spark, study, models_dir))
    return scored.select("series", "date", "label", "prediction")


def forecast_next_closes(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Every series' close on the three days after its last bar, from its stored or newly trained model."""
    study = _study(spark, data_dir)
    return M.forecast_closes(study.scaled, _models(spark, study, models_dir))


def _driver_target_pairs(study: QuoteStudy) -> DataFrame:
    members = study.members
    targets = members.where("is_target").select("panel", F.col("series").alias("target"))
    drivers = members.where(~F.col("is_target")).select("panel", F.col("series").alias("driver"))
    return drivers.join(targets, "panel")


def cross_series_evaluation(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Each panel driver's model scored on its target's test rows and labels."""
    study = _study(spark, data_dir)
    pairs = _driver_target_pairs(study)
    wanted = pairs.select(F.col("driver").alias("model_series"), F.col("target").alias("eval_series")).distinct()
    metrics = M.evaluate_pairs(study.split_rows("test"), _models(spark, study, models_dir), wanted)
    return pairs.join(
        metrics.withColumnsRenamed({"model_series": "driver", "eval_series": "target"}), ["driver", "target"]
    ).select("panel", "driver", "target", F.col("n").alias("n_test"), "rmse", "mae", "r2")


def predictive_report(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Per model series: scores on its own test rows and on each panel target's test rows."""
    study = _study(spark, data_dir)
    models = _models(spark, study, models_dir)
    own = models.select(F.col("series").alias("model_series"), F.col("series").alias("eval_series"))
    cross = _driver_target_pairs(study).select("driver", "target")
    metrics = M.evaluate_pairs(study.split_rows("test"), models, own.union(cross).distinct())
    return metrics.select("model_series", "eval_series", F.col("n").alias("n_test"), "rmse", "mae", "r2")


def gbt_chronological_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts without look-ahead: scale on and train with each series' earliest 80% of dates."""
    study = _study(spark, data_dir)
    split = chronological_split(study.processed)
    scaled = min_max_scale_fitted(split, F.col("split") == "train")
    rows = lag_features_op(assemble_features_op(scaled, keep=("split",)), keep=("split",))
    ensure_checkpoint_dir(spark)
    models = M.fit_series_models(rows.where(F.col("split") == "train")).checkpoint()
    scored = M.score(rows.where(F.col("split") == "test"), models)
    metrics = M.regression_metrics(scored, ("series",))
    return metrics.join(models.select("series", "n_train"), "series").select(
        "series", "n_train", F.col("n").alias("n_test"), "rmse", "mae", "r2"
    )


# --- incremental and streaming ingestion -------------------------------------------------

def preprocess_quotes_incremental(spark: SparkSession, data_dir: str, runs: int = 3,
                                  state_dir: str | None = None) -> DataFrame:
    """Quote processing applied run by run as files arrive, replayed in arrival order.

    With the ``state_dir`` of an earlier call, only deliveries new since then are processed.
    """
    state = state_dir or new_work_dir(spark, "incremental")
    return replay_deliveries(spark, load_tables(spark, data_dir), state, runs)


def stream_quote_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Vendor rows ingested as a stream into a current-quote table, then read back.

    With the ``state_dir`` of an earlier call, the stream resumes where that one ended.
    """
    root = state_dir or new_work_dir(spark, "stream")
    query = start_quote_stream(
        spark,
        f"{data_dir}/quotes_numeric*.parquet",
        f"{data_dir}/quotes_text*.parquet",
        f"{root}/sink",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return current_quotes_from_sink(spark, f"{root}/sink")


def top_correlated_series(spark: SparkSession, data_dir: str, k: int = 5, min_common: int = 250) -> DataFrame:
    """For every processed series, the ``k`` other series whose returns correlate most with it."""
    study = _study(spark, data_dir)
    returns = P.series_returns(study.processed)
    # The folder count bounds the series count and only reads file paths.
    n_series = Q.raw_folders(study.tables.quotes_numeric, study.tables.quotes_text).count()
    return CM.top_partners(returns.select("series", "date", F.col("ret").alias("value")), n_series, k, min_common)


def market_tree(spark: SparkSession, data_dir: str, min_weeks: int = 52) -> DataFrame:
    """The strongest weekly co-movements that connect all series without loops: blocs and their centres."""
    tables = load_tables(spark, data_dir)
    weekly = resample_bars(spark, data_dir).where("period = 'week'")
    n_series = Q.raw_folders(tables.quotes_numeric, tables.quotes_text).count()
    values = weekly.select("series", F.col("period_start").alias("date"), F.col("ret").alias("value"))
    return CM.strongest_links(values, n_series, min_weeks)
