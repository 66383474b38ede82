"""Per-series boosted-tree forecasts: training, scoring and evaluation.

Training is grouped by series (one model per series, each group bounded by the
series' calendar), so thousands of models train in parallel instead of one
MLlib fit after another from the driver.  A model is one row of flat arrays.
Scoring co-groups rows with their model by series and walks the trees with
numpy, so a model's arrays travel once per task rather than once per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from comove.functions.boosting import TreeEnsemble, fit_boosted_trees
from comove.functions.shipping import ship_package, spread_groups
from comove.schemas import FEATURE_ORDER

MODEL_SCHEMA = (
    "series string, n_train long, num_trees int, max_depth int, train_rmse double, train_r2 double, "
    "feature array<int>, threshold array<double>, value array<double>, weight array<double>"
)
MODEL_COLUMNS = ("feature", "threshold", "value", "weight")


def _r2(label: np.ndarray, pred: np.ndarray) -> float | None:
    denom = float(np.sum((label - label.mean()) ** 2))
    return None if denom == 0 else 1.0 - float(np.sum((label - pred) ** 2)) / denom


def _train_group(n_trees: int, max_depth: int, features: str, label: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([np.asarray(v, dtype=float) for v in pdf[features]])
        y = pdf[label].to_numpy(dtype=float)
        model = fit_boosted_trees(x, y, n_trees=n_trees, max_depth=max_depth)
        fitted = model.predict(x)
        return pd.DataFrame(
            [
                {
                    "series": pdf["series"].iloc[0],
                    "n_train": len(y),
                    "num_trees": model.n_trees,
                    "max_depth": model.max_depth,
                    "train_rmse": float(np.sqrt(np.mean((y - fitted) ** 2))),
                    "train_r2": _r2(y, fitted),
                    "feature": model.feature.ravel().astype(np.int32).tolist(),
                    "threshold": model.threshold.ravel().tolist(),
                    "value": model.value.ravel().tolist(),
                    "weight": model.weight.tolist(),
                }
            ]
        )

    return run


def fit_series_models(train_rows: DataFrame, features: str = "lag_3", label: str = "label",
                      n_trees: int = 50, max_depth: int = 5) -> DataFrame:
    """One boosted-tree model per series, trained on that series' rows."""
    ship_package()
    rows = spread_groups(train_rows.select("series", features, label), ("series",))
    return rows.groupBy("series").applyInPandas(_train_group(n_trees, max_depth, features, label), MODEL_SCHEMA)


def _ensemble(model: pd.Series) -> TreeEnsemble:
    depth = int(model["max_depth"])
    n_trees = int(model["num_trees"])
    nodes = 2 ** (depth + 1) - 1
    return TreeEnsemble(
        depth,
        np.asarray(model["feature"], dtype=np.int64).reshape(n_trees, nodes),
        np.asarray(model["threshold"], dtype=float).reshape(n_trees, nodes),
        np.asarray(model["value"], dtype=float).reshape(n_trees, nodes),
        np.asarray(model["weight"], dtype=float),
    )


def _score_group(features: str, columns: list[str]):
    def run(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        out = rows[columns].copy()
        if len(rows) == 0 or len(model) == 0:
            out["prediction"] = pd.Series(dtype=float)
            return out.iloc[0:0]
        x = np.stack([np.asarray(v, dtype=float) for v in rows[features]])
        out["prediction"] = _ensemble(model.iloc[0]).predict(x)
        return out

    return run


def score(rows: DataFrame, models: DataFrame, keys: tuple[str, ...] = ("series",),
          features: str = "lag_3") -> DataFrame:
    """Add ``prediction`` to ``rows`` from the model with the same ``keys`` (one model each).

    Rows and models are co-grouped: a task receives one key's rows and its
    single model row and walks the trees with numpy, so the model arrays are
    never copied onto every row.  Rows without a model are dropped; the feature
    column is not returned.
    """
    ship_package()
    columns = [c for c in rows.columns if c != features]
    schema = StructType([f for f in rows.schema.fields if f.name != features] + [StructField("prediction", DoubleType())])
    model_rows = models.select(*keys, "num_trees", "max_depth", *MODEL_COLUMNS)
    left = spread_groups(rows, keys).groupBy(*keys)
    right = spread_groups(model_rows, keys).groupBy(*keys)
    return left.cogroup(right).applyInPandas(_score_group(features, columns), schema)


def evaluate_pairs(rows: DataFrame, models: DataFrame, pairs: DataFrame) -> DataFrame:
    """Metrics of one series' model on another series' rows, for every pair.

    ``pairs`` has model_series and eval_series, each pair once.  A group is one pair,
    so a model that is wanted for many series is spread over many tasks.
    Pairs without a model or without rows are left out.
    """
    keys = ("model_series", "eval_series")
    wanted = rows.select(F.col("series").alias("eval_series"), "label", "lag_3").join(pairs, "eval_series")
    copies = models.withColumnRenamed("series", "model_series").join(pairs, "model_series")
    return regression_metrics(score(wanted, copies, keys), keys)


def regression_metrics(scored: DataFrame, keys: tuple[str, ...], label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Row count, RMSE, MAE and R-squared per key; R-squared NULL for constant labels."""
    err = F.col(label) - F.col(prediction)
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        *keys,
        "n",
        "rmse",
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
    )


def forecast_closes(scaled_bars: DataFrame, models: DataFrame, lag: int = 3) -> DataFrame:
    """Each series' close on the ``lag`` days after its last bar, from its own model.

    The models predict the scaled close from the features of ``lag`` days before, so the last
    ``lag`` days of ``scaled_bars`` give one forecast each.  Days with an incomplete bar and
    series without a model give none.
    """
    w = Window.partitionBy("series")
    last = F.max("date").over(w)
    recent = scaled_bars.select(
        "series",
        (F.datediff("date", last) + lag).alias("horizon"),
        F.date_add("date", lag).alias("date"),
        F.max(F.struct("date", "close")).over(w)["close"].alias("last_close"),
        F.min("close").over(w).alias("_lo"),
        F.max("close").over(w).alias("_hi"),
        F.array(*[F.col(f"scaled_{m}") for m in FEATURE_ORDER]).alias("features"),
    ).where((F.col("horizon") >= 1) & ~F.exists("features", lambda v: v.isNull()))
    forecast = F.col("_lo") + F.col("prediction") * (F.col("_hi") - F.col("_lo"))
    return score(recent, models, features="features").select(
        "series", "horizon", "date", "last_close", F.col("prediction").alias("forecast_scaled"), forecast.alias("forecast_close")
    )
