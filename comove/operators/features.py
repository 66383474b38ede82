"""Model inputs: min-max scaling, feature arrays, lagged features and the train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comove.schemas import FEATURE_ORDER, MEASURES

# The study's random seed, used in the reproducible split.
SPLIT_SEED = 42


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; 0.5 for a constant measure; NULL for NULL x."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.5)).otherwise(
        F.try_divide(x - lo, hi - lo)
    )


def min_max_scale(bars: DataFrame, key: str = "series", measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Add ``scaled_<m>`` for each measure, fitted on the key's whole history.

    The minimum and maximum come from an unordered window over the key, so no
    aggregate is joined back; when the input is already partitioned by the key
    (as filled bars are) this adds no shuffle.
    """
    w = Window.partitionBy(key)
    cols = [scaled(F.col(m), F.min(m).over(w), F.max(m).over(w)).alias(f"scaled_{m}") for m in measures]
    return bars.select("*", *cols)


def min_max_scale_fitted(bars: DataFrame, fit_rows: Column, key: str = "series",
                         measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Like :func:`min_max_scale`, but fitted only on rows where ``fit_rows`` holds.

    Values outside the fitted range scale outside [0, 1].
    """
    w = Window.partitionBy(key)
    cols = []
    for m in measures:
        lo = F.min(F.when(fit_rows, F.col(m))).over(w)
        hi = F.max(F.when(fit_rows, F.col(m))).over(w)
        cols.append(scaled(F.col(m), lo, hi).alias(f"scaled_{m}"))
    return bars.select("*", *cols)


def assemble_features(scaled_bars: DataFrame, key: str = "series", keep: tuple[str, ...] = ()) -> DataFrame:
    """Pack the five scaled measures into ``features`` in a fixed order, by name; ``keep`` names columns to carry."""
    return scaled_bars.select(
        key,
        "date",
        F.array(*[F.col(f"scaled_{m}") for m in FEATURE_ORDER]).alias("features"),
        *keep,
    )


def _has_null(arr: Column) -> Column:
    return arr.isNull() | F.exists(arr, lambda v: v.isNull())


def lag_features(features: DataFrame, key: str = "series", lags: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label (scaled close) with the feature arrays of the previous ``lags`` rows.

    Rows without a ``lags``-th previous row, or with a NULL label or lag
    element, are dropped.  Calendar features are added as model inputs; ``keep``
    names further columns to carry.
    """
    w = Window.partitionBy(key).orderBy("date")
    lagged = features.select(
        key,
        "date",
        F.col("features")[0].alias("label"),
        *[F.lag("features", k).over(w).alias(f"lag_{k}") for k in range(1, lags + 1)],
        *keep,
    )
    complete = F.col("label").isNotNull()
    for k in range(1, lags + 1):
        complete = complete & ~_has_null(F.col(f"lag_{k}"))
    return lagged.where(complete).select(
        "*",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.dayofweek("date").cast("int").alias("day_of_week"),
    )


def split_hash(key: str = "series", seed: int = SPLIT_SEED) -> Column:
    """First eight hex digits of ``md5('<seed>|<key>|<yyyy-MM-dd>')`` as an integer."""
    text = F.concat(F.lit(f"{seed}|"), F.col(key), F.lit("|"), F.date_format("date", "yyyy-MM-dd"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def train_test_split(rows: DataFrame, key: str = "series", test_fraction: float = 0.2,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` = 'test' for about ``test_fraction`` of rows, else 'train'.

    The split of a row depends only on its key, date and the seed, never on
    other rows, partitioning or order.
    """
    threshold = test_fraction * 2**32
    return rows.withColumn("split", F.when(split_hash(key, seed) < threshold, "test").otherwise("train"))


def chronological_split(rows: DataFrame, key: str = "series", train_fraction: float = 0.8) -> DataFrame:
    """Add ``split``: the first ``floor(train_fraction * count)`` dates of a key train."""
    order = Window.partitionBy(key).orderBy("date")
    whole = Window.partitionBy(key)
    n_train = F.floor(F.count(F.lit(1)).over(whole) * train_fraction)
    return rows.withColumn(
        "split", F.when(F.row_number().over(order) <= n_train, "train").otherwise("test")
    )


def to_ml_vector(df: DataFrame, column: str = "features") -> DataFrame:
    """Convert an array feature column to an MLlib vector, at the MLlib boundary only."""
    from pyspark.ml.functions import array_to_vector

    return df.withColumn(column, array_to_vector(column))


def unpack_vector(df: DataFrame, column: str, names: tuple[str, ...]) -> DataFrame:
    """Element ``i`` of a vector or array column as its own double column, in the JVM.

    Sparse vectors give their real values (zeros included), never NULL.
    """
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql.types import ArrayType

    values = F.col(column) if isinstance(df.schema[column].dataType, ArrayType) else vector_to_array(column)
    return df.select("*", *[values[i].alias(n) for i, n in enumerate(names)])
