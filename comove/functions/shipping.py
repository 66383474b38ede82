"""Make this package's code available to Python workers.

Grouped pandas functions are pickled on the driver.  Registering the package for
pickling by value lets executors run them even when the package is not
installed on the worker machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import comove
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_registered = False


def ship_package(spark: SparkSession | None = None) -> None:
    """Pickle functions of this package by value from now on (idempotent)."""
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(comove)
        _registered = True


def spread_groups(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into enough partitions for all cores.

    Grouped pandas functions are CPU-heavy per group while their input is
    small, so adaptive execution would coalesce the shuffle into a few tasks
    and run the groups one after another.  An explicit partition count keeps
    one task per core at least; the following ``groupBy`` on the same keys
    reuses this partitioning without another shuffle.  With just as many partitions as
    other shuffles have, Spark would take an earlier one in its place and coalesce that.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(max(shuffle, 2 * cores) + 1, *keys)


def apply_to_many_groups(df: DataFrame, keys: list[str], fn: Callable[[list[pd.DataFrame]], pd.DataFrame],
                         schema: str, most: int = 64) -> DataFrame:
    """Like ``groupBy(*keys).applyInPandas``, but ``fn`` gets up to ``most`` whole groups at a time.

    For work that costs little more for many groups than for one.  A worker holds no
    more groups than that at once.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups: list[list[pd.DataFrame]] = []
        last = None
        for batch in batches:
            for key, rows in batch.groupby(keys, dropna=False, sort=False):
                key = tuple(None if pd.isna(part) else part for part in key)
                if groups and key == last:
                    groups[-1].append(rows)
                    continue
                if len(groups) == most:
                    yield fn([pd.concat(parts) for parts in groups])
                    groups = []
                groups.append([rows])
                last = key
        if groups:
            yield fn([pd.concat(parts) for parts in groups])

    ship_package()
    return spread_groups(df, keys).sortWithinPartitions(*keys).mapInPandas(run, schema)
