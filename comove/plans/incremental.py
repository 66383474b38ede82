"""Incremental quote processing: new vendor files update only the series they touch.

State lives in one folder (on storage every executor can reach).  Every run writes
below ``run=<name>`` in each of these tables and never touches an earlier run's files:

* ``kept/``        winning clean row per series and date, of the series the run changed
* ``processed/``   processed bars of those series
* ``deliveries/``  the deliveries the run applied
* ``changed/``     the series the run changed
* ``commits/``     the run's name, written last as one small file

Only runs named in ``commits/`` count, and the latest of them that changed a series
holds that series' rows.  A run stopped at any point therefore leaves the earlier
state as it was and can simply be started again.

Runs are merged like the levels of a log-structured store: whenever ``FAN_IN`` runs of a level
stand at the end, one run of the next level takes over their current rows, and its commit
names them as replaced.  So a read opens a number of runs that grows with the logarithm of
all runs, and every row is rewritten once a level.  Replaced files stay until you remove them.

A delivery is a ``(file_path, file_modified)`` pair: files never change once
received, and a file re-sent under the same name with a new received time is
a new delivery.  A run reads the input rows of deliveries not applied yet, merges
their clean rows with the stored kept rows of the affected series and recomputes
those series (fill and currency conversion).  One run at a time may work on a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.operators.calendar import forward_fill
from comove.operators.cleaning import clean_quotes, dedup_quotes
from comove.operators.currency import convert_currency
from comove.schemas import MEASURES
from comove.sources.storage import folder_exists
from comove.sources.tables import QuoteTables
from comove.sources.vendor_rows import scan_raw_tree

KEPT_COLUMNS = ("series", "date", *MEASURES, "file_path", "file_modified")
DELIVERY = ("file_path", "file_modified")
# Runs of a level that are merged into one of the next.
FAN_IN = 8
BARS_SCHEMA = "series string, date date, " + ", ".join(f"{m} double" for m in MEASURES)
STATE_SCHEMAS = {
    "kept": BARS_SCHEMA + ", file_path string, file_modified timestamp_ntz",
    "processed": BARS_SCHEMA,
    "deliveries": "file_path string, file_modified timestamp_ntz",
    "changed": "series string",
}


class IncrementalQuoteProcessor:
    """Apply vendor files to a processed-bars state folder, run after run."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def _commits(self) -> list[tuple[str, int, list[str]]]:
        """Finished runs that no later one replaces, oldest first: name, level, runs it replaced."""
        path = f"{self.state_dir}/commits"
        if not folder_exists(self.spark, path):
            return []
        rows = self.spark.read.schema("run string, level int, replaced array<string>").parquet(path).collect()
        replaced = {run for row in rows for run in row.replaced or ()}
        return sorted((row.run, row.level or 0, row.replaced or []) for row in rows if row.run not in replaced)

    def _runs(self) -> list[str]:
        """Names of the runs that hold the state, oldest first."""
        return [run for run, _, _ in self._commits()]

    def _read(self, table: str) -> DataFrame:
        """A state table's rows of finished runs, with ``run``."""
        schema = f"{STATE_SCHEMAS[table]}, run string"
        runs = self._runs()
        if not runs:
            return self.spark.createDataFrame([], schema)
        # Naming the folders keeps Spark from listing those of replaced runs.
        root = f"{self.state_dir}/{table}"
        return self.spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/run={run}" for run in runs])

    def _write(self, df: DataFrame, table: str, run: str) -> DataFrame:
        path = f"{self.state_dir}/{table}/run={run}"
        df.write.parquet(path)
        return self.spark.read.schema(STATE_SCHEMAS[table]).parquet(path)

    def _current(self, table: str) -> DataFrame:
        """Every series' rows from the last run that changed it."""
        latest = self._read("changed").groupBy("series").agg(F.max("run").alias("run"))
        return self._read(table).join(latest, ["series", "run"], "left_semi").drop("run")

    def kept(self) -> DataFrame:
        """The current winning clean row per series and date."""
        return self._current("kept")

    def processed(self) -> DataFrame:
        """The processed bars of every series applied so far."""
        return self._current("processed")

    def run(self, tables: QuoteTables) -> int:
        """Apply every not-yet-applied delivery of ``tables``; returns their number.

        Rate rows and the catalog are read in full on every run.
        """
        run = self._new_name()
        received = tables.quotes_numeric.select(*DELIVERY).unionByName(tables.quotes_text.select(*DELIVERY))
        done = self._read("deliveries").select(*DELIVERY)
        deliveries = self._write(received.distinct().join(done, list(DELIVERY), "left_anti"), "deliveries", run)
        n_deliveries = deliveries.count()
        if n_deliveries == 0:
            return 0

        numeric = tables.quotes_numeric.join(deliveries, list(DELIVERY), "left_semi")
        text = tables.quotes_text.join(deliveries, list(DELIVERY), "left_semi")
        fresh = dedup_quotes(clean_quotes(scan_raw_tree(numeric, text))).withColumnsRenamed(
            {"source_file": "file_path", "source_modified": "file_modified"}
        ).select(*KEPT_COLUMNS).persist()
        changed = self._write(fresh.select("series").distinct(), "changed", run)
        stored = self.kept().join(changed, "series", "left_semi").select(*KEPT_COLUMNS)
        merged = dedup_quotes(fresh.unionByName(stored)).withColumnsRenamed(
            {"source_file": "file_path", "source_modified": "file_modified"}
        )
        kept = self._write(merged.select(*KEPT_COLUMNS), "kept", run)
        fresh.unpersist()
        bars = forward_fill(kept.select("series", "date", *MEASURES))
        processed = convert_currency(bars, tables.index_catalog, tables.fx_daily)
        self._write(processed.select("series", "date", *MEASURES), "processed", run)
        self._commit(run)
        self._merge_runs()
        return n_deliveries

    def _new_name(self) -> str:
        """A name that sorts after those of all finished runs."""
        last = max((int(run.split("-")[0]) for run in self._runs()), default=-1)
        return f"{last + 1:08d}-{uuid.uuid4().hex}"

    def _commit(self, run: str, level: int = 0, replaced: list[str] | None = None) -> None:
        """Make ``run`` count: one row in one file, which appears whole or not at all."""
        row = self.spark.createDataFrame([(run, level, replaced or [])], "run string, level int, replaced array<string>")
        row.coalesce(1).write.mode("append").parquet(f"{self.state_dir}/commits")

    def _merge_runs(self) -> None:
        """Merge the newest runs while ``FAN_IN`` of one level stand at the end."""
        while True:
            commits = self._commits()
            last = commits[-FAN_IN:]
            if len(last) < FAN_IN or len({level for _, level, _ in last}) > 1:
                return
            old, run = [name for name, _, _ in last], self._new_name()
            of_these = F.col("run").isin(old)
            latest = self._read("changed").where(of_these).groupBy("series").agg(F.max("run").alias("run"))
            for table in ("kept", "processed"):
                current = self._read(table).where(of_these).join(latest, ["series", "run"], "left_semi")
                self._write(current.drop("run"), table, run)
            self._write(latest.select("series"), "changed", run)
            self._write(self._read("deliveries").where(of_these).drop("run"), "deliveries", run)
            self._commit(run, last[0][1] + 1, old)


def replay_deliveries(spark: SparkSession, tables: QuoteTables, state_dir: str, runs: int = 3) -> DataFrame:
    """Apply all files in ``runs`` arrival-ordered runs, as if they had arrived over time.

    Run boundaries are approximate quantiles of ``file_modified`` (only the
    ``runs - 1`` cut points reach the driver).  Returns the processed bars.
    """
    processor = IncrementalQuoteProcessor(spark, state_dir)
    times = tables.quotes_numeric.select("file_path", "file_modified").unionByName(
        tables.quotes_text.select("file_path", "file_modified")
    ).distinct()
    probs = [i / runs for i in range(1, runs)]
    cuts = times.agg(F.percentile_approx("file_modified", probs, 10_000).alias("q")).first()["q"] if probs else []
    bounds = list(cuts or []) + [None]
    for upper in bounds:
        def until(df: DataFrame) -> DataFrame:
            if upper is None:
                return df
            bound = F.lit(upper.isoformat(sep=" ")).cast("timestamp_ntz")
            return df.where(F.col("file_modified") <= bound)

        processor.run(
            QuoteTables(
                quotes_numeric=until(tables.quotes_numeric),
                quotes_text=until(tables.quotes_text),
                fx_daily=tables.fx_daily,
                index_catalog=tables.index_catalog,
                panels=tables.panels,
            )
        )
    return processor.processed()
