"""Streaming ingestion of vendor quote files into a current-quote table.

Vendor rows arrive as files.  A Structured Streaming query reads both dialects,
cleans each micro-batch with the same column expressions as the batch
pipeline, reduces it to one candidate per series and date, and appends the
candidates to a sink folder under ``batch=<epoch id>``.  The current quote of a
key is the candidate of the latest received file over all batches, so:

* the result does not depend on the order in which files arrive (a late file
  with an older ``file_modified`` never replaces a newer file's row);
* a micro-batch that is replayed after a failure overwrites its own
  ``batch=<epoch id>`` folder, and the checkpoint makes a restart resume from
  the last committed batch, so nothing is lost or counted twice;
* every so many batches, the current quotes are written as a snapshot beside the
  batches, so a read takes the last snapshot and the few batches after it.  The folded
  batches stay on disk until you remove them.

No state store is needed: the stream itself is stateless and the upsert is
resolved by the ``max`` over candidates, which Spark pre-aggregates per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comove.operators.cleaning import clean_quotes, dedup_quotes
from comove.schemas import MEASURES
from comove.sources.storage import folder_exists, subfolders
from comove.sources.vendor_rows import scan_raw_tree

CURRENT_COLUMNS = ("series", "date", *MEASURES, "source_file", "source_modified")
SINK_SCHEMA = (
    "series string, date date, "
    + ", ".join(f"{m} double" for m in MEASURES)
    + ", source_file string, source_modified timestamp_ntz, batch long"
)


def _candidates(batch: DataFrame) -> DataFrame:
    """One row per series and date of a micro-batch: its latest delivery."""
    return dedup_quotes(batch)


def _writer(sink_dir: str, snapshot_every: int):
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        (
            _candidates(batch)
            .write.mode("overwrite")
            .parquet(f"{sink_dir}/batch={epoch_id}")
        )
        # A replayed batch holds the same rows, so its finished snapshot stays as it is.
        if (epoch_id + 1) % snapshot_every == 0 and last_snapshot(batch.sparkSession, sink_dir) < epoch_id:
            current = current_quotes(batch.sparkSession, sink_dir)
            current.write.mode("overwrite").parquet(_snapshot_path(sink_dir, epoch_id))

    return write_batch


def _snapshot_path(sink_dir: str, epoch_id: int) -> str:
    # Spark skips names that begin with an underscore when it reads the sink.
    return f"{sink_dir}/_snapshots/upto={epoch_id}"


def last_snapshot(spark: SparkSession, sink_dir: str) -> int:
    """The last batch that a finished snapshot includes; -1 without one."""
    folders = [f for f in subfolders(spark, f"{sink_dir}/_snapshots") if folder_exists(spark, f"{f}/_SUCCESS")]
    return max((int(f.rsplit("=", 1)[1]) for f in folders), default=-1)


def start_quote_stream(
    spark: SparkSession,
    numeric_source: str,
    text_source: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = 20,
) -> StreamingQuery:
    """Start streaming both dialects from file sources into ``sink_dir``.

    ``numeric_source`` and ``text_source`` are Parquet file-source paths (a
    folder or a glob).  With ``available_now`` the query processes what is
    there and stops; otherwise it keeps watching for new files.  Every
    ``snapshot_every`` batches the current quotes are folded into a snapshot.
    """
    numeric_schema = spark.read.parquet(numeric_source).schema
    text_schema = spark.read.parquet(text_source).schema
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    numeric = reader.schema(numeric_schema).parquet(numeric_source)
    text = reader.schema(text_schema).parquet(text_source)
    rows = clean_quotes(scan_raw_tree(numeric, text))
    writer = rows.writeStream.foreachBatch(_writer(sink_dir, snapshot_every)).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_quotes(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current quote per series and date: the last snapshot and the batches after it."""
    if not folder_exists(spark, sink_dir):
        return spark.createDataFrame([], SINK_SCHEMA).drop("batch")
    upto = last_snapshot(spark, sink_dir)
    candidates = spark.read.schema(SINK_SCHEMA).parquet(sink_dir).where(F.col("batch") > upto).drop("batch")
    if upto >= 0:
        candidates = candidates.unionByName(spark.read.parquet(_snapshot_path(sink_dir, upto)))
    latest = candidates.groupBy("series", "date").agg(
        F.max(F.struct("source_modified", "source_file", *MEASURES)).alias("w")
    )
    return latest.select(
        "series",
        "date",
        *[F.col(f"w.{m}").alias(m) for m in MEASURES],
        F.col("w.source_file").alias("source_file"),
        F.col("w.source_modified").alias("source_modified"),
    )
