"""Incremental runs with an interruption, and streaming ingestion with a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comove.plans import incremental as INC
from comove.plans import reference_sql as R
from comove.sources.tables import QuoteTables, load_tables
from comove.streaming import quote_stream as QS

from .frames import assert_frames_match, duckdb_frame


def _batches(tables: QuoteTables, cuts: list[str]) -> list[QuoteTables]:
    out = []
    lower = None
    for upper in cuts + [None]:
        def pick(df):
            cond = F.lit(True)
            if lower is not None:
                cond = cond & (F.col("file_modified") > F.lit(lower).cast("timestamp_ntz"))
            if upper is not None:
                cond = cond & (F.col("file_modified") <= F.lit(upper).cast("timestamp_ntz"))
            return df.where(cond)

        out.append(QuoteTables(pick(tables.quotes_numeric), pick(tables.quotes_text), tables.fx_daily,
                               tables.index_catalog, tables.panels))
        lower = upper
    return out


class _Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stopped_at", ["changed", "kept", "processed", "commits"])
def test_incremental_runs_with_interruption_equal_one_full_run(spark, sf0001, monkeypatch, stopped_at):
    tables = load_tables(spark, sf0001)
    state = tempfile.mkdtemp(prefix="incremental-")
    processor = INC.IncrementalQuoteProcessor(spark, state)
    first, rest = _batches(tables, ["2024-01-05 00:00:00"])
    assert processor.run(first) > 0
    before = processor.processed().toPandas()

    # Stop the second run while it writes a table: half of the rows are there.
    write = processor._write

    def failing(df, table, run):
        if table == stopped_at:
            write(df.where(F.xxhash64("series") % 2 == 0), table, run)
            raise _Stop("stopped")
        return write(df, table, run)

    def no_commit(run):
        raise _Stop("stopped")

    monkeypatch.setattr(processor, "_write", failing)
    if stopped_at == "commits":
        monkeypatch.setattr(processor, "_commit", no_commit)
    with pytest.raises(_Stop):
        processor.run(rest)
    monkeypatch.undo()
    assert_frames_match(processor.processed().toPandas(), before)

    resumed = INC.IncrementalQuoteProcessor(spark, state)
    assert resumed.run(rest) > 0
    assert resumed.run(tables) == 0
    assert_frames_match(resumed.processed().toPandas(), duckdb_frame(R.PREPROCESS_QUOTES_SQL, sf0001))


def test_untouched_series_keep_their_rows(spark, sf0001):
    tables = load_tables(spark, sf0001)
    state = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    processor = INC.IncrementalQuoteProcessor(spark, state)
    first, rest = _batches(tables, ["2024-01-05 00:00:00"])
    processor.run(first)
    before = processor.processed().toPandas()
    touched = {r[0] for r in rest.quotes_numeric.select(F.split("file_path", "/")[1]).distinct().collect()}
    touched |= {r[0] for r in rest.quotes_text.select(F.split("file_path", "/")[1]).distinct().collect()}
    processor.run(rest)
    after = processor.processed().toPandas()
    keep_before = before[~before["series"].isin(touched)]
    keep_after = after[~after["series"].isin(touched)]
    assert_frames_match(keep_after, keep_before)


def _write_batch(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


@pytest.mark.parametrize("snapshot_every, last", [(1, 1), (2, 1), (20, -1)])
def test_stream_restart_and_late_older_file(spark, sf0001, snapshot_every, last):
    tables = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    numeric_src, text_src = os.path.join(root, "numeric"), os.path.join(root, "text")
    cut = F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")
    # Newer deliveries arrive first; the older ones come later in a second batch.
    _write_batch(tables.quotes_numeric.where(F.col("file_modified") > cut), numeric_src, "batch=1")
    _write_batch(tables.quotes_text.where(F.col("file_modified") > cut), text_src, "batch=1")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    QS.start_quote_stream(spark, numeric_src, text_src, sink, ckpt, snapshot_every=snapshot_every).awaitTermination()
    _write_batch(tables.quotes_numeric.where(F.col("file_modified") <= cut), numeric_src, "batch=2")
    _write_batch(tables.quotes_text.where(F.col("file_modified") <= cut), text_src, "batch=2")
    # A restart from the same checkpoint picks up only the new files.
    QS.start_quote_stream(spark, numeric_src, text_src, sink, ckpt, snapshot_every=snapshot_every).awaitTermination()
    QS.start_quote_stream(spark, numeric_src, text_src, sink, ckpt, snapshot_every=snapshot_every).awaitTermination()
    assert QS.last_snapshot(spark, sink) == last
    actual = QS.current_quotes(spark, sink).toPandas()
    assert_frames_match(actual, duckdb_frame(R.DEDUP_QUOTES_SQL, sf0001))


def test_old_runs_are_merged(spark, sf0001, monkeypatch):
    monkeypatch.setattr(INC, "FAN_IN", 2)
    tables = load_tables(spark, sf0001)
    processor = INC.IncrementalQuoteProcessor(spark, tempfile.mkdtemp(prefix="incremental-"))
    held = []
    for batch in _batches(tables, ["2023-12-01 00:00:00", "2024-01-05 00:00:00", "2024-02-01 00:00:00"]):
        assert processor.run(batch) > 0
        held.append([level for _, level, _ in processor._commits()])
    assert held == [[0], [1], [1, 0], [2]]
    assert processor.run(tables) == 0
    assert_frames_match(processor.processed().toPandas(), duckdb_frame(R.PREPROCESS_QUOTES_SQL, sf0001))
