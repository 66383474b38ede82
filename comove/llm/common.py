"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comove.functions.shipping import ship_package
from comove.sources.storage import ensure_checkpoint_dir
from comove.sources.tables import table_path

# The white space that separates words; every other character belongs to a word.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps reread it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with this package's code sent along to the workers."""
    ship_package()
    return df.mapInArrow(fn, schema)


def in_rows_of(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``rows`` rows, to bound what a worker decodes at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def with_new_columns(df: DataFrame, columns: dict[str, str]) -> T.StructType:
    """The schema of ``df`` with the named columns (name to type) added or replaced at the end."""
    kept = [f for f in df.schema.fields if f.name.lower() not in {c.lower() for c in columns}]
    return T.StructType(kept + [T.StructField(c, T._parse_datatype_string(t)) for c, t in columns.items()])


def ranked_within(df: DataFrame, key: str, rank: str, weight: str | None = None) -> DataFrame:
    """Number the rows of every ``key`` value from 0 without gaps, in column ``rank``.

    With ``weight``, a row's number is the sum of that column over the rows before it.

    ``df`` must come from :func:`saved`, because its partitions are read twice.
    ``key`` holds few distinct values (shards, lengths).  Each task numbers its
    own rows; the start of a task's numbers is the count of that key in the
    partitions before it.  So no key's rows ever meet in one task.
    """
    here = df.withColumn("_part", F.spark_partition_id())
    counts = here.groupBy("_part", key).agg((F.sum(weight) if weight else F.count("*")).alias("_n"))
    starts = counts.selectExpr(
        "_part AS _in", f"{key} AS _key", f"sum(_n) OVER (PARTITION BY {key} ORDER BY _part) - _n AS _start"
    )
    fields = here.schema.fields + [T.StructField("_local", T.LongType())]
    names = [*here.columns, "_local"]
    at = names.index(key)

    def number(batches):
        seen: dict = {}
        for batch in batches:
            local = []
            steps = batch.column(names.index(weight)).to_pylist() if weight else repeat(1)
            for value, step in zip(batch.column(at).to_pylist(), steps):
                n = seen.get(value, 0)
                local.append(n)
                seen[value] = n + step
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(local, pa.int64())], names)

    numbered = map_batches(here, number, T.StructType(fields))
    return (
        numbered.join(starts, (F.col("_part") == F.col("_in")) & F.col(key).eqNullSafe(F.col("_key")))
        .withColumn(rank, F.col("_start") + F.col("_local"))
        .drop("_part", "_in", "_key", "_start", "_local")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """About ``most_rows`` labelled documents at most, chosen by a hash of their id: doc_id, text, label.

    Rows without id or label are left out, and each document counts once; of two labels the higher one holds.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias(label)).where(f"doc_id IS NOT NULL AND {label} IN (0, 1)")
    known = known.groupBy("doc_id").agg(F.max(label).alias(label))
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(F.broadcast(chosen) if most_rows <= 100_000 else chosen, "doc_id")
