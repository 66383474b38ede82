"""Work on every pair of blocks of series without copying rows for each pair.

The rows are stored once, one folder per block.  A task reads the two blocks of its
pair from there, so the disk needed grows with the rows and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.functions.shipping import ship_package
from comove.sources.storage import file_system, new_work_dir


def _read_block(path: str, block: int) -> pd.DataFrame | None:
    """The rows of one block; None if no series fell into it."""
    system, root = file_system(path)
    folder = f"{root}/block={block}"
    if system.get_file_info(folder).type != fs.FileType.Directory:
        return None
    files = [f.path for f in system.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".parquet")]
    tables = [pq.ParquetFile(system.open_input_file(f)).read() for f in files]
    return pd.concat([t.to_pandas(date_as_object=False) for t in tables], ignore_index=True)


def map_block_pairs(rows: DataFrame, n_blocks: int, ordered: bool,
                    run: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``run(first, second)`` on the rows of every two blocks of series, a block with itself included.

    ``rows`` has series; its series are hashed into ``n_blocks`` blocks.  With ``ordered``, two
    blocks also meet the other way round.
    """
    ship_package()
    spark = rows.sparkSession
    path = new_work_dir(spark, "blocks")
    block = F.pmod(F.xxhash64("series"), F.lit(n_blocks)).cast("int")
    rows.withColumn("block", block).repartition("block").sortWithinPartitions("block", "series", "date").write.partitionBy(
        "block"
    ).parquet(path)

    def read_and_run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, first = None, None
        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                if held != a:
                    held, first = a, _read_block(path, a)
                second = first if a == b else _read_block(path, b)
                if first is not None and second is not None:
                    yield run(first, second)

    # Neighbouring pairs share their first block, which a task then reads once.
    n_pairs = n_blocks * n_blocks
    tasks = min(n_pairs, max(4 * spark.sparkContext.defaultParallelism, n_pairs // 16))
    pairs = spark.range(0, n_pairs, 1, tasks).selectExpr(f"int(id div {n_blocks}) AS a", f"int(id % {n_blocks}) AS b")
    return (pairs if ordered else pairs.where("a <= b")).mapInPandas(read_and_run, schema)
