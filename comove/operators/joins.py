"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Size bound for a broadcast side: lookup tables such as rate calendars (pairs x days)
# or panel memberships stay far below it.
MOST_BROADCAST_BYTES = 128 << 20


def row_bytes(schema: T.StructType) -> int:
    """What a row of numbers, dates and short texts takes in memory, generously."""
    return 16 + sum(64 if isinstance(f.dataType, T.StringType) else 16 for f in schema.fields)


def broadcast_if_small(
    side: DataFrame,
    max_bytes: int = MOST_BROADCAST_BYTES,
    bound: DataFrame | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """Mark ``side`` for broadcast when its rows provably take at most ``max_bytes``.

    Rows are sized by their columns.  The bound on their number is, in order of preference, ``known_rows`` (an upper bound the
    caller computed), the row count of ``bound`` (a cheap input table whose
    size bounds ``side``, such as the membership table a derived membership
    comes from), or the row count of ``side`` itself.  Above the limit the
    side is returned unchanged, so Spark plans a shuffle join and adaptive
    execution can still split skewed keys.
    """
    max_rows = max_bytes // row_bytes(side.schema)
    if known_rows is None:
        counted = bound if bound is not None else side
        known_rows = counted.limit(max_rows + 1).count()
    if known_rows <= max_rows:
        return F.broadcast(side)
    return side
