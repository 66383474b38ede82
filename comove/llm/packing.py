"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comove.llm.common import map_batches, saved

# How the byte-level tokenizer cuts a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken fails on runs of white space of about a million characters; longer runs than this are not given to it.
LONGEST_SPACE = 100_000
PIECE_COLUMNS = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
PIECE_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in PIECE_COLUMNS.items())
# Pieces and gaps while they are matched.  ``size`` is a piece's length or a gap's width.
SWEEP_COLUMNS = PIECE_COLUMNS | {
    "sequence_id": "long", "offset": "long", "size": "long", "is_gap": "boolean", "run": "int", "part": "int", "nth": "long"
}
SWEEP_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in SWEEP_COLUMNS.items())
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
SWEEP_FIELDS = [(name, ARROW_TYPES[kind]) for name, kind in SWEEP_COLUMNS.items()]
# Pieces and gaps are small: a task reads this many at least, where the cluster has no idle cores for fewer.
ROWS_PER_TASK = 50_000
# Pieces are placed in this many classes of length, each half as long as the one before; the last has all shorter ones.
LENGTH_CLASSES = 4


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE tokenizer file as bytes and ids.

    The file writes bytes that are not printable as characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(tokenizer_json)
    special = {token["content"] for token in content.get("added_tokens", [])}
    vocabulary = content["model"]["vocab"].items()
    return {bytes(byte_of[c] for c in word): i for word, i in vocabulary if word not in special}


class ByteTokenizer:
    """Ids of a byte-level BPE tokenizer file, as the tokenizers library gives them.

    tiktoken makes them several times faster.  Texts that it would encode otherwise or
    not at all, with the string of an added token or a very long run of white space,
    go through the library itself.  With ``plain``, strings of added tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = plain
        self.added = [] if plain else [token["content"] for token in json.loads(tokenizer_json).get("added_tokens", [])]
        self.fast = tiktoken.Encoding(
            "bytes", pat_str=WORD_PATTERN, mergeable_ranks=byte_ranks(tokenizer_json), special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        spaces = re.finditer(r"\s+", text) if len(text) > LONGEST_SPACE else ()
        if any(token in text for token in self.added) or any(s.end() - s.start() > LONGEST_SPACE for s in spaces):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenise every text and cut it into pieces of at most ``capacity`` ids.

    A document is its ids followed by ``end_id``; a null text is empty.  Of a
    longer document all pieces but the first are full.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def cut(batches):
        tokenizer = ByteTokenizer(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                ids = np.append(tokenizer.encode(text), end_id).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if len(ids) < capacity:
                    edges = [0, len(ids)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return map_batches(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), cut, PIECE_SCHEMA)


def sweep(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Let every gap of a task take the longest free pieces that fit, narrow gaps first.

    Rows come sorted by ``run`` and ``size``, pieces before gaps of equal size, so the
    pieces passed so far fit into the next gap, and the last of them fits best.  What
    finds no partner in its run is numbered in ``nth``, for each ``part`` and gaps and pieces apart.
    """
    schema = pa.schema(SWEEP_FIELDS)
    table = pa.Table.from_batches([pa.RecordBatch.from_arrays(b.columns, schema=schema) for b in batches], schema)
    size, sequence = table["size"].to_pylist(), table["sequence_id"].to_pylist()
    is_gap, offset = table["is_gap"].to_numpy(), [None] * len(size)
    free, current = [], None
    idle = np.ones(len(size), bool)
    for i, (gap, run) in enumerate(zip(is_gap.tolist(), table["run"].to_pylist())):
        if run != current:
            free, current = [], run
        if not gap:
            free.append(i)
            continue
        while free and size[free[-1]] <= size[i]:
            piece = free.pop()
            sequence[piece], offset[piece] = sequence[i], capacity - size[i]
            size[i] -= size[piece]
            idle[piece] = idle[i] = False
    kind = 2 * table["part"].to_numpy().astype(np.int64) + is_gap
    waiting = np.flatnonzero(idle)
    waiting = waiting[np.argsort(kind[waiting], kind="stable")]
    nth = np.zeros(len(size), np.int64)
    nth[waiting] = np.arange(len(waiting)) - np.searchsorted(kind[waiting], kind[waiting])
    new = {
        "sequence_id": pa.array(sequence, pa.int64()),
        "offset": pa.array(offset, pa.int64()),
        "size": pa.array(size, pa.int64()),
        "nth": pa.array(nth, pa.int64(), mask=~idle),
    }
    for name, values in new.items():
        table = table.set_column(table.schema.get_field_index(name), name, values)
    yield from table.to_batches()


def partner_runs(left: list[tuple[int, int, int, int]], longest: int) -> list[tuple[int, int, bool, int, int]]:
    """Which pieces left in one partition go to which gaps left in a later one.

    ``left`` has for every partition, in order of size: its number, the gaps and pieces
    left in it, and the narrowest of these gaps.  Gaps turn to the nearest partition before
    them that still has pieces, and get no more than surely fit.  Returns rows
    (run, partition, is_gap, first, end) with the ``nth`` of the rows that meet in a run.
    """
    runs, free, number = [], [], 0
    for part, gaps, pieces, narrowest in left:
        each, first = max(1, narrowest // longest), 0
        while first < gaps and free:
            source, count = free.pop()
            taken = min(count, (gaps - first) * each)
            used = -(-taken // each)
            runs += [(number, source, False, count - taken, count), (number, part, True, first, first + used)]
            number, first = number + 1, first + used
            if count > taken:
                free.append((source, count - taken))
        if pieces:
            free.append((part, pieces))
    return runs


def _in_few_tasks(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` read by as many tasks as ``count`` rows need.

    Each round leaves its rows in the partitions of several tables, most of them nearly empty,
    so that without this the tasks would grow in number from round to round.
    """
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK)))


def _match_once(waiting: DataFrame, gaps: DataFrame, capacity: int, longest: int, count: int) -> DataFrame:
    """One round: sort pieces and gaps together by size, match within partitions, then between them.

    ``count`` is the number of pieces and gaps.
    """

    def matched(rows: DataFrame) -> DataFrame:
        ordered = _in_few_tasks(rows, count).sortWithinPartitions("run", "size", "is_gap")
        return saved(map_batches(ordered, lambda batches: sweep(batches, capacity), SWEEP_SCHEMA))

    tie = F.xxhash64("doc_id", "piece", "ids_crc32", "sequence_id")
    order = ["size", "is_gap", tie]
    rows = _in_few_tasks(waiting.unionByName(gaps), count).withColumn("run", F.lit(0).cast("int"))
    # A task may read several parts, not always neighbours; their numbers still follow the sizes.
    swept = matched(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    idle = swept.where("nth IS NOT NULL")
    left = idle.groupBy("part").agg(
        F.count_if("is_gap"), F.count_if(~F.col("is_gap")), F.coalesce(F.min(F.when(F.col("is_gap"), F.col("size"))), F.lit(0))
    )
    runs = partner_runs(sorted(tuple(row) for row in left.collect()), longest)
    if not runs:
        return swept
    # At most a few rows per partition.  What meets nothing stays with the rest of its partition.
    # As an Arrow table, since rows of a list would start Python workers of their own on every executor.
    names = ["to_run", "in_part", "of_gaps", "first", "end"]
    kinds = [pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()]
    runs = waiting.sparkSession.createDataFrame(pa.table(list(map(pa.array, zip(*runs), kinds)), names))
    here = (F.col("part") == F.col("in_part")) & (F.col("is_gap") == F.col("of_gaps"))
    sent = idle.join(F.broadcast(runs), here & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("end")), "left")
    sent = sent.withColumn("run", F.coalesce("to_run", -1 - F.col("part"))).select(swept.columns)
    met = matched(sent.repartition("run"))
    return swept.where("nth IS NULL").unionByName(met)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in that
    sequence.  Only documents longer than a sequence are cut.  A null or empty text
    is its end id alone; rows without doc_id and repeated rows are packed like others.

    As many sequences are opened as the tokens need at least.  Pieces are placed from
    long to short, in classes that halve in length.  A round sorts the class's pieces
    and all gaps by size over the cluster, and every gap takes the longest pieces that
    fit it.  The gaps shrink, and rounds go on until the class is placed; new
    sequences are opened when no gap holds what is left.
    """
    pieces = saved(token_pieces(docs, tokenizer_path, capacity, end_id))
    edges = [capacity >> i for i in range(LENGTH_CLASSES)] + [0]
    classes = list(zip(edges, edges[1:]))
    within = [(F.col("length") <= longest) & (F.col("length") > shortest) for longest, shortest in classes]
    tokens, *counts = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), *map(F.count_if, within)).first()
    placed = []

    def new_gaps(first: int, end: int) -> DataFrame:
        ids = docs.sparkSession.range(first, end)
        gap = {"sequence_id": "id", "size": f"{capacity}L", "is_gap": "true"}
        return ids.selectExpr(*(f"CAST({gap.get(c, 'NULL')} AS {t}) AS {c}" for c, t in SWEEP_COLUMNS.items()))

    opened = max(-(-tokens // capacity), counts[0])
    gaps = new_gaps(0, opened)
    piece = {c: c for c in PIECE_COLUMNS} | {"size": "length", "is_gap": "false"}
    for (longest, _), here, left in zip(classes, within, counts):
        waiting = pieces.where(here).selectExpr(*(f"CAST({piece.get(c, 'NULL')} AS {t}) AS {c}" for c, t in SWEEP_COLUMNS.items()))
        while left:
            rows = _match_once(waiting, gaps, capacity, longest, left + opened)
            placed.append(rows.where("NOT is_gap AND sequence_id IS NOT NULL"))
            waiting, gaps = rows.where("NOT is_gap AND sequence_id IS NULL"), rows.where("is_gap AND size > 0")
            left, tokens, least, widest = _in_few_tasks(rows.where("is_gap OR sequence_id IS NULL"), left + opened).agg(
                F.count_if(~F.col("is_gap")), F.sum("length"), F.min("length"), F.coalesce(F.max(F.when(F.col("is_gap"), F.col("size"))), F.lit(0))
            ).first()
            if left and widest < least:
                more = -(-tokens // capacity)
                gaps, opened = gaps.unionByName(new_gaps(opened, opened + more)), opened + more
    result = _in_few_tasks(reduce(DataFrame.unionByName, placed), sum(counts)) if placed else new_gaps(0, 0)
    return result.select(*PIECE_COLUMNS, "sequence_id", "offset")
