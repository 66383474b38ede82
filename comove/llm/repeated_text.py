"""Remove long passages that occur earlier in the corpus.

Sorting a row for every byte position, at every doubled length, would shuffle
the corpus many times over.  Positions are therefore thinned first: of the
strings of ``GRAM`` bytes inside a string of the full length, the one with the
least hash is its anchor.  Equal strings have equal anchors, so only anchors need
to be sorted and ranked.  Their strings grow from ``GRAM`` bytes to everything
that the anchor stands for, and then to the exact length; positions whose string
has become unique drop out at each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.llm.common import in_rows_of, map_batches, saved, with_new_columns

GRAM = 32
# Bytes that a worker hashes at once; longer texts are cut into overlapping parts.
PART = 1 << 19
# Anchors that a worker ranks at once, if no gram has more.
ANCHORS = 1 << 17
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


class WindowHashes:
    """64-bit hashes of any window of a byte buffer, from sums over its prefixes."""

    _byte_values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE, np.uint64)
        inverse = np.full(len(data) + 1, pow(BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._byte_values[data] * np.cumprod(powers)[:-1], out=self.prefix[1:])

    def of(self, start, end) -> np.ndarray:
        hashed = (self.prefix[end] - self.prefix[start]) * self.inverse[start]
        hashed ^= hashed >> np.uint64(32)
        hashed *= MIX
        return hashed ^ (hashed >> np.uint64(29))


def find_anchors(data: np.ndarray, inside: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes that start where ``inside`` is true.

    Returns, per anchor: the first such start, the last one, the hash of its
    ``GRAM`` bytes, and the hash of all bytes of its strings.
    """
    hashes = WindowHashes(data)
    grams = hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, None))
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    starts = np.flatnonzero(inside[: len(least)])
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.flatnonzero(np.diff(anchors, prepend=-1))
    first, last = starts[change], starts[np.append(change[1:], len(starts)) - 1]
    anchor = anchors[change]
    whole = hashes.of(first, last + length) + (anchor - first).astype(np.uint64) * MIX
    return first, last, grams[anchor], whole + (last - first).astype(np.uint64)


def _parts(batch: pa.RecordBatch, length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (doc_id, place in the text, bytes) of bounded total size."""
    group, size = [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        data = text.as_py().encode("utf-8", "surrogatepass")
        for start in range(0, len(data) - length + 1, PART):
            part = data[start : start + PART + length - 1]
            group.append((doc_id, start, part))
            size += len(part)
            if size >= PART:
                yield group
                group, size = [], 0
    if group:
        yield group


def _seen_nearby(gram: np.ndarray, whole: np.ndarray, doc_id: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which anchors have the whole string of an earlier place among the given ones."""
    order = np.lexsort((at, doc_id, whole, gram))
    leader = np.maximum.accumulate(np.where(_starts_group(gram[order], whole[order]), np.arange(len(order)), 0))
    first = order[leader]
    seen = np.zeros(len(order), bool)
    seen[order] = (doc_id[order] != doc_id[first]) | (at[order] != at[first])
    return seen


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``gram``, ``whole`` (hashes), ``doc_id``, ``at`` (first start) and ``more`` (later starts).

    Anchors that a task already finds to be repeats have a negative ``more`` (its
    complement) and a scattered gram, so that a very common passage does not meet
    in one task.
    """

    def rows(batches):
        for batch in batches:
            for group in _parts(batch, length):
                sizes = np.array([len(part) for _, _, part in group])
                ends = np.cumsum(sizes)
                inside = np.ones(ends[-1], bool)
                for end in ends:
                    inside[end - length + 1 : end] = False
                buffer = np.frombuffer(b"".join(part for _, _, part in group), np.uint8)
                first, last, gram, whole = find_anchors(buffer, inside, length)
                owner = np.searchsorted(ends, first, side="right")
                at = first - (ends - sizes)[owner] + np.array([start for _, start, _ in group])[owner]
                doc_id = np.array([doc_id for doc_id, _, _ in group], np.int64)[owner]
                more = (last - first).astype(np.int32)
                seen = _seen_nearby(gram, whole, doc_id, at)
                more[seen] = ~more[seen]
                gram[seen] ^= (doc_id[seen] * 1_000_003 + at[seen]).view(np.uint64) * MIX
                columns = [gram.view(np.int64), whole.view(np.int64), doc_id, at, more]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["gram", "whole", "doc_id", "at", "more"])

    return map_batches(docs, rows, "gram long, whole long, doc_id long, at long, more int")


def _whole_grams(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[np.ndarray]]:
    """Columns of rows sorted by the first one, about ``rows`` at a time, with all rows of each of its values."""
    held, size, enough = [], 0, rows
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < enough:
            continue
        table = pa.Table.from_batches(held)
        gram = table.column(0).to_numpy()
        complete = int(np.searchsorted(gram, gram[-1]))
        if complete:
            yield [column.to_numpy() for column in table.slice(0, complete).columns]
        held, size = table.slice(complete).to_batches(), size - complete
        enough = max(rows, 2 * size)
    if size:
        yield [column.to_numpy() for column in pa.Table.from_batches(held).columns]


def _starts_group(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows begin a new value of ``keys``."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def _rank_anchors(anchors: DataFrame) -> DataFrame:
    """Sort anchors by gram, then by whole string, and drop the unique ones.

    ``repeat`` is true where the anchor's whole string occurs earlier.  Where it is
    false, other strings share the gram, and parts of them may be equal.
    """

    names = ["gram", "doc_id", "at", "more", "repeat"]

    def rank(batches):
        for gram, whole, doc_id, at, more in _whole_grams(batches, ANCHORS):
            known = more < 0
            columns = [gram[known], doc_id[known], at[known], ~more[known], np.ones(known.sum(), bool)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)
            gram, whole, doc_id, at, more = (x[~known] for x in (gram, whole, doc_id, at, more))
            seen = _seen_nearby(gram, whole, doc_id, at)
            order = np.lexsort((whole, gram))
            kinds = np.cumsum(_starts_group(gram[order])) - 1
            several = np.empty(len(order), bool)
            several[order] = (np.bincount(kinds, _starts_group(gram[order], whole[order])) > 1)[kinds]
            keep = seen | several
            columns = [x[keep] for x in (gram, doc_id, at, more, seen)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)

    ordered = anchors.repartition("gram").sortWithinPartitions("gram")
    return map_batches(ordered, rank, "gram long, doc_id long, at long, more int, repeat boolean")


def _strings_of(docs: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """The bytes that each anchor stands for, read from its text."""
    wanted = anchors.groupBy(F.col("doc_id").alias("_owner")).agg(
        F.collect_list(F.struct("gram", "at", "more")).alias("_anchors")
    )
    # A left join on all columns, as the last step has it: Spark then shuffles the texts only once.
    joined = docs.join(wanted, F.col("doc_id") == F.col("_owner"), "left")
    at_id, at_text = ([c.lower() for c in docs.columns].index(c) for c in ("doc_id", "text"))

    def read(batches):
        for batch in batches:
            batch = batch.filter(batch.column(batch.num_columns - 1).is_valid())
            anchor_lists = batch.column(batch.num_columns - 1)
            for doc_id, text, anchors in zip(batch.column(at_id), batch.column(at_text), anchor_lists):
                data, places = text.as_py().encode("utf-8", "surrogatepass"), anchors.values
                at, more = (places.field(i).to_numpy() for i in (1, 2))
                strings = [data[a : a + m + length] for a, m in zip(at.tolist(), more.tolist())]
                owner = pa.array(np.full(len(at), doc_id.as_py(), np.int64))
                columns = [places.field(0), owner, places.field(1), pa.array(strings, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "doc_id", "at", "string"])

    return map_batches(joined, read, "gram long, doc_id long, at long, string binary")


def _windows_of(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``length`` bytes: the string that it lies in, its start there and its hash."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.repeat(np.cumsum(sizes) - sizes, counts) + shift
    hashes = WindowHashes(np.frombuffer(b"".join(strings), np.uint8))
    return row, shift, hashes.of(place, place + length)


def _repeats_inside(strings: DataFrame, length: int) -> DataFrame:
    """Compare all strings of the exact length whose anchors have the same gram.

    Returns ``doc_id``, ``at`` and ``more`` of runs of starts whose string occurs earlier.
    Strings come in order of gram and place, so a task holds a part of them and what it
    has seen of the last gram.
    """

    def in_parts(batches):
        for batch in batches:
            rows = max(1, PART * batch.num_rows // max(1, batch.nbytes))
            yield from in_rows_of(batch, rows)

    def compare(batches):
        known = [np.empty(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64)]
        held, size = [], 0
        for part in chain(in_parts(batches), [None]):
            if part is not None:
                held.append(part)
                size += part.nbytes
                # Never less than what is known, which is sorted again with every part.
                if size < max(PART, known[0].nbytes):
                    continue
            if not size:
                return
            table = pa.Table.from_batches(held)
            held, size = [], 0
            gram, doc_id, at = (table.column(i).to_numpy() for i in range(3))
            row, shift, windows = _windows_of(table.column(3).to_pylist(), length)
            places = [np.concatenate(pair) for pair in zip(known, (gram[row], windows, doc_id[row], at[row] + shift))]
            seen = _seen_nearby(*places)
            again = np.flatnonzero(seen[len(known[0]) :])
            first = ~seen & (places[0] == gram[-1])
            if len(again):
                new = np.ones(len(again), bool)
                new[1:] = (np.diff(again) != 1) | (row[again][1:] != row[again][:-1])
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(again)) - 1
                begin, end = again[begin] + len(known[0]), again[end] + len(known[0])
                columns = [places[2][begin], places[3][begin], (end - begin).astype(np.int32)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "at", "more"])
            known = [x[first] for x in places]

    ordered = strings.repartition("gram").sortWithinPartitions("gram", "doc_id", "at")
    return map_batches(ordered, compare, "doc_id long, at long, more int")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Where the bytes lie that belong to a string of ``length`` bytes seen earlier.

    Returns ``doc_id`` and ``spans``, an array of ``at`` and ``more``: every string of
    ``length`` bytes that starts at ``at`` to ``at + more`` also starts earlier, in a
    smaller doc_id or further up in the same text.
    """
    texts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").where(
        f"doc_id IS NOT NULL AND octet_length(text) >= {length}"
    )
    ranked = saved(_rank_anchors(_anchor_rows(texts, length)))
    inside = _repeats_inside(_strings_of(docs, ranked.where("NOT repeat"), length), length)
    found = ranked.where("repeat").select("doc_id", "at", "more").unionByName(inside)
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "more")).alias("spans"))


def _number_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_number``, which is equal for equal texts of a doc_id and rises with doc_id."""
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    ordered = texts.distinct().repartitionByRange("_id", "_hash").sortWithinPartitions("_id", "_hash")
    numbers = saved(ordered.withColumn("_number", F.monotonically_increasing_id()))
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return saved(docs.join(numbers, same, "left").drop("_id", "_hash"))


def remove_repeated_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` without the bytes covered by a string of ``length`` bytes that occurs earlier.

    Returns all columns of ``docs`` and adds ``n_bytes``, ``n_removed``, ``n_spans``
    (separate runs removed) and ``kept``, the remaining bytes (a cut may split a
    character); ``text`` becomes these bytes as text, without split characters.
    Columns of the added names are replaced.

    Strings are judged on the input and never cross texts.  A null text is empty;
    texts shorter than ``length`` stay.  A row without doc_id stays whole and removes
    nothing elsewhere.  Rows that repeat a doc_id and its text are one document and are cut
    alike.  Different texts of a doc_id are documents of their own, ordered by a hash.
    """
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    columns = [c for c in docs.columns if c.lower() not in added]
    texts, key = docs.select(columns), "doc_id"
    n_rows, n_ids = docs.agg(F.count("doc_id"), F.count_distinct("doc_id")).first()
    if n_rows > n_ids:
        texts, key = _number_texts(texts), "_number"
    found = repeated_spans(texts if key == "doc_id" else texts.select(F.col(key).alias("doc_id"), "text"), length)
    spans = found.withColumnRenamed("doc_id", "_owner").withColumnRenamed("spans", "_spans")
    joined = texts.join(spans, F.col(key) == F.col("_owner"), "left").select(*columns, "_spans")
    schema = with_new_columns(docs, added)
    at_text = [c.lower() for c in columns].index("text")

    def cut(text: str, spans) -> tuple[int, int, int, bytes]:
        data = text.encode("utf-8", "surrogatepass")
        kept, end, n_spans = [], 0, 0
        for at, upto in sorted((s["at"], s["at"] + s["more"] + length) for s in spans or ()):
            if at > end or not n_spans:
                kept.append(data[end:at])
                n_spans += 1
            end = max(end, upto)
        rest = b"".join([*kept, data[end:]])
        return len(data), len(data) - len(rest), n_spans, rest

    def remove(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                results = [cut(t.as_py() or "", s.as_py()) for t, s in zip(part.column(at_text), part.column(len(columns)))]
                numbers = [pa.array([r[i] for r in results], pa.int64()) for i in range(3)]
                new = [*part.columns[: len(columns)], *numbers, pa.array([r[3] for r in results], pa.binary())]
                new[at_text] = pa.array([r[3].decode("utf-8", "ignore") for r in results], pa.string())
                yield pa.RecordBatch.from_arrays(new, [f.name for f in schema])

    return map_batches(joined, remove, schema)
