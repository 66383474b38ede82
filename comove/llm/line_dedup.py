"""Remove lines that many documents share, keeping each in one document.

The index behind it has two parts.  Exact reference tables say which documents
hold each line and, from that, how many do and which one keeps it.  Sharded
cuckoo filters hold the widespread lines in a few bytes each, so that a scan of
the texts sends only likely hits to the exact tables.  Both accept new documents
and deletions: a line whose references fall below the limit comes back.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.functions.shipping import ship_package
from comove.llm.common import WHITE_SPACE, in_rows_of, map_batches, saved, with_new_columns
from comove.llm.cuckoo import CuckooFilter

SHARDS = 64
# Filters beyond this many bytes stay on the executors' side: every long line then goes to the exact tables.
MOST_FILTER_BYTES = 32 << 20


@dataclass(frozen=True)
class LineIndex:
    """``references``: key_hi, key_lo, doc_id.  ``widespread``: the keys over the limit with the
    document that keeps them.  ``filters``: one cuckoo filter per shard of ``widespread``."""

    references: DataFrame
    widespread: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int


def _line_hashes(text: str | None, min_chars: int) -> tuple[list[str], list[int], np.ndarray]:
    """All lines of a text, which of them are long enough to count, and these lines' 128-bit keys."""
    lines = (text or "").split("\n")
    keys = [line.strip(WHITE_SPACE) for line in lines]
    long = [i for i, key in enumerate(keys) if len(key) >= min_chars]
    digests = b"".join(xxhash.xxh3_128_digest(keys[i].encode("utf-8", "surrogatepass").lower()) for i in long)
    return lines, long, np.frombuffer(digests, np.int64).reshape(-1, 2)


def line_references(docs: DataFrame, min_chars: int, filters: dict[int, bytes] | None = None) -> DataFrame:
    """Which document holds which long line: ``key_hi``, ``key_lo``, ``doc_id``, once each.

    With ``filters``, only lines that the filters may contain.
    """

    def refer(batches):
        sets = {shard: CuckooFilter.from_bytes(data) for shard, data in (filters or {}).items()}
        for batch in batches:
            for part in in_rows_of(batch, 1000):
                keys, owners = [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    found = np.unique(_line_hashes(text.as_py(), min_chars)[2], axis=0)
                    keys.append(found)
                    owners.append(np.full(len(found), doc_id, np.int64))
                keys, owners = np.concatenate(keys), np.concatenate(owners)
                if filters is not None and len(keys):
                    hit, shard = np.zeros(len(keys), bool), keys[:, 0] % SHARDS
                    for s in np.unique(shard):
                        if int(s) in sets:
                            rows = np.flatnonzero(shard == s)
                            hit[rows] = sets[int(s)].contains(keys[rows, 1])
                    keys, owners = keys[hit], owners[hit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(owners)], ["key_hi", "key_lo", "doc_id"]
                )

    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return map_batches(known, refer, "key_hi long, key_lo long, doc_id long")


def _widespread(references: DataFrame, min_docs: int) -> DataFrame:
    counts = references.groupBy("key_hi", "key_lo").agg(
        F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
    )
    return counts.where(F.col("n_docs") >= min_docs)


def _filters(widespread: DataFrame) -> DataFrame:
    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(group["key_lo"].to_numpy())
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "data": [made.to_bytes()]})

    ship_package()
    keyed = widespread.selectExpr(f"pmod(key_hi, {SHARDS}) AS shard", "key_lo")
    return keyed.groupBy("shard").applyInPandas(build, "shard long, data binary")


def build_line_index(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
    """Index every line of at least ``min_chars`` code points; ``min_docs`` documents make it widespread.

    Lines are compared without the white space around them and without the case of A to Z.
    """
    references = line_references(docs, min_chars)
    widespread = saved(_widespread(references, min_docs))
    return LineIndex(references, widespread, saved(_filters(widespread)), min_chars, min_docs)


def _with_references(index: LineIndex, references: DataFrame) -> LineIndex:
    """The index over other references, its filters updated by what became or ceased to be widespread."""
    references = saved(references)
    widespread = saved(_widespread(references, index.min_docs))
    keys = ["key_hi", "key_lo"]
    changes = (
        widespread.join(index.widespread, keys, "left_anti").select(*keys, F.lit(True).alias("added"))
    ).unionByName(index.widespread.join(widespread, keys, "left_anti").select(*keys, F.lit(False).alias("added")))
    changes = changes.selectExpr(f"pmod(key_hi, {SHARDS}) AS shard", "key_lo", "added")
    all_keys = widespread.selectExpr(f"pmod(key_hi, {SHARDS}) AS shard", "key_lo", "CAST(NULL AS BOOLEAN) AS added")

    def update(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        shard = int((rows if len(rows) else held)["shard"].iloc[0])
        keys = rows.loc[rows["added"].isna(), "key_lo"].to_numpy()
        fits = len(held) > 0
        if fits:
            current = CuckooFilter.from_bytes(held["data"].iloc[0])
            for key in rows.loc[rows["added"].eq(False), "key_lo"]:
                current.remove(int(key))
            fits = all(current.add(int(key)) for key in rows.loc[rows["added"].eq(True), "key_lo"])
        if not fits:
            current = CuckooFilter.of(keys)
        return pd.DataFrame({"shard": [shard], "data": [current.to_bytes()]})

    ship_package()
    filters = (
        changes.unionByName(all_keys)
        .groupBy("shard")
        .cogroup(index.filters.groupBy("shard"))
        .applyInPandas(update, "shard long, data binary")
    )
    return LineIndex(references, widespread, saved(filters), index.min_chars, index.min_docs)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents; a document that it already holds adds only its new lines."""
    more = line_references(docs, index.min_chars)
    return _with_references(index, index.references.unionByName(more).distinct())


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents in column ``doc_id`` of ``doc_ids``."""
    return _with_references(index, index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"))


def without_keepers(index: LineIndex) -> LineIndex:
    """The index with no document that keeps a widespread line."""
    return replace(index, widespread=index.widespread.withColumn("keeper", F.lit(None).cast("long")))


def prefer_keepers(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index with every widespread line in the largest of the given documents that holds it.

    Lines that none of them holds stay where they were.
    """
    keys = ["key_hi", "key_lo"]
    holders = index.references.join(index.widespread.select(*keys), keys, "left_semi").join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    better = holders.groupBy(*keys).agg(F.max("doc_id").alias("_better"))
    chosen = index.widespread.join(better, keys, "left").withColumn("keeper", F.coalesce("_better", "keeper")).drop("_better")
    return replace(index, widespread=saved(chosen))


def drop_widespread_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that the index finds widespread, except in the document that keeps each.

    Returns all columns of ``docs`` with the shortened ``text``, and adds
    ``n_lines`` (lines before) and ``n_dropped``.  Columns of these names are
    replaced.  A null or empty text is one empty line and becomes an empty text.
    Rows that repeat a doc_id count as one document and are all shortened alike; a
    row without doc_id keeps all its lines and counts for nothing.
    """
    size = index.filters.agg(F.sum(F.length("data"))).first()[0] or 0
    held = {r["shard"]: bytes(r["data"]) for r in index.filters.collect()} if size <= MOST_FILTER_BYTES else None
    likely = line_references(docs, index.min_chars, held)
    lost = (
        likely.join(index.widespread, ["key_hi", "key_lo"])
        .where("NOT doc_id <=> keeper")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("key_hi", "key_lo")).alias("_lost"))
        .withColumnRenamed("doc_id", "_owner")
    )
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    joined = docs.select(columns).join(lost, F.col("doc_id") == F.col("_owner"), "left").select(*columns, "_lost")
    schema = with_new_columns(docs, {"n_lines": "long", "n_dropped": "long"})
    at, min_chars = [c.lower() for c in columns].index("text"), index.min_chars

    def shorten(batches):
        for batch in batches:
            for part in in_rows_of(batch, 1000):
                texts, n_lines, n_dropped = [], [], []
                for text, lost in zip(part.column(at), part.column(len(columns))):
                    text, dropped = text.as_py() or "", 0
                    if lost.is_valid:
                        gone = {(k["key_hi"], k["key_lo"]) for k in lost.as_py()}
                        lines, long, keys = _line_hashes(text, min_chars)
                        out = {i for i, key in zip(long, map(tuple, keys.tolist())) if key in gone}
                        n_lines.append(len(lines))
                        text, dropped = "\n".join(l for i, l in enumerate(lines) if i not in out), len(out)
                    else:
                        n_lines.append(text.count("\n") + 1)
                    texts.append(text)
                    n_dropped.append(dropped)
                new = [*part.columns[: len(columns)], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
                new[at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(new, [f.name for f in schema])

    return map_batches(joined, shorten, schema)
