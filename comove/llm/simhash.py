"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.llm.common import in_rows_of, map_batches, saved
from comove.llm.graph import connected_components

SEED = 42
# Shards with more fingerprints than this are split by longer common parts.
MOST_IN_SHARD = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        count = len(words) - shingle + 1
    else:
        shingles, count = [b" ".join(words)], 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed long."""

    def mark(batches):
        for batch in batches:
            for part in in_rows_of(batch, 1000):
                codes = np.array([fingerprint(text.as_py(), shingle) for text in part.column(1)], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return map_batches(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), mark, "doc_id long, code long")


class BKTree:
    """Codes arranged by Hamming distance: a child hangs on its parent's edge of their distance."""

    def __init__(self):
        self.codes: list[int] = []
        self.children: list[dict[int, int]] = []

    def near_then_add(self, code: int, radius: int) -> list[int]:
        """Positions of the codes within ``radius`` of ``code``, which is then added."""
        near, stack = [], [0] if self.codes else []
        while stack:
            at = stack.pop()
            distance = (self.codes[at] ^ code).bit_count()
            if distance <= radius:
                near.append(at)
            edges = self.children[at]
            for edge in range(distance - radius, distance + radius + 1):
                if edge in edges:
                    stack.append(edges[edge])
        at = 0
        while self.codes:
            edges, distance = self.children[at], (self.codes[at] ^ code).bit_count()
            if distance not in edges:
                edges[distance] = len(self.codes)
                break
            at = edges[distance]
        self.codes.append(code)
        self.children.append({})
        return near


def linked_groups(codes: list[int], radius: int) -> list[int]:
    """For every code the position of the first code of its group, groups being joined by near codes."""
    tree, first = BKTree(), list(range(len(codes)))

    def root(i: int) -> int:
        while first[i] != i:
            first[i] = first[first[i]]
            i = first[i]
        return i

    for i, code in enumerate(codes):
        for j in tree.near_then_add(code & 0xFFFFFFFFFFFFFFFF, radius):
            a, b = root(i), root(j)
            first[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(codes))]


def _shards(codes: DataFrame, blocks: int, radius: int) -> DataFrame:
    """One row per code and choice of ``blocks - radius`` of its blocks of bits, with these bits as key.

    Two codes that differ in at most ``radius`` bits agree on all but ``radius``
    blocks, so they share at least one key.
    """
    width = 64 // blocks
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << width) - 1) << (width * b) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.struct(F.lit(i).alias("part"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
    return codes.select("code", "node", F.explode(keys).alias("key"))


def _links(codes: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` between nodes that connect all codes within ``radius`` bits of each other."""
    shards = _shards(codes, radius + 2, radius)
    sizes = shards.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    crowded = saved(sizes.where(F.col("n") > MOST_IN_SHARD).select("key"))
    finer = _shards(shards.join(crowded, "key").select("code", "node").distinct(), 4 * radius, radius)
    usual = shards.join(crowded, "key", "left_anti")
    trees = (
        usual.unionByName(finer)
        .groupBy("key")
        .agg(F.collect_list("code").alias("codes"), F.collect_list("node").alias("nodes"))
        .where(F.size("codes") > 1)
        .select("codes", "nodes")
    )

    def connect(batches):
        for batch in batches:
            a, b = [], []
            for codes, nodes in zip(batch.column(0), batch.column(1)):
                nodes = nodes.as_py()
                for i, j in enumerate(linked_groups(codes.as_py(), radius)):
                    if i != j:
                        a.append(nodes[i])
                        b.append(nodes[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return map_batches(trees, connect, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id reachable.  The fingerprint has a bit set where over half of
    the hashes of all ``shingle``-word windows have it; A to Z count in lower
    case.  Null and wordless texts have fingerprint 0 and link like others.  Rows
    without doc_id get a component only through documents that have one; repeated
    rows give repeated rows.

    Each distinct fingerprint is handled once.  Fingerprints that agree in enough
    bits share a shard, whose BK-tree is searched within the radius; no tree is
    sent to all executors, because trees grow with the corpus.
    """
    marked = saved(fingerprints(docs, shingle))
    codes = saved(marked.groupBy("code").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"))
    components = connected_components(_links(codes, radius))
    label = codes.join(components, "node", "left").selectExpr("code", "coalesce(component, node) AS component_id")
    return marked.join(label, "code", "left").selectExpr(
        "doc_id", "lower(lpad(hex(code), 16, '0')) AS fingerprint", "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 2, last: bool = False) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    With ``last``, the one with the largest.  Rows without doc_id stay.
    """
    groups = near_duplicate_groups(docs, shingle, radius)
    if last:
        groups = saved(groups.where("doc_id IS NOT NULL").select("doc_id", "component_id"))
        keepers = groups.groupBy("component_id").agg(F.max("doc_id").alias("doc_id")).select("doc_id")
        losers = groups.select("doc_id").distinct().join(keepers, "doc_id", "left_anti")
    else:
        losers = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(losers, "doc_id", "left_anti").select(docs.columns)
