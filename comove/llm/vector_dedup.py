"""Near-duplicate vectors by product quantisation and an exact cosine check."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.functions.shipping import ship_package
from comove.llm.common import in_rows_of, map_batches, saved
from comove.llm.graph import connected_components

SUBSPACES = 8
CODES = 32
# Rows of one list that are compared with as many others in one task.
BLOCK = 2048


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters of the rows of ``x`` (fewer if there are fewer rows)."""
    centres = x[np.random.default_rng(3).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        home = _nearest(x, centres)
        counts = np.bincount(home, minlength=len(centres))
        sums = np.stack([np.bincount(home, column, len(centres)) for column in x.T], axis=1)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class Quantiser:
    """Coarse centres (one inverted list each) and codebooks for what the centres leave over."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = k_means(sample, lists)
        self.apart = np.sqrt(np.maximum(((self.centres[:, None, :] - self.centres) ** 2).sum(2), 1e-24))
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.splits = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [k_means(rest[:, s], CODES) for s in self.splits]

    def borders(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every row its own list and how far it is from the border to each other list."""
        distance = (x**2).sum(1)[:, None] - 2 * x @ self.centres.T + (self.centres**2).sum(1)
        home = distance.argmin(1)
        border = (distance - distance.min(1)[:, None]) / (2 * self.apart[home])
        border[np.arange(len(x)), home] = np.inf
        return home, border

    def gaps(self, x: np.ndarray) -> np.ndarray:
        """At (i, j), how near the rows of list i come to the border with list j."""
        home, border = self.borders(x)
        nearest = np.full(self.apart.shape, np.inf)
        for at in np.unique(home):
            nearest[at] = border[home == at].min(0)
        return nearest

    def probes(self, x: np.ndarray, gaps: np.ndarray, radius: float) -> list[np.ndarray]:
        """For every row its own list first, then all lists before it that may hold a row within ``radius``.

        Rows on two sides of a border are at least as far apart as their distances to it
        add up to.  Of two lists only the later one's rows visit the other.
        """
        home, border = self.borders(x)
        near = (border + gaps.T[home] <= radius + 1e-6) & (np.arange(len(gaps)) < home[:, None])
        return [np.concatenate([[h], np.flatnonzero(n)]) for h, n in zip(home, near)]

    def near(self, queries: np.ndarray, stored: np.ndarray, at: int, radius: float) -> np.ndarray:
        """Pairs (query, stored) of list ``at`` that may lie within ``radius``.

        A stored row is known by its codes and how far they are off; a query reads its
        distance to the codes from a table.
        """
        queries, rest = queries - self.centres[at], stored - self.centres[at]
        distance, off = np.zeros((len(queries), len(stored))), np.zeros(len(stored))
        for split, book in zip(self.splits, self.books):
            codes = _nearest(rest[:, split], book)
            off += ((rest[:, split] - book[codes]) ** 2).sum(1)
            distance += ((queries[:, split][:, None] - book) ** 2).sum(2)[:, codes]
        return np.argwhere(np.sqrt(distance) <= radius + np.sqrt(off) + 1e-9)


def _component_of_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the pairs with the least node that it reaches through them."""
    nodes, both = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = both[: len(a)], both[len(a) :]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors with a label, with their least id (``node``) and number of copies (``n``)."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    usable = usable.where(finite & F.exists("embedding", lambda v: v != 0))
    return usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("n"))


def link_near_vectors(
    vectors: DataFrame, least_cosine: float = 0.98, sample_rows: int = 20_000, lists: int | None = None
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (least vec_id reachable) and ``kept`` (whether that is the row itself).

    The quantiser is fitted on about ``sample_rows`` rows at most; every row is indexed.
    Unit vectors of a pair are at most ``sqrt(2 - 2 * least_cosine)`` apart.  Every list
    that may hold a vector so near is searched, so no link is lost; a list is passed
    over only if its vectors stay too far from the border.  Candidates are checked by
    their cosine in double precision.  Equal vectors are compared once.  ``lists`` is
    the number of lists; without it, it grows with the table up to 1024.

    Vectors that are null, empty or zero, or hold null or non-finite components, and
    rows without label or id, link with nothing.  Rows that repeat an id count as copies.
    Vectors of another length than most are compared among themselves only.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    distinct = saved(_usable(vectors).withColumn("width", F.size("embedding")))
    total = distinct.count()
    widths = [r["width"] for r in distinct.groupBy("width").count().orderBy(F.desc("count"), "width").collect()]
    found = [_links_of_width(distinct.where(F.col("width") == w), total, w, least_cosine, sample_rows, lists) for w in widths]
    own = distinct.select("label", "embedding", "node", "n")
    if found:
        links = found[0]
        for more in found[1:]:
            links = links.unionByName(more)
        links = saved(links)
        counts = links.where("root IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
        parts = connected_components(links.where("root IS NOT NULL").select(F.col("node").alias("a"), F.col("root").alias("b")))
        own = own.join(counts, "node", "left").join(parts, "node", "left")
    else:
        own = own.selectExpr("*", "0L AS links", "node AS component")
    own = own.selectExpr("label", "embedding", "coalesce(links, 0) + n - 1 AS n_links", "coalesce(component, node) AS component_id")
    joined = vectors.join(own, ["label", "embedding"], "left").withColumn(
        "component_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    )
    return joined.select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.col("component_id").cast("long").alias("component_id"),
        (F.col("vec_id") == F.col("component_id")).alias("kept"),
    )


def _gaps(source: DataFrame, quantiser: Quantiser, width: int) -> np.ndarray:
    """The quantiser's ``gaps`` over all rows; only one row per list leaves the executors."""

    def measure(batches):
        nearest = np.full(quantiser.apart.shape, np.inf)
        for batch in batches:
            for part in in_rows_of(batch, 500):
                np.minimum(nearest, quantiser.gaps(_unit_rows(part, width)), out=nearest)
        used = np.flatnonzero(np.isfinite(nearest).any(1))
        gaps = pa.array([nearest[at].tobytes() for at in used], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), gaps], ["list", "gaps"])

    def least(group: pd.DataFrame) -> pd.DataFrame:
        nearest = np.min([np.frombuffer(g) for g in group["gaps"]], axis=0)
        return pd.DataFrame({"list": group["list"].iloc[:1], "gaps": [nearest.tobytes()]})

    found = map_batches(source, measure, "list int, gaps binary").groupBy("list").applyInPandas(least, "list int, gaps binary")
    gaps = np.full(quantiser.apart.shape, np.inf)
    for row in found.collect():
        gaps[row["list"]] = np.frombuffer(row["gaps"])
    return gaps


def _unit_rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links_of_width(
    rows: DataFrame, total: int, width: int, least_cosine: float, sample_rows: int, lists: int | None
) -> DataFrame:
    """``node`` with either ``links`` (rows linked in one block) or ``root`` (a node it is connected to)."""
    share = int(1_000_000 * min(1.0, sample_rows / max(total, 1)))
    sample = rows.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < max(share, 1)).select("embedding").toPandas()
    points = np.array(sample["embedding"].tolist(), float).reshape(-1, width)
    if not len(points):
        points = np.eye(1, width)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    quantiser = Quantiser(points, lists or int(min(1024, max(1, math.sqrt(total) / 2))))
    radius = math.sqrt(2 - 2 * least_cosine)

    def index(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                x = _unit_rows(part, width)
                probes = quantiser.probes(x, gaps, radius)
                row = pa.array(np.repeat(np.arange(len(x)), list(map(len, probes))))
                own = np.concatenate([np.arange(len(p)) == 0 for p in probes]) if len(x) else np.zeros(0, bool)
                lists = np.concatenate(probes) if len(x) else np.zeros(0)
                columns = [part.column(i).take(row) for i in range(4)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(lists, pa.int32()), pa.array(own)], names)

    names = ["label", "embedding", "node", "n", "list", "own"]
    schema = f"label {rows.schema['label'].dataType.simpleString()}, embedding array<double>, node long, n long, list int, own boolean"
    source = rows.select("label", F.col("embedding").cast("array<double>"), F.col("node").cast("long"), "n")
    gaps = _gaps(source, quantiser, width)
    indexed = map_batches(source, index, schema)
    # Long lists are cut into blocks of stored rows and blocks of queries, which meet in separate tasks.
    sizes = indexed.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cut = indexed.join(sizes, ["label", "list"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asked = cut.select("*", F.lit(False).alias("stored"), F.col("block").alias("q"), every.alias("s"))
    stored = cut.where("own").select("*", F.lit(True).alias("stored"), F.col("block").alias("s"), every.alias("q"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asked, stored = group[~group["stored"]], group[group["stored"]]
        empty = pd.DataFrame({"node": [], "links": [], "root": []})
        if not len(asked) or not len(stored):
            return empty
        x, y = (np.array(g["embedding"].tolist(), float) for g in (asked, stored))
        x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
        a, b = asked["node"].to_numpy(), stored["node"].to_numpy()
        pairs = quantiser.near(x, y, int(group["list"].iloc[0]), radius)
        pairs = pairs[a[pairs[:, 0]] != b[pairs[:, 1]]]
        exact = np.concatenate([np.zeros(0)] + [
            np.einsum("ij,ij->i", x[p[:, 0]], y[p[:, 1]]) for p in np.array_split(pairs, len(pairs) // 100_000 + 1)
        ])
        pairs = pairs[exact >= least_cosine]
        if not len(pairs):
            return empty
        links = np.bincount(pairs[:, 0], stored["n"].to_numpy()[pairs[:, 1]], len(a))
        # Rows of the list itself meet in both directions; a visitor's links count for both ends here.
        visits = pairs[~asked["own"].to_numpy(bool)[pairs[:, 0]]]
        back = np.bincount(visits[:, 1], asked["n"].to_numpy()[visits[:, 0]], len(b))
        nodes, roots = _component_of_pairs(a[pairs[:, 0]], b[pairs[:, 1]])
        counted = pd.DataFrame(
            {"node": np.concatenate([a[links > 0], b[back > 0]]), "links": np.concatenate([links[links > 0], back[back > 0]])}
        )
        return pd.concat([counted, pd.DataFrame({"node": nodes, "root": roots})])[["node", "links", "root"]]

    def typed(group: pd.DataFrame) -> pd.DataFrame:
        return compare(group).astype({"node": "int64", "links": "Int64", "root": "Int64"})

    ship_package()
    blocks = asked.unionByName(stored).select("label", "list", "q", "s", "stored", "own", "node", "n", "embedding")
    return blocks.groupBy("label", "list", "q", "s").applyInPandas(typed, "node long, links long, root long")
