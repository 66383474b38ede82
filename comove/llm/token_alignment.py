"""Which tokens of two tokenizers belong together, by sparse products over the bytes of a text.

Every tokenizer gives a matrix that says which bytes each of its tokens holds.  The product of
one with the other's transpose has an entry for every two tokens that share bytes.  With only
the last byte of each token, the entries are the tokens that end together.  These ends cut the
text into groups, and the product over groups links all tokens within one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.llm.common import in_rows_of, map_batches, saved
from comove.llm.packing import ByteTokenizer, byte_ranks

# Products computed at once.
BLOCK = 1 << 22


@dataclass(frozen=True)
class Incidence:
    """A matrix of zeros and ones in rows: the ones of row i are in columns ``columns[start[i]:start[i + 1]]``."""

    start: np.ndarray
    columns: np.ndarray
    width: int

    @staticmethod
    def of(rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> Incidence:
        """From the places of its ones, sorted by row."""
        return Incidence(np.append(0, np.cumsum(np.bincount(rows, minlength=height))), columns, width)

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))
        order = np.argsort(self.columns, kind="stable")
        return Incidence.of(self.columns[order], rows[order], self.width, len(self.start) - 1)

    def times(self, other: Incidence) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row, column and value of the product's entries, row by row, in blocks of bounded size.

        Row i of the product is the sum of those rows of ``other`` that row i names.
        """
        work = np.append(0, np.cumsum(np.diff(other.start)[self.columns]))[self.start]
        height, row = len(self.start) - 1, 0
        while row < height:
            upto = max(row + 1, int(np.searchsorted(work, work[row] + BLOCK, side="right")) - 1)
            named = self.columns[self.start[row] : self.start[upto]]
            count = np.diff(other.start)[named]
            ends = np.cumsum(count)
            place = np.repeat(other.start[named] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
            rows = np.repeat(np.repeat(np.arange(row, upto), np.diff(self.start[row : upto + 1])), count)
            key = rows * other.width + other.columns[place]
            if np.any(key[1:] < key[:-1]):
                key = np.sort(key)
            first = np.flatnonzero(np.diff(key, prepend=-1))
            yield key[first] // other.width, key[first] % other.width, np.diff(np.append(first, len(key)))
            row = upto


def token_bytes(ends: np.ndarray) -> Incidence:
    """Tokens by the bytes that they hold, from the place behind each token."""
    return Incidence(np.append(0, ends), np.arange(ends[-1] if len(ends) else 0), int(ends[-1]) if len(ends) else 0)


def overlap_links(ends_a: np.ndarray, ends_b: np.ndarray):
    """Tokens that share bytes, with the number of bytes."""
    return token_bytes(ends_a).times(token_bytes(ends_b).transposed())


def end_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that end at the same byte, in order."""
    width = int(ends_a[-1]) if len(ends_a) else 0
    a, b = (Incidence(np.arange(len(ends) + 1), ends - 1, width) for ends in (ends_a, ends_b))
    links = list(a.times(b.transposed()))
    return tuple(np.concatenate([np.zeros(0, np.int64), *(block[i] for block in links)]) for i in range(2))


def group_links(ends_a: np.ndarray, ends_b: np.ndarray):
    """Tokens within the same group; groups end where tokens of both sides end."""
    last = end_links(ends_a, ends_b)
    group = [np.searchsorted(last[side], np.arange(len(ends))) for side, ends in enumerate((ends_a, ends_b))]
    a, b = (Incidence(np.arange(len(g) + 1), g, len(last[0])) for g in group)
    return a.times(b.transposed())


class TokenizerPair:
    """Encodes texts with a byte-level tokenizer (A) and a SentencePiece model (B).

    B puts a space before every text, so A gets one, too.
    """

    def __init__(self, byte_json: str, piece_model: bytes):
        self.a = ByteTokenizer(byte_json, plain=True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        ranks = byte_ranks(byte_json)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for data, i in ranks.items():
            self.bytes_a[i] = data
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.sizes = [np.fromiter(map(len, data), np.int64) for data in (self.bytes_a, self.bytes_b)]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids by A and B; none where a side's tokens do not spell the text."""
        encoded = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            spelled = " " + text
            a, data = self.a.encode(spelled).tolist(), spelled.encode("utf-8", "surrogatepass")
            right = text and all(b"".join(map(t.__getitem__, i)) == data for t, i in ((self.bytes_a, a), (self.bytes_b, b)))
            encoded.append(tuple(np.array(ids if right else [], np.int64) for ids in (a, b)))
        return encoded


def vocabulary_sizes(byte_tokenizer: str, piece_model: str) -> tuple[int, int]:
    """How many ids both tokenizers have, without special tokens of the first."""
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        return tuple(map(len, TokenizerPair(a.read(), b.read()).sizes))


class GroupWriter:
    """Writes groups as text: ids of A, a bar, ids of B; a semicolon between groups."""

    def __init__(self, n_a: int, n_b: int):
        self.b_from = 2 * n_a
        names = [f"{i}{mark}" for i in range(n_a) for mark in ",|"] + [f"{i}{mark}" for i in range(n_b) for mark in ",;"]
        self.names = np.array(names, object)

    def write(self, ids: list[np.ndarray], last: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """One string for each token, in the order of writing."""
        out = np.empty(sum(map(len, ids)), np.int64)
        through = [np.append(0, tokens + 1) for tokens in last]  # tokens up to every group's end
        for side in range(2):
            token = np.arange(len(ids[side]))
            code = 2 * ids[side] + side * self.b_from
            code[last[side]] += 1
            group = np.searchsorted(last[side], token)
            out[token + through[1 - side][group + side]] = code
        return self.names[out]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align the tokens that two tokenizers make of every whole text.

    ``byte_tokenizer`` names a byte-level BPE file of the tokenizers library (A),
    ``piece_model`` a SentencePiece model (B).  Strings of special tokens are ordinary text.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (ids such as ``a1,a2|b1;a3|b2,b3``)
    and ``links``: for each two tokens that end together, id of A times the size of B's
    vocabulary plus id of B, as little-endian unsigned 64-bit or, if that suffices, 32-bit
    integers.  Texts that are null or empty, or that B cannot spell, have no tokens.  Rows are
    treated one by one, also if they repeat a doc_id or have none.
    """
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches):
        pair = TokenizerPair(*shared.value)
        n_a, n_b = map(len, pair.sizes)
        writer, code_type = GroupWriter(n_a, n_b), link_type(n_a, n_b)
        for batch in batches:
            for part in in_rows_of(batch, 200):
                encoded = pair.encode([text.as_py() or "" for text in part.column(1)])
                ids = [np.concatenate([row[side] for row in encoded]) for side in range(2)]
                edges = [np.cumsum([0, *(len(row[side]) for row in encoded)]) for side in range(2)]
                # All texts at once: each ends with a token of both sides.
                last = end_links(*(np.cumsum(size[i]) for size, i in zip(pair.sizes, ids)))
                names, codes = writer.write(ids, last), (ids[0][last[0]] * n_b + ids[1][last[1]]).astype(code_type)
                cuts, tokens = np.searchsorted(last[0], edges[0]), edges[0] + edges[1]
                groups = ["".join(names[a:b])[:-1] for a, b in zip(tokens, tokens[1:])]
                links = [codes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                counts = [pa.array(np.diff(x), pa.int64()) for x in (*edges, cuts)]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array(groups), pa.array(links)], names_out)

    names_out = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
    return map_batches(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), align, schema)


def link_type(n_a: int, n_b: int) -> str:
    return "<u4" if n_a * n_b <= 1 << 32 else "<u8"


def count_links(aligned: DataFrame, n_a: int, n_b: int) -> DataFrame:
    """How often each two ids end together: ``pair`` (coded as in ``links``) and ``n``."""

    def count(batches):
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in in_rows_of(batch, 2000):
                new, n = np.unique(np.frombuffer(b"".join(part.column(0).to_pylist()), link_type(n_a, n_b)), return_counts=True)
                pairs, place = np.unique(np.concatenate([pairs, new.astype(np.int64)]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return map_batches(aligned.select("links"), count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, n_a: int, n_b: int) -> DataFrame:
    """Rate every text's links by how common they are in the corpus.

    ``aligned`` comes from :func:`align_tokens`, with any columns but the texts' groups, and
    ``n_a`` and ``n_b`` are the sizes of the vocabularies.  ``links`` is replaced by ``n_links``,
    ``n_best`` (links whose pair is the most frequent one of its id of B, ties included) and
    ``count_sum`` (over the links, how often each pair is linked in the corpus).

    The table of pairs is sent to all executors.  Of two tokens that end together one is an
    end of the other, so a token has no more partners than bytes (twice that if single bytes
    have two ids): some hundred thousand pairs for these vocabularies, whatever the corpus size.
    """
    aligned = saved(aligned)
    counts = count_links(aligned, n_a, n_b).toPandas().sort_values("pair")
    pair, n = counts["pair"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    most = np.zeros(n_b, np.int64)
    np.maximum.at(most, pair % n_b, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pair, n, n == most[pair % n_b]))
    at = aligned.columns.index("links")

    def rate(batches):
        pair, n, best = shared.value
        for batch in batches:
            for part in in_rows_of(batch, 2000):
                links = part.column(at).to_pylist()
                place = np.searchsorted(pair, np.frombuffer(b"".join(links), link_type(n_a, n_b)).astype(np.int64))
                ends = np.cumsum([0, *map(len, links)]) // np.dtype(link_type(n_a, n_b)).itemsize
                sums = [np.diff(np.append(0, np.cumsum(x[place]))[ends]) for x in (best.astype(np.int64), n)]
                columns = [c for i, c in enumerate(part.columns) if i != at]
                columns += [pa.array(x, pa.int64()) for x in (np.diff(ends), *sums)]
                yield pa.RecordBatch.from_arrays(columns, names)

    kept = aligned.drop("links")
    names = [*kept.columns, "n_links", "n_best", "count_sum"]
    schema = kept.schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    return map_batches(aligned, rate, schema)
