"""SentencePiece BPE encoding and decoding by a table of last tokens.

Byte-pair encoding has a useful property: the tokens of a text's prefix end in one
particular token, and two tokens can stand side by side exactly if no merge across
their border would have come first.  So a text is read once: an automaton lists the
pieces that end at each place, the one compatible with the token before it is
stored, and the ids are recovered backwards from the end.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from comove.llm.common import in_rows_of, map_batches

SPACE = "▁"
NORMAL, BYTE = 1, 6
# Texts fall apart before a space and around a line break: no piece reaches across these.
UNITS = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")


@dataclass(frozen=True)
class PieceTable:
    """Pieces by id, and how each merged piece came about: its rank, left part and right part.

    ``spaces`` has the ids for runs of fewer spaces than the longest piece of spaces has.
    """

    pieces: list[str]
    ids: dict[str, int]
    rank: dict[int, int]
    parts: dict[int, tuple[int, int]]
    first_byte: int
    end_id: int
    spaces: list[list[int]]


def _merge(text: str, score: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Plain byte-pair encoding of a short text, and the last pair that it merged."""
    symbols, last = list(text), None
    while True:
        pairs = [(-score[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in score]
        if not pairs:
            return symbols, last
        i = min(pairs)[1]
        last = (symbols[i], symbols[i + 1])
        symbols[i : i + 2] = ["".join(last)]


def read_piece_table(model_path: str) -> PieceTable:
    """Build the table from a SentencePiece BPE model file."""
    model = model_format.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    pieces = [p.piece for p in model.pieces]
    normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
    score = {piece: model.pieces[i].score for piece, i in normal.items()}
    order = {piece: n for n, piece in enumerate(sorted(score, key=lambda p: -score[p]))}
    ids, rank, parts = {}, {}, {}
    for piece, i in normal.items():
        if len(piece) == 1:
            ids[piece], rank[i] = i, -1
        elif piece.strip(SPACE):
            symbols, last = _merge(piece, score)
            if symbols == [piece]:  # others never arise
                ids[piece], rank[i], parts[i] = i, order[piece], (normal[last[0]], normal[last[1]])
    longest = max((len(p) for p in normal if not p.strip(SPACE)), default=1)
    spaces = [[normal[s] for s in _merge(SPACE * n, score)[0]] for n in range(longest + 1)]
    first_byte = next(i for i, p in enumerate(model.pieces) if p.type == BYTE)
    return PieceTable(pieces, ids, rank, parts, first_byte, model.trainer_spec.eos_id, spaces)


class PieceCodec:
    """Encodes and decodes single units of text with a piece table."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.merged = {pair: table.rank[i] for i, pair in table.parts.items()}
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in table.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Whether encoding can leave these tokens side by side.

        The later merge of the two is undone, again and again; at no time may the
        parts at the border have had an earlier merge with each other.  Of equal
        merges the left one comes first.
        """
        known = self.fits.get((left, right))
        if known is None:
            rank, parts, a, b, limit = self.table.rank, self.table.parts, left, right, float("inf")
            while True:
                if self.merged.get((a, b), float("inf")) < limit:
                    known = False
                    break
                if rank[a] < 0 and rank[b] < 0:
                    known = True
                    break
                if rank[a] > rank[b]:
                    limit, a = rank[a], parts[a][1]
                else:
                    limit, b = rank[b] + 0.5, parts[b][0]
            self.fits[left, right] = known
        return known

    def _encode_word(self, word: str) -> list[int]:
        last = [-1] * (len(word) + 1)  # the last token of every prefix; below 0: a character without piece
        fits = self.fits
        for at, (token, length) in self.automaton.iter(word):
            if last[at + 1] >= 0:
                continue
            left = last[at + 1 - length] if at + 1 > length else -1
            if left >= 0:
                fit = fits.get((left, token))
                if fit is None:
                    fit = self.compatible(left, token)
                if not fit:
                    continue
            last[at + 1] = token
        ids, end, pieces = [], len(word), self.table.pieces
        while end:
            if last[end] >= 0:
                ids.append(last[end])
                end -= len(pieces[last[end]])
            else:
                data = word[end - 1].encode("utf-8", "surrogatepass")
                ids.extend(self.table.first_byte + b for b in reversed(data))
                end -= 1
        return ids[::-1]

    def encode(self, unit: str) -> list[int]:
        """The ids of a unit: spaces, then characters other than spaces."""
        word = unit.lstrip(SPACE)
        spaces = len(unit) - len(word)
        ids = self._encode_word(SPACE + word) if spaces else self._encode_word(word)
        if spaces > 1:
            alone = self.table.spaces[1]
            run = spaces if ids[:1] == alone else spaces - 1
            most = len(self.table.spaces) - 1
            ids = self.table.spaces[most] * (run // most) + self.table.spaces[run % most] + ids[spaces - run == 0 :]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids, in which spaces are still marked."""
        first, pieces, data = self.table.first_byte, self.table.pieces, b""
        for i in ids:
            data += bytes([i - first]) if first <= i < first + 256 else pieces[i].encode()
        return data.decode("utf-8", "replace")


class _Remembered(dict):
    """A dictionary that fills itself by a function."""

    def __init__(self, fill):
        super().__init__()
        self.fill = fill

    def __missing__(self, key):
        value = self[key] = self.fill(key)
        return value


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text with an end id, and decode the ids again.

    Returns ``doc_id``, ``n_tokens`` (with the end id), ``ids`` (decimal, joined by a space)
    and ``decoded``.  A null text is empty and has the end id alone.
    """
    table = read_piece_table(model_path)

    def run(batches):
        codec = PieceCodec(table)
        encoded = _Remembered(lambda unit: "".join(f"{i} " for i in codec.encode(unit)))
        decoded = _Remembered(lambda ids: codec.decode(list(map(int, ids.split()))))
        end = str(table.end_id)
        for batch in batches:
            for part in in_rows_of(batch, 500):
                rows = []
                for text in part.column(1):
                    text = text.as_py()
                    units = UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else []
                    ids = list(map(encoded.__getitem__, units))
                    back = "".join(map(decoded.__getitem__, ids)).replace(SPACE, " ")[1:]
                    ids = "".join(ids) + end
                    rows.append((ids.count(" ") + 1, ids, back))
                    if len(encoded) > 400_000:
                        encoded.clear()
                        decoded.clear()
                columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_tokens", "ids", "decoded"])

    schema = "doc_id long, n_tokens long, ids string, decoded string"
    return map_batches(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), run, schema)
