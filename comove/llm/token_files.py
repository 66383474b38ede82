"""Token ids on disk: Arrow files of equally long sequences that can be opened at any place.

A file holds record batches of ``BATCH`` sequences.  Ids and masks are fixed-size lists, so
sequence ``i`` lies at a known place of a known batch and is read without copying, from a
memory map if the file is local.  Ids take two bytes if the vocabulary allows.  The texts of a file follow each other without gaps across
its sequences; only the last one is padded.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comove.llm.common import in_rows_of, map_batches
from comove.sources.storage import file_system

# Sequences in a record batch; all batches of a file but the last are full.
BATCH = 64
FILES_SCHEMA = "path string, part int, n_ids long, n_docs long"


def _without_space_rule(tokenizer_json: str) -> str:
    """The tokenizer without the slow rule that shortens white space, where none reaches a token."""
    content = json.loads(tokenizer_json)
    rules = (content.get("normalizer") or {}).get("normalizers", [])
    shorten = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    rules[:] = [rule for rule in rules if rule != shorten]
    return json.dumps(content)


class WordTokenizer:
    """Ids of a tokenizer that never joins characters across white space.

    It encodes every distinct word once and remembers a bounded number of them.  New words go
    to the library in long texts, between marks that are tokens of their own.
    """

    most_words = 1_000_000
    mark, words_at_once = "\x01", 100

    def __init__(self, tokenizer_json: str):
        # Every Spark task has one core; threads of the library would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(_without_space_rule(tokenizer_json))
        self.mark_id = self.library.encode(self.mark, add_special_tokens=False).ids[-1]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_new(self, words: list[str]) -> None:
        between, step = f" {self.mark} ", self.words_at_once
        texts = [between.join([*words[i : i + step], ""]) for i in range(0, len(words), step)]
        ids = [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(ids)
        marks = np.flatnonzero(ids == self.mark_id)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.first = np.append(self.first, self.first[-1] + marks - np.arange(len(marks)))
        self.ids = np.append(self.ids, np.delete(ids, marks))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Places of the words in the remembered table; new words are encoded and added."""
        if len(self.known) > self.most_words:
            self._forget()
        places = list(map(self.known.get, words))
        if None in places:
            new = [word for word, place in zip(words, places) if place is None]
            self._encode_new(new)
            added = iter(range(len(self.known) - len(new), len(self.known)))
            places = [next(added) if place is None else place for place in places]
        return np.array(places, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has; a null has none."""
        texts = texts.fill_null("")
        if pc.any(pc.match_substring(texts, self.mark)).as_py():
            encoded = [self.library.encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
            return np.array([i for ids in encoded for i in ids], np.uint32), np.array(list(map(len, encoded)), np.int64)
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        word = self._numbers(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        first, count = self.first[word], self.first[word + 1] - self.first[word]
        ends = np.append(0, np.cumsum(count))
        ids = self.ids[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        return ids, np.diff(ends[offsets])


class _SequenceWriter:
    """Cuts a stream of ids into sequences and appends them to an Arrow file."""

    def __init__(self, path: str, length: int, id_type: np.dtype):
        self.length, self.n_ids, self.n_docs = length, 0, 0
        system, place = file_system(path)
        system.create_dir(place.rsplit("/", 1)[0])
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(id_type), length)), ("mask", pa.list_(pa.bool_(), length)),
            ("ends", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())),
        ])
        self.sink = system.open_output_stream(place)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.ids = np.zeros(0, id_type)
        # Documents not yet written: where each ends in ``ids``, and its doc_id.
        self.ends, self.docs = np.zeros(0, np.int64), pa.array([], pa.int64())

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents; each has at least one id."""
        self.n_ids, self.n_docs = self.n_ids + len(ids), self.n_docs + len(doc_ids)
        self.ends = np.append(self.ends, len(self.ids) + np.cumsum(counts))
        self.ids = np.append(self.ids, ids.astype(self.ids.dtype))
        self.docs = pa.concat_arrays([self.docs, doc_ids])
        while len(self.ids) >= BATCH * self.length:
            self._write(BATCH * self.length)

    def _write(self, count: int) -> None:
        """Write the first ``count`` ids, padded to whole sequences."""
        padding, length = -count % self.length, self.length
        ended = np.searchsorted(self.ends, count, side="right")
        last = self.ends[:ended] - 1
        offsets = pa.array(np.searchsorted(last, np.arange(0, count + padding + 1, length)), pa.int32())
        values = pa.array(np.pad(self.ids[:count], (0, padding))), pa.array(np.arange(count + padding) < count)
        columns = [pa.FixedSizeListArray.from_arrays(v, length) for v in values]
        columns += [pa.ListArray.from_arrays(offsets, v) for v in (pa.array(last % length, pa.int32()), self.docs[:ended])]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.ids, self.ends, self.docs = self.ids[count:], self.ends[ended:] - count, self.docs[ended:]

    def close(self) -> None:
        if len(self.ids):
            self._write(len(self.ids))
        self.file.close()
        self.sink.close()


class TokenFile:
    """One file of sequences, opened for random access."""

    def __init__(self, path: str):
        system, place = file_system(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(place) if local else system.open_input_file(place))

    def __len__(self) -> int:
        batches = self.file.num_record_batches
        return (batches - 1) * BATCH + self.file.get_batch(batches - 1).num_rows if batches else 0

    def sequence(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids of a sequence and its mask (false: padding), as views of the file."""
        batch, row = self.file.get_batch(number // BATCH), number % BATCH
        if not 0 <= row < batch.num_rows:
            raise IndexError(number)
        return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values

    def batches(self):
        """Per batch: all ids in a row, the place behind every document that ends there, and its doc_id."""
        for number in range(self.file.num_record_batches):
            batch = self.file.get_batch(number)
            ids, ends = batch.column(0), batch.column(2)
            row = np.repeat(np.arange(len(ends)), np.diff(ends.offsets.to_numpy()))
            yield ids.flatten().to_numpy(), row * ids.type.list_size + ends.flatten().to_numpy() + 1, batch.column(3).flatten()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write all ids in ascending doc_id order.

    ``tokenizer_path`` names a file of the tokenizers library whose tokens never hold white
    space.  Texts are sorted by range, so every task writes one file of the order, of
    bounded memory.  ``folder`` is new and on storage that all executors share.  A task that
    runs twice writes two files; only that in the list ``folder/files`` counts.

    Returns that list: ``path``, ``part`` (place in the order), ``n_ids`` and ``n_docs``.
    A null or empty text is its end id alone.  Rows without doc_id come first; rows that
    repeat a doc_id are all written, ordered by a hash of their text.  No rows give no files.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def write(batches):
        writer, task = None, TaskContext.get()
        path = f"{folder}/ids-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        for batch in batches:
            if batch.num_rows and writer is None:
                tokenizer = WordTokenizer(shared.value)
                id_type = np.min_scalar_type(max(tokenizer.library.get_vocab_size(), end_id))
                writer = _SequenceWriter(path, length, id_type)
            for part in in_rows_of(batch, 2000):
                ids, counts = tokenizer.encode(part.column(1))
                writer.add(part.column(0), np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        if writer:
            writer.close()
            row = [path], [task.partitionId()], [writer.n_ids], [writer.n_docs]
            types = pa.string(), pa.int32(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(list(map(pa.array, row, types)), ["path", "part", "n_ids", "n_docs"])

    # The row number splits a doc_id that very many equal rows repeat.
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_hash"), F.monotonically_increasing_id().alias("_row")
    )
    order = ["doc_id", "_hash", "_row"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    map_batches(ordered, write, FILES_SCHEMA).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files of ``folder``, one file per task.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """
    files = spark.read.parquet(f"{folder}/files")
    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")  # one row per file
    placed = files.select("path", before.alias("start"))

    def documents(file: TokenFile, start: int):
        crc, n_tokens = 0, 0
        for ids, ends, doc_ids in file.batches():
            ids, data, edges = ids.astype("<u4"), [], [0, *ends.tolist()]
            view = memoryview(ids).cast("B")
            for a, b in zip(edges, edges[1:]):
                data.append((start, n_tokens + b - a, zlib.crc32(view[4 * a : 4 * b], crc)))
                start, crc, n_tokens = start + n_tokens + b - a, 0, 0
            crc = zlib.crc32(view[4 * edges[-1] :], crc)
            n_tokens += len(ids) - edges[-1]
            columns = [pa.array(c, pa.int64()) for c in (zip(*data) if data else [[]] * 3)]
            yield pa.RecordBatch.from_arrays([doc_ids, *columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    def read(batches):
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                yield from documents(TokenFile(path), start)

    spread = placed.repartitionByRange(max(1, files.count()), "start")
    return map_batches(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")
