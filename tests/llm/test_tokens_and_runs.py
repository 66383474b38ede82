"""Token files, token alignment and periodic runs against plain versions of their definitions."""

from __future__ import annotations

import collections
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from comove.llm import jobs, periodic_runs, token_alignment, token_files

SCHEMA = "doc_id long, text string, ids string, start string, links string"
WORDS, BYTES, PIECES = map(jobs.tokenizer_file, ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))


def invented_texts() -> list[tuple]:
    """Made-up texts: nulls, empty, long, repeated and repeating ones, with odd characters."""
    rng = random.Random(3)
    signs = ["a", "B", "'s", " ", "  ", "\n", "\t", "\x1c", "\xa0", "#", "<|endoftext|>", "</s>", "é", "é", "漢", "👍🏽", "▁", "\r", "0", "tion"]
    texts = [None, "", " ", "#", "a " * 2_000, "one two three four five " * 9, "ha " * 24 + "end", "\n".join("xyz" * 40)]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(120)]
    rows = [(i * 7 % 131, text, "clash", "clash", None) for i, text in enumerate(texts)]
    return rows + rows[3:6] + [(None, "no id", None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_texts(), SCHEMA).repartition(3)


def values(rows) -> collections.Counter:
    return collections.Counter(tuple(row) for row in rows)


def test_token_files_hold_every_id_in_order(spark, docs, tmp_path):
    folder, library = f"{tmp_path}/ids", Tokenizer.from_file(WORDS)
    files = token_files.write_token_files(docs, folder, WORDS, end_id=2, length=64).orderBy("part").collect()
    found = token_files.read_token_files(spark, folder).collect()
    encode = lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 2]
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    expected = values((i, len(ids := encode(text)), crc(ids)) for i, text, *_ in invented_texts())
    assert values((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    found.sort(key=lambda r: r.start)
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids) and [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    # Single sequences are read in place; together they are all ids.
    stored = []
    for row in files:
        file = token_files.TokenFile(row.path)
        for number in reversed(range(len(file))):
            sequence, mask = file.sequence(number)
            assert len(sequence) == len(mask) == 64 and not sequence.flags.owndata
            assert mask.true_count == 64 or number == len(file) - 1
        stored += [i for n in range(len(file)) for i in file.sequence(n)[0][: file.sequence(n)[1].true_count].tolist()]
        with pytest.raises(IndexError):
            file.sequence(len(file))
    assert zlib.crc32(np.array(stored[: found[0].n_tokens], "<u4").tobytes()) == found[0].ids_crc32
    assert len(stored) == sum(r.n_tokens for r in found)


def test_word_tokenizer_forgets_and_goes_on():
    import pyarrow as pa

    with open(WORDS, encoding="utf-8") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    tokenizer.most_words = 3
    texts = pa.array(["one two three four", "five one", None, "two"])
    first = [x.tolist() for x in tokenizer.encode(texts)]
    assert [x.tolist() for x in tokenizer.encode(texts)] == first and first[1][2] == 0


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def test_tokens_align_by_their_bytes(docs):
    with open(BYTES, encoding="utf-8") as a, open(PIECES, "rb") as b:
        pair = token_alignment.TokenizerPair(a.read(), b.read())
    library, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    expected, counts = [], collections.Counter()
    for doc_id, text, *_ in invented_texts():
        a, b = library.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        if not text or "▁" in text:
            a, b = [], []
        ends = [[end for _, end in spans([table[i] for i in ids])] for table, ids in ((pair.bytes_a, a), (pair.bytes_b, b))]
        groups, links, start = [], [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, side) if start < e <= end] for ids, side in zip((a, b), ends)])
            links.append((groups[-1][0][-1], groups[-1][1][-1]))
            start = end
        counts.update(links)
        text_of = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected.append((doc_id, len(a), len(b), text_of, links))
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    aligned = token_alignment.align_tokens(docs, BYTES, PIECES)
    assert values((r.doc_id, r.n_a, r.n_b, r.groups) for r in aligned.collect()) == values(e[:4] for e in expected)
    rated = token_alignment.rate_links(aligned.drop("groups"), *token_alignment.vocabulary_sizes(BYTES, PIECES))
    sums = [(e[0], len(e[4]), sum(counts[l] == most[l[1]] for l in e[4]), sum(counts[l] for l in e[4])) for e in expected]
    assert values((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in rated.collect()) == values(sums)


@pytest.mark.parametrize("block", [1, 7, 1 << 22])
def test_links_by_overlap_and_group(monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK", block)
    rng = random.Random(6)
    for _ in range(50):
        size = rng.randint(1, 30)
        sides = [[*sorted(rng.sample(range(1, size), rng.randint(0, size - 1))), size] for _ in range(2)]
        ranges = [list(zip([0, *ends], ends)) for ends in sides]
        ends = [np.array(side) for side in sides]
        shared = {(i, j): min(b, d) - max(a, c) for i, (a, b) in enumerate(ranges[0]) for j, (c, d) in enumerate(ranges[1]) if min(b, d) > max(a, c)}
        entries = lambda blocks: {(i, j): n for block in blocks for i, j, n in zip(*(x.tolist() for x in block))}
        assert entries(token_alignment.overlap_links(*ends)) == shared
        cuts = sorted(set(sides[0]) & set(sides[1]))
        group = lambda end: sum(cut < end for cut in cuts)
        together = {(i, j): 1 for i, a in enumerate(sides[0]) for j, b in enumerate(sides[1]) if group(a) == group(b)}
        assert entries(token_alignment.group_links(*ends)) == together


def longest_lyndon_words(symbols: list[int]) -> list[int]:
    is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
    n = len(symbols)
    return [max(j - i for j in range(i + 1, n + 1) if is_lyndon(symbols[i:j])) for i in range(n)]


def runs_by_definition(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[q:] == run[: len(run) - q] for q in range(1, period))
            if end > start and len(run) >= max(least, times * period) and not smaller:
                runs.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_lyndon_words_and_runs_by_definition():
    rng = random.Random(2)
    for _ in range(400):
        symbols = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 14))]
        assert periodic_runs.lyndon_lengths(symbols) == longest_lyndon_words(symbols)
        texts = []
        for _ in range(3):
            parts = [[b"%d" % rng.randrange(3) for _ in range(rng.randint(1, 7))] * rng.choice([1, 1, 3, 9]) for _ in range(rng.randint(0, 6))]
            texts.append(sum(parts, []))
        for least, times in ((2, 2), (8, 3), (24, 3)):
            for text, runs in zip(texts, periodic_runs.runs_of_texts(texts, least, times)):
                found = sorted(map(tuple, runs.tolist()), key=lambda run: (run[0], run[2]))
                assert found == runs_by_definition(text, least, times)


def test_runs_are_cut_to_their_first_period(docs):
    found = periodic_runs.find_periodic_runs(docs).collect()
    expected = []
    for doc_id, text, *_ in invented_texts():
        words = (text or "").encode().split()
        runs = [(0, 2_000, 1)] if len(words) == 2_000 else runs_by_definition(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, tuple(runs), " ".join(w.decode() for i, w in enumerate(words) if i not in gone)))
    assert values((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == values(expected)
    assert sum(bool(r.runs) for r in found) >= 3


def test_run_digests_name_the_best_run(spark):
    text = "a b " * 20 + "c " * 30 + "d " * 30 + "e"
    (row,) = jobs.periodic_run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert tuple(row)[:6] == (1, 3, 40, 30, 1, 30_000)


def test_tables_without_rows(spark, tmp_path):
    nothing = spark.createDataFrame([], SCHEMA)
    token_files.write_token_files(nothing, f"{tmp_path}/ids", WORDS, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/ids").count() == 0
    aligned = token_alignment.align_tokens(nothing, BYTES, PIECES)
    assert token_alignment.rate_links(aligned, 10, 10).count() == 0
    assert jobs.periodic_run_digests(nothing).count() == 0
