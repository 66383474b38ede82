"""Every text operator against a plain version of its definition, on small invented rows."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from comove.llm import (
    jobs,
    line_dedup,
    packing,
    piece_tokens,
    quality_classifier,
    quality_rules,
    repeated_text,
    sharding,
    simhash,
    toxicity,
    vector_dedup,
)

SCHEMA = "doc_id long, text string, lang string, n_lines string"
BYTE_MODEL, PIECE_MODEL = (jobs.tokenizer_file(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def invented_texts() -> list[tuple]:
    """Made-up texts: common lines and passages, copies, near copies, nulls, empty and long ones."""
    rng = random.Random(5)
    words = [a + b for a in ("ba", "lo", "mi", "tu", "é") for b in ("ne", "ra", "shi", "x", "漢")]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    common, passage, long = sentence(12), sentence(40), sentence(60)
    texts = [None, "", " \n ", "one", "Two words", common, passage * 3, long, long, long + " end", sentence(6000)]
    texts += [f"{sentence(20)}\n  {common.upper() if i % 2 else common}\t\n{sentence(9)}{passage}" for i in range(8)]
    return [(i, text, None, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in invented_texts()}


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_quality_rules_count_by_definition(docs, texts):
    for row in quality_rules.apply_quality_rules(docs).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert not (row.kept and len(words) < 50)


def widespread_lines(texts, min_docs):
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            if len(key := lower(line.strip(" \t\n\x0b\f\r"))) >= 40:
                holders[key].add(i)
    return {key: max(ids) for key, ids in holders.items() if len(ids) >= min_docs}


def without_lines(texts, min_docs=5):
    keeper = widespread_lines(texts, min_docs)
    stays = lambda i, line: keeper.get(lower(line.strip(" \t\n\x0b\f\r")), i) == i
    return {i: "\n".join(line for line in text.split("\n") if stays(i, line)) for i, text in texts.items()}


def test_shared_lines_stay_in_one_document_and_deletion_brings_them_back(spark, docs, texts):
    index = line_dedup.build_line_index(docs)
    cleaned = line_dedup.drop_widespread_lines(docs, index)
    assert {r.doc_id: r.text for r in cleaned.collect()} == without_lines(texts) != texts
    gone = [17, 18, 16, 15, 5]
    smaller = line_dedup.remove_documents(index, spark.createDataFrame([(i,) for i in gone], "doc_id long"))
    rest = {i: text for i, text in texts.items() if i not in gone}
    cleaned = line_dedup.drop_widespread_lines(docs.where(~docs.doc_id.isin(gone)), smaller)
    assert {r.doc_id: r.text for r in cleaned.collect()} == without_lines(rest)
    again = line_dedup.add_documents(smaller, docs.where(docs.doc_id.isin(gone)))
    assert {r.doc_id: r.text for r in line_dedup.drop_widespread_lines(docs, again).collect()} == without_lines(texts)


def test_rows_that_repeat_a_document_count_once_per_line(spark):
    line = "a line that two documents have, one of them in four rows"
    frame = spark.createDataFrame([(i, line, None, "x") for i in (1, 1, 1, 1, 2)], SCHEMA)
    cleaned = line_dedup.drop_widespread_lines(frame, line_dedup.build_line_index(frame))
    assert [r.text for r in cleaned.collect()] == [line] * 5


def test_linked_groups_equal_brute_force():
    rng = random.Random(1)
    codes = [rng.getrandbits(64) for _ in range(20)]
    codes += [codes[i % 20] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for i in range(200)]
    groups = simhash.linked_groups(codes, 2)
    for i, a in enumerate(codes):
        for j, b in enumerate(codes):
            assert (a ^ b).bit_count() > 2 or groups[i] == groups[j]
    assert len(set(groups)) == 20


def test_near_duplicates_get_the_smallest_id(docs):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert found[8] == 7 and found[0] == found[1] == found[2] == 0
    assert simhash.keep_one_of_each_group(docs).where("doc_id IN (0, 1, 2, 8)").count() == 1


def test_repeated_text_equals_comparing_all_strings(docs, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeated_text(docs).collect()}
    assert found == expected and any(len(found[i]) < len(texts[i].encode()) for i in texts)


def test_repeated_text_is_compared_in_bounded_parts(docs, monkeypatch):
    whole = {r.doc_id: (r.kept, r.n_spans) for r in repeated_text.remove_repeated_text(docs).collect()}
    monkeypatch.setattr(repeated_text, "PART", 1000)
    monkeypatch.setattr(repeated_text, "ANCHORS", 5)
    assert {r.doc_id: (r.kept, r.n_spans) for r in repeated_text.remove_repeated_text(docs).collect()} == whole
    grams = np.sort(np.random.default_rng(3).integers(0, 400, 3000))
    batches = pa.table({"gram": grams}).to_batches(max_chunksize=50)
    parts = [gram for gram, in repeated_text._whole_grams(iter(batches), 100)]
    assert max(map(len, parts)) <= 200 and np.array_equal(np.concatenate(parts), grams)
    assert all(a[-1] < b[0] for a, b in zip(parts, parts[1:]))


def test_packing_starts_no_workers_for_rows_of_the_driver(spark, docs, monkeypatch):
    def refuse(*_):
        raise AssertionError("rows of a list need Python workers of their own")

    monkeypatch.setattr(type(spark.sparkContext), "parallelize", refuse)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # so that pieces have to go from one partition to gaps of another
    try:
        assert packing.pack_documents(docs, BYTE_MODEL, capacity=256).count() > 0
    finally:
        spark.conf.unset(merging)


def test_rounds_of_packing_do_not_multiply_tasks(spark, docs):
    placed = packing.pack_documents(docs.repartition(30), BYTE_MODEL, capacity=256)
    assert placed.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_packing_is_gapless_and_keeps_every_token(docs, texts):
    pieces = packing.pack_documents(docs, BYTE_MODEL, capacity=256).collect()
    tokenizer = Tokenizer.from_file(BYTE_MODEL)
    by_doc, by_sequence, total = collections.defaultdict(list), collections.defaultdict(list), 0
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in texts.items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 0], 0
        total += len(ids)
        for p in sorted(by_doc[i], key=lambda p: p.piece):
            assert p.start == at and p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    # No packing needs fewer sequences than this: pieces over half the capacity never share one.
    least = max(-(-total // 256), sum(p.length > 128 for p in pieces))
    assert len(by_sequence) <= least + 1


def test_pieces_left_over_meet_gaps_that_hold_them():
    """Random numbers of pieces and gaps per partition: each gap gets one partner run, of pieces before it."""
    rng = random.Random(8)
    for _ in range(200):
        left = [(part, rng.randint(0, 9), rng.randint(0, 9), 10 * part + 10) for part in range(rng.randint(1, 8))]
        met = collections.defaultdict(dict)
        used = collections.Counter()
        for run, part, is_gap, first, end in packing.partner_runs(left, longest=20):
            met[run][is_gap] = part, end - first
            used.update((part, is_gap, nth) for nth in range(first, end))
            assert 0 <= first < end <= left[part][1 if is_gap else 2]
        assert not used or max(used.values()) == 1
        for pair in met.values():
            (source, pieces), (target, gaps) = pair[False], pair[True]
            assert source < target and gaps <= pieces <= gaps * max(1, left[target][3] // 20)


def test_added_tokens_and_long_white_space_are_encoded_as_by_the_library(spark):
    """Made-up texts: the string of an added token, and runs of over a million blanks."""
    odd = ["one <|endoftext|> two", " " * 1_000_001 + "x", "a" + "\n" * 1_000_001 + "b"]
    tokenizer, frame = Tokenizer.from_file(BYTE_MODEL), spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(odd)], SCHEMA)
    pieces = packing.token_pieces(frame, BYTE_MODEL, capacity=1 << 21).collect()
    ids = [[*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in odd]
    assert 50256 in ids[0]
    assert {p.doc_id: (p.length, p.ids_crc32) for p in pieces} == {
        i: (len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)
    }


def test_piece_encoding_equals_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)
    for row in piece_tokens.encode_documents(docs, PIECE_MODEL).collect():
        ids = library.encode(texts[row.doc_id], add_eos=True)
        assert row.ids == " ".join(map(str, ids)) and row.decoded == library.decode(ids)
    codec = piece_tokens.PieceCodec(piece_tokens.read_piece_table(PIECE_MODEL))
    parts = ["a", "the", "ing", " ", " " * 15, " " * 33, "\n", "▁", "é", "漢", "😀", "<s>", "12", "===="]
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 8)))
        units = piece_tokens.UNITS.findall("▁" + text.replace(" ", "▁"))
        assert [i for unit in units for i in codec.encode(unit)] == library.encode(text)


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i}" if i % 4 else f"copy {i % 3}", None, "x") for i in range(410)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), shards=10).collect()
    slots, homes = collections.defaultdict(list), collections.defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        homes[rows[r.doc_id][1]].add(r.shard)
    assert all(sorted(s) == list(range(41)) for s in slots.values()) and len(slots) == 10
    assert sum(len(homes[f"copy {k}"]) for k in range(3)) <= 6


def test_groups_larger_than_a_shard_fill_as_few_as_possible(spark):
    """A third of all rows has one text, four texts fill a shard and a third each, and 600 texts occur twice."""
    texts = ["third"] * 2000 + [f"large {i % 4}" for i in range(1600)] + [f"pair {i % 600}" for i in range(1200)]
    texts += [f"single {i}" for i in range(1200)]
    frame = spark.createDataFrame([(i, text, None, "x") for i, text in enumerate(texts)], SCHEMA)
    slots, homes = collections.defaultdict(list), collections.defaultdict(set)
    for r in sharding.shard_documents(frame, shards=20).collect():
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(300)) for s in slots.values()) and len(slots) == 20
    assert len(homes["third"]) == 7 and [len(homes[f"large {i}"]) for i in range(4)] == [2] * 4
    assert all(len(homes[f"pair {i}"]) == 1 for i in range(600))


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base + 0.02 * rng.normal(size=base.shape), base[:5]])
    rows = [(i, v.tolist(), i % 60 % 3) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [1.0, None], 0), (205, [], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_dedup.link_near_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    assert all(found[i].component_id == i % 60 for i in range(len(vectors)) if linked[i].sum() > 1)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 206))


def test_no_link_is_lost_between_many_lists(spark):
    """A third of the vectors is one tight group that differs in eight dimensions and spreads over many lists."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1200, 64))
    vectors[:400] = vectors[0] / np.linalg.norm(vectors[0])
    vectors[:400, :8] += 0.05 * rng.normal(size=(400, 8))
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vector_dedup.link_near_vectors(frame, lists=200).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [found[i] for i in range(1200)] == ((unit @ unit.T >= 0.98).sum(1) - 1).tolist()


def test_maximal_segments_of_a_known_sequence():
    scores = np.array([4, np.nan, 3, np.nan, np.nan, np.nan, 1, 2, np.nan, 2], float)
    assert toxicity.maximal_segments(scores, -2.0) == [(0, 3, 5.0), (6, 8, 3.0), (9, 10, 2.0)]


def test_maximal_segments_by_definition():
    """The best segment comes first, then those left and right of it."""

    def by_definition(scores: list[float], first: int = 0) -> list[tuple[int, int]]:
        ends = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        best = max(ends, default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[2:]
        return by_definition(scores[:a], first) + [(first + a, first + b)] + by_definition(scores[b:], first + b)

    rng = random.Random(4)
    for _ in range(500):
        scores = [rng.choice([np.nan, rng.uniform(0.1, 2), rng.uniform(-2, -0.1)]) for _ in range(rng.randint(1, 14))]
        found = toxicity.maximal_segments(np.array(scores), -0.3)
        assert [segment[:2] for segment in found] == by_definition([-0.3 if np.isnan(s) else s for s in scores])
    falling = np.resize([1.0, -1.5], 1_000_000)
    assert len(toxicity.maximal_segments(falling, -0.3)) == 500_000


def test_repeated_ids_with_different_texts(spark):
    rng = random.Random(5)
    sentence = lambda n: " ".join(rng.choice(["ba", "lo", "mi"]) + rng.choice("abcdefgh") for _ in range(n))
    first, other, shared = sentence(80), sentence(80), sentence(60)
    # In the second text, document 3 has the same places as in the first, but nothing that occurs earlier.
    rows = [(1, shared), (3, shared + first), (3, other), (3, "short"), (3, None), (3, other), (4, other), (None, other)]
    found = repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = collections.Counter((r.doc_id, r.text) for r in found)
    assert kept == collections.Counter([(1, shared), (3, first), (3, other), (3, "short"), (3, ""), (3, other), (4, ""), (None, other)])


def test_classifiers_on_held_out_texts(spark):
    """Made-up words stand for insults; symbols mark bad texts."""
    rng = random.Random(3)
    plain = lambda: [rng.choice("ka lo mi tu ne ra shi ox".split()) + rng.choice("abcdefgh") for _ in range(80)]
    rows = []
    for i in range(600):
        words, toxic, good = plain(), int(i % 5 == 0), int(i % 3 > 0)
        if toxic:
            words[10:13] = rng.sample(["zorgle", "blixt", "frumpo", "quazzy"], 3)
        rows.append((i, " ".join(w if good else w + "###" for w in words), toxic, good))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    train, test = frame.where("doc_id < 400"), frame.where("doc_id >= 400")
    scores = {r.doc_id: r for r in toxicity.score_toxicity(test, toxicity.fit_toxicity(train)).collect()}
    assert sum((scores[i].score >= 0.3) == rows[i][2] for i in scores) > 0.98 * len(scores)
    assert all(any(p.start <= 12 and p.end >= 11 for p in scores[i].passages) for i in scores if rows[i][2])
    model = quality_classifier.fit_quality(train)
    good = {r.doc_id: r.score for r in quality_classifier.score_quality(test, model).collect()}
    assert sum((good[i] >= 0.3) == rows[i][3] for i in good) > 0.98 * len(good)


OPERATORS = {
    "rules": quality_rules.apply_quality_rules,
    "lines": lambda d: line_dedup.drop_widespread_lines(d, line_dedup.build_line_index(d)),
    "simhash": simhash.near_duplicate_groups,
    "repeats": repeated_text.remove_repeated_text,
    "packing": lambda d: packing.pack_documents(d, BYTE_MODEL),
    "pieces": lambda d: piece_tokens.encode_documents(d, PIECE_MODEL),
    "shards": sharding.shard_documents,
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d.selectExpr("doc_id", "text", "1 AS toxic"))),
    "quality": lambda d: quality_classifier.score_quality(d, quality_classifier.fit_quality(d.selectExpr("text", "1 AS quality"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_repeated_rows_without_ids(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "no id", None, "x"), (None, None, None, None), (1, "same " * 60, "en", "x"), (1, "same " * 60, "en", "x")]
    assert OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).count() == 4
