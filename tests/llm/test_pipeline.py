"""The corpus pipeline and its stages, on small documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, n_chars int, score string, n_lines string, kept string"
LABELS = "doc_id long, quality int, toxic int"
INSULTS = ("zorgle", "blixt", "frumpo", "quazzy")  # made-up words that stand for insults


def invented_documents() -> tuple[list[tuple], list[tuple]]:
    """400 documents, every fifth of them toxic, then two copies, odd rows, a shared line and a shared passage."""
    rng = random.Random(8)
    sentence = lambda n: " ".join(rng.choice("ka lo mi tu ne ra shi ox".split()) + rng.choice("abcdefgh") for _ in range(n))
    texts, labels = [], []
    for i in range(400):
        words = sentence(60).split()
        if i % 5 == 0:
            words[10:13] = rng.sample(INSULTS, 3)
        texts.append(" ".join(words))
        labels.append((i, 1, int(i % 5 == 0)))
    texts += [texts[1], texts[2] + " end", None, "", " \n\n "]
    line, passage = sentence(12), sentence(70)
    texts += [f"{sentence(50)}\n{line}\n{sentence(50)}" for _ in range(6)]
    texts += [f"{sentence(60)} {passage} {sentence(60)}" for _ in range(2)]
    rows = [(i, text, None, len(text or ""), "clash", "clash", None) for i, text in enumerate(texts)]
    return rows + [(None, sentence(30), "en", 1, None, None, None)] * 2, labels + [(None, 1, 1), (1, None, None)]


def write_tables(spark, folder, documents, labels) -> str:
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    documents, labels = invented_documents()
    folder = write_tables(spark, tmp_path, documents, labels)
    current, texts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, current, folder).write.parquet(f"{folder}/stage-{number}")
        result = spark.read.parquet(f"{folder}/stage-{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == current.columns
            rows = result.collect()
            assert all(r.n_chars == len(r.text or "") for r in rows if r.doc_id is not None)
            texts.append({r.doc_id: r.text for r in rows})
        current = result
    toxic = {i for i in range(400) if i % 5 == 0}
    everything = {r[0] for r in documents}
    assert set(texts[0]) == everything - toxic
    # The line that six documents share stays in the last of them.
    assert [texts[1][i].count("\n") for i in range(405, 411)] == [1] * 5 + [2] and set(texts[1]) == set(texts[0])
    # Copies and texts without words leave their last document.
    assert set(texts[1]) - set(texts[2]) >= {1, 402, 403} and {400, 401, 404} <= set(texts[2])
    assert len(texts[2]) > 0.95 * len(texts[1])
    # The passage stays in the first of its two documents.
    assert texts[3][411] == texts[2][411] and len(texts[2][412]) - len(texts[3][412]) > 250
    assert {r.doc_id for r in current.collect()} == set(texts[3])


def test_shared_lines_outlive_near_duplicates(spark):
    """The last document with the shared line is a copy of an earlier one, which has lost the line."""
    rng = random.Random(9)
    sentence = lambda n: " ".join(rng.choice("ka lo mi tu ne ra shi ox".split()) + rng.choice("abcdefgh") for _ in range(n))
    line, body = sentence(12), sentence(4000)
    texts = [f"{sentence(50)}\n{line}" for _ in range(5)] + [f"{body}\n{line}"] * 2
    current = spark.createDataFrame([(i, t, None, len(t), None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_duplicates):
        current = stage(spark, current, "")
    kept = {r.doc_id: r.text for r in current.collect()}
    assert set(kept) == {0, 1, 2, 3, 4, 6} and [i for i in kept if line in kept[i]] == [6]


def test_shared_lines_stay_out_of_copies_that_go(spark):
    """The last document with the shared line is a copy of a later one that never had it."""
    rng = random.Random(10)
    sentence = lambda n: " ".join(rng.choice("ka lo mi tu ne ra shi ox".split()) + rng.choice("abcdefgh") for _ in range(n))
    line, body = sentence(12), sentence(4000)
    texts = [f"{sentence(50)}\n{line}" for _ in range(4)] + [f"{body}\n{line}", body]
    current = spark.createDataFrame([(i, t, None, len(t), None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_duplicates):
        current = stage(spark, current, "")
    kept = {r.doc_id: r.text for r in current.collect()}
    assert set(kept) == {0, 1, 2, 3, 5} and [i for i in kept if line in kept[i]] == [3]


def test_toxic_rows_without_id_go(spark, tmp_path):
    documents, labels = invented_documents()
    toxic = documents[5][1]
    folder = write_tables(spark, tmp_path, documents + [(None, toxic, None, 1, None, None, None)], labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_toxic_documents(spark, docs, folder)
    assert left.where("doc_id IS NULL").count() == 2


@pytest.mark.parametrize("documents", [[], [(None, None, None, None, None, None, None)] * 3])
def test_tables_without_content(spark, tmp_path, documents):
    packed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, documents, []))
    assert packed.count() == len(documents)
