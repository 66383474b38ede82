"""The results of jobs over a folder of tables, recomputed plainly from small invented rows."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash

from comove.llm import jobs, vector_dedup
from tests.llm.test_operators import PIECE_MODEL, invented_texts, lower, without_lines

TEXTS = {row[0]: row[1] for row in invented_texts()}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    pd.DataFrame({"doc_id": list(TEXTS), "text": list(TEXTS.values())}).to_parquet(path / "documents.parquet")
    marks = [i % 2 for i in TEXTS]
    pd.DataFrame({"doc_id": list(TEXTS), "quality": marks, "toxic": marks}).to_parquet(path / "labels.parquet")
    return str(path)


def fingerprint(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    bits = (sum(h >> bit & 1 for h in hashes) * 2 > len(hashes) for bit in range(64))
    return f"{sum(is_set << bit for bit, is_set in enumerate(bits)):016x}"


def test_fingerprints_and_groups_equal_brute_force(spark, folder):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_documents(spark, folder).collect()}
    codes = {i: fingerprint(text or "") for i, text in TEXTS.items()}
    group = dict(zip(codes, codes))
    for _ in codes:
        for a in codes:
            near = [b for b in codes if (int(codes[a], 16) ^ int(codes[b], 16)).bit_count() <= 2]
            group[a] = min(group[b] for b in near)
    assert found == {i: (codes[i], group[i]) for i in codes}


def test_digests_of_shortened_texts(spark, folder):
    texts = {i: text or "" for i, text in TEXTS.items()}
    cleaned = without_lines(texts)
    for r in jobs.shared_lines_removed(spark, folder).collect():
        n_lines = texts[r.doc_id].count("\n") + 1
        assert (r.n_lines, r.kept_sha256) == (n_lines, sha256(cleaned[r.doc_id]))
        assert cleaned[r.doc_id] == "" or r.n_dropped == n_lines - cleaned[r.doc_id].count("\n") - 1

    seen, expected = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = np.zeros(len(data) + 1, int)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = 1
            seen.add(data[at : at + 100])
        kept = np.frombuffer(data, np.uint8)[gone[:-1] == 0].tobytes()
        expected[i] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), sha256(kept))
    found = jobs.repeated_text_removed(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_digests_of_encoded_texts(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)
    for r in jobs.piece_encoded_documents(spark, folder).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(library.decode(ids))
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *digests)


@pytest.mark.parametrize("job, parts, part", [(jobs.quality_scores, 5, 0), (jobs.toxicity_scores, 4, 2)])
def test_scores_name_the_documents_kept_for_testing(spark, folder, job, parts, part):
    rows = job(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % parts == part for i in TEXTS}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_short_texts_fail_the_base_rule(spark, folder):
    rows = {r.doc_id: r for r in jobs.quality_rules_verdicts(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for r in rows.values():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert vector_dedup.link_near_vectors(nothing).count() == 0
