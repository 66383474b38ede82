"""The text operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm import (
    line_dedup,
    packing,
    periodic_runs,
    piece_tokens,
    quality_classifier,
    quality_rules,
    repeated_text,
    sharding,
    simhash,
    token_alignment,
    token_files,
    toxicity,
    vector_dedup,
)
from comove.llm.common import labelled_sample, read_documents
from comove.sources.storage import new_work_dir
from comove.sources.tables import table_path

# Classifiers learn from at most about this many labelled documents.
MOST_LABELLED = 40_000
# A document belongs to class 1 from this score on.
LEAST_SCORE = 0.3


def _held_out(parts: int, part: int):
    """Which documents serve only for testing, by a hash of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def _with_verdict(scores: DataFrame, held_out) -> DataFrame:
    verdict = (F.col("score") >= LEAST_SCORE).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", verdict.alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is kept back for testing."""
    docs, held_out = read_documents(spark, data_dir), _held_out(5, 0)
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    model = quality_classifier.fit_quality(labelled_sample(docs, labels, "quality", MOST_LABELLED))
    return _with_verdict(quality_classifier.score_quality(docs, model), held_out)


def learn_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A model of toxicity from three quarters of the labels of the folder's tables."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels")).where(~_held_out(4, 2))
    return toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", MOST_LABELLED))


def toxicity_verdicts(docs: DataFrame, model: toxicity.ToxicityModel) -> DataFrame:
    """Toxicity score and verdict of ``docs``."""
    return _with_verdict(toxicity.score_toxicity(docs, model), _held_out(4, 2))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_documents(spark, data_dir)
    return toxicity_verdicts(docs, learn_toxicity(docs, data_dir))


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 byte-level tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after passages of 100 bytes seen earlier are removed."""
    cut = repeated_text.remove_repeated_text(read_documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the rule table for every document."""
    return quality_rules.apply_quality_rules(read_documents(spark, data_dir))


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after lines found in five documents or more are kept only once."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    cleaned = line_dedup.drop_widespread_lines(docs, line_dedup.build_line_index(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_documents(spark, data_dir))


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document's SentencePiece ids and of the text decoded from them."""
    encoded = piece_tokens.encode_documents(read_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_documents(read_documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return vector_dedup.link_near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in every document."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(read_documents(spark, data_dir), *paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links")
    return token_alignment.rate_links(aligned, *token_alignment.vocabulary_sizes(*paths))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number and digest of every text's periodic runs, and the run that repeats most often."""
    found = periodic_runs.find_periodic_runs(docs)
    # More periods first; of equals the earlier run, then the shorter period.  Compared without rounding.
    more = "CAST(sign(b.length * a.period - a.length * b.period) AS INT)"
    then = "CASE WHEN a.start <> b.start THEN CAST(sign(a.start - b.start) AS INT) ELSE CAST(sign(a.period - b.period) AS INT) END"
    best = F.expr(f"get(array_sort(runs, (a, b) -> CASE WHEN {more} <> 0 THEN {more} ELSE {then} END), 0)")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select("*", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as files of token ids in ascending doc_id order; their places, read from the files."""
    folder = new_work_dir(spark, "token-ids")
    token_files.write_token_files(read_documents(spark, data_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, folder)
