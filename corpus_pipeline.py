"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, so that nothing later keeps a line or passage only in
one of them.  Then shared lines, near-duplicate documents and repeated passages
go, from cheap to thorough, and what is left is packed.  Every stage's result is
written before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm import jobs, line_dedup, packing, repeated_text, simhash
from comove.llm.common import read_documents, saved
from comove.sources.storage import new_work_dir


def _with_new_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the number of characters brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents judged toxic; rows without doc_id are told apart by a hash of their text."""
    model = jobs.learn_toxicity(docs, sf_dir)
    rejected = lambda rows: jobs.toxicity_verdicts(rows, model).where("predicted = 1").select("doc_id").distinct()
    known, nameless = docs.where("doc_id IS NOT NULL"), docs.where("doc_id IS NULL")
    text = F.xxhash64("text")
    bad_texts = rejected(nameless.select(text.alias("doc_id"), "text")).withColumnRenamed("doc_id", "_text")
    clean = known.join(rejected(known), "doc_id", "left_anti").select(docs.columns)
    return clean.unionByName(nameless.join(bad_texts, text == F.col("_text"), "left_anti"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines found in many documents in one of them that will outlive the search for near duplicates.

    Near duplicates are foreseen on the texts without any shared line, which is what all
    documents but the lines' keepers will have.
    """
    index = line_dedup.build_line_index(docs)
    bare = line_dedup.drop_widespread_lines(docs.select("doc_id", "text"), line_dedup.without_keepers(index))
    # Written first: a task that also took the fingerprints would need a second Python worker.
    groups = simhash.near_duplicate_groups(saved(bare.select("doc_id", "text"))).where("doc_id IS NOT NULL")
    lasting = groups.groupBy("component_id").agg(F.max("doc_id").alias("doc_id"))
    return _with_new_text(docs, line_dedup.drop_widespread_lines(docs, line_dedup.prefer_keepers(index, lasting)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the last document of each near-duplicate group, as shared lines are kept in the last one too."""
    return simhash.keep_one_of_each_group(docs, last=True)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document, or the same one, has already."""
    return _with_new_text(docs, repeated_text.remove_repeated_text(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_text),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns where every piece of text was packed."""
    current, folder = read_documents(spark, sf_dir), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, current, sf_dir).write.parquet(path)
        current = spark.read.parquet(path)
    return current
