"""From raw documents to training tokens, in stages.

Each stage takes a session, the documents so far and the folder of the tables, and returns what
is left of the documents, with the same columns. It works on all documents of the stage before.
Documents are told apart by ``doc_id``; such that have none are kept by the stages that compare
documents. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.storage import run_dir
from tillroll.llm import jobs, leaks, piece_bpe, quality, secrets, simhash


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier learned from the labelled ones finds good."""
    return docs.where(quality.score(F.col("text"), jobs.fitted_quality(spark, docs, sf_dir)) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id."""
    linked = simhash.link(docs, "doc_id", "text", words=3, bits=3)
    return docs.join(linked.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def documents_without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no near copy of a benchmark item."""
    found = leaks.find(docs, "doc_id", "text", jobs.table(spark, sf_dir, "benchmark"), "item_id", "text")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets cut out of their texts."""
    ranks = piece_bpe.read_model(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    clean = docs.withColumn("text", secrets.redact(F.col("text"), ranks))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with an end id."""
    model = piece_bpe.read_model(jobs.tokenizer_file("piece_bpe_32k.model"))
    encoded = docs.select("doc_id", "lang", "source", piece_bpe.encode(F.col("text"), model).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", documents_without_leaks),
    ("secret scans", documents_without_secrets),
    ("SentencePiece encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what each keeps is written before the next begins."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
