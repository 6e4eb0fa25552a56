"""Named jobs over the corpus tables: each applies one operator of this package to a whole
table and returns its result, as ``(spark, tables folder) -> DataFrame``.

Jobs that need a tokenizer read it from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.storage import run_dir
from tillroll.llm import archive, embeddings, leaks, middles, neighbours, piece_bpe, quality, secrets, sharding, simhash, surrogates, url_rules

# Host, path and verdict. A rule holds for subdomains too, and the longest that fits decides.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and the text they decode to, as digests."""
    model = piece_bpe.read_model(tokenizer_file("piece_bpe_32k.model"))
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = documents.select("doc_id", piece_bpe.encode(F.col("text"), model).alias("ids"))
    decoded = encoded.withColumn("decoded", piece_bpe.decode(F.col("ids"), model))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled ones; a third of the ids is never learned from."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = documents.select(
        "doc_id", held_out("doc_id").alias("held_out"), quality.score(F.col("text"), fitted_quality(spark, documents, tables_dir)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for measuring: the CRC-32 of its id as text leaves 1 by 3."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fitted_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> np.ndarray:
    labels = table(spark, tables_dir, "labels").where(~held_out("doc_id")).select("doc_id", "quality")
    return quality.train(documents.join(labels, "doc_id"), "text", "quality", id_col="doc_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known kind, and where all of them are."""
    ranks = piece_bpe.read_model(tokenizer_file("byte_bpe_50k.tiktoken"))
    documents = table(spark, tables_dir, "documents")
    found = documents.select("doc_id", secrets.find(F.col("text"), ranks).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), count("random"),
    )


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and the group of those within three bits."""
    linked = simhash.link(table(spark, tables_dir, "documents"), "doc_id", "text", words=3, bits=3)
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives, repeated payloads once, and list what reading them back gives.

    Pages have no capture time, so all have the same one and are ordered by URL and id."""
    pages = table(spark, tables_dir, "pages")
    captures = pages.select(
        F.col("page_id").alias("record_id"), "url", F.lit("1970-01-01T00:00:00Z").alias("captured_at"), F.col("html").alias("payload")
    )
    folder = run_dir(spark, "archived-pages")
    archive.write(archive.with_revisits(captures), folder)
    history = archive.capture_history(archive.read(spark, folder))
    return history.select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "position"
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents into shards of equal row counts, in a reproducible random order."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = table(spark, tables_dir, "documents").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return sharding.shard_rows(documents, "doc_id", shards).withColumn("grown_shard", F.lit(None).cast("int"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between all embeddings with a cosine of 0.9 or more, and the groups that they form."""
    return embeddings.link(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 0.9)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may stay, by rules for hosts and paths; pages that none covers may."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(table(spark, tables_dir, "pages"), "page_id", "url", rules)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a near copy of a benchmark item, and where."""
    documents, items = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    return leaks.find(documents, "doc_id", "text", items, "item_id", "text")


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = "public corpus") -> DataFrame:
    """All documents with surrogates in place of personal data.

    Pass a secret ``key`` if the texts leave the people who may see the originals."""
    return surrogates.replace(table(spark, tables_dir, "documents"), "doc_id", "text", key)


def gap_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as an example for filling gaps, and the text rebuilt from it, as digests."""
    made = middles.transform(table(spark, tables_dir, "documents"), "doc_id", "text")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middles.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of each whose id is divisible by 20."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20)
