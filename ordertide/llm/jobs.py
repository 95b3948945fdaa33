"""Each text operator over the whole tables of a folder.

Every job takes the session and a folder of Parquet tables (``documents``,
``benchmark``, ``pages``) and returns one row per document, piece or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import decontaminate, license_scan, line_dedup, lm_score, ngram_join, packing, quality, quality_model, secret_scan, sharding, warc
from ordertide.llm.rows import read_table


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them at least ten documents share,
    and the SHA-256 of the text without those."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    out = line_dedup.drop_shared_lines(docs, limit=10)
    return out.select("doc_id", F.col("__n_lines").alias("n_lines"), F.col("__n_dropped").alias("n_dropped"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents", "doc_id", "text").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.sharded(rows, "doc_id", 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document, and whether rules and host let it pass."""
    return quality.report(read_table(spark, folder, "documents", "doc_id", "source", "text"))


def _joined(values: F.Column) -> F.Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of each document: where the plain phrases stand, and
    the labels of all rules."""
    found = license_scan.find_licenses(read_table(spark, folder, "documents", "doc_id", "text"))
    base = F.transform("places", lambda p: p["label"])
    at = F.transform("places", lambda p: p["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        _joined(base).alias("base_labels"),
        _joined(F.concat(base, F.col("labels"))).alias("labels"),
        "score",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(read_table(spark, folder, "documents", "doc_id", "text"), tokenizer)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of the benchmark."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, as the archives give them back."""
    path = warc.archive(read_table(spark, folder, "pages", "page_id", "url", "html"))
    records = warc.read_warc(spark, path)
    return records.select(
        warc.page_number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        warc.page_number("refers_to").alias("refers_to"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in each document, by kind."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents", "doc_id", "text"))
    kinds = lambda k: F.filter("secrets", lambda s: s["kind"] == k)
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = text(F.filter("secrets", lambda s: s["kind"] != "guess"))
    return found.select("doc_id", *(F.size(kinds(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")), F.sha2(base.cast("binary"), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document, linked by 85 % of shared 4-word shingles."""
    found = ngram_join.similar_groups(read_table(spark, folder, "documents", "doc_id", "text"), k=4, percent=85)
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def corpus_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a network trained on all documents finds each of them."""
    return lm_score.score(read_table(spark, folder, "documents", "doc_id", "text"))


def learned_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from ``labels``.  A fifth
    of the ids is held out, to measure the scores on labels not learned from."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels", "doc_id", "quality")
    model = quality_model.train(docs, labels.filter(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
