"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and its result is written before
the next begins, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import decontaminate, line_dedup, ngram_join, packing, quality
from ordertide.llm.rows import KEY, importable, keyed, read_table, written


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and their host's verdict."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that ten or more share; the first of them keeps
    the lines.  Documents with nothing else to say go."""
    out = line_dedup.drop_shared_lines(docs, limit=10, keep_first=True)
    out = out.filter((F.col("__n_dropped") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return out.select(*docs.columns).withColumns({"n_chars": F.char_length("text").cast("bigint")} if "n_chars" in docs.columns else {})


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles."""
    return ngram_join.one_of_each(docs, k=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote neither ten words of a benchmark item nor a shorter
    item whole; items under five words are too common to tell."""
    found = decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"), least=5)
    quoting = written(found.filter("n_hit > 0").select(*KEY), "quoting")
    return keyed(docs).join(quoting, KEY, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024, neighbours alike."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    importable(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
