"""Cleaning a document table for language-model training, stage by stage.

Each stage takes what its predecessor kept, stored as Parquet in the shared
folder named by `spark.checkpoint.dir`, so that a stage can fail and be repeated
without the ones before it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import byte_bpe, decontaminate, language_id, secret_scan, simhash
from tickwise.plans.tables import table_path
from tickwise.sources.storage import new_run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in which no language can be told: null texts and those without a letter.

    That holds too if no document is labelled, so that no language could be learnt.
    """
    model = language_id.fit(docs)
    if model.families is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    answer = language_id.predicted(F.col("text"), model)
    return docs.where(answer["lang"] != language_id.UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate rows keep the one with the smallest id, null ids last; of those that share it, the first stored.

    Rows count one by one: a row that is loaded twice stays once, and different texts under one id both stay.
    """
    folder = new_run_dir(spark, "rows")
    # The row numbers are stored, so that a repeated task can't number the rows anew.
    docs.withColumn("#row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("#row").alias("row"))
    groups = simhash.near_duplicates(rows.select(key.alias("key"), "text"), "key")
    kept = groups.where("key.row = component_id.row").select(F.col("key.row").alias("#row"))
    return rows.join(kept, "#row", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with live-looking credentials masked."""
    masked = secret_scan.redact(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, packed as unsigned 32-bit numbers, and how many there are."""
    ids = byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents in `sf_dir`; returns the token table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
