"""The operators applied to a folder of tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import ann_graph, byte_bpe, decontaminate, fill_in_middle, kd_tree, language_id, log_bilinear, main_text, phrases
from tickwise.llm import secret_scan, simhash, token_codes
from tickwise.plans.tables import table_path
from tickwise.sources.storage import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text and decode the ids again, with digests of both for comparison with other tools.

    `tokenizer_dir` defaults to the folder named by TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate credentials of every document; opaque strings only where one owner or few hold them."""
    found = secret_scan.scan(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "opaque")
    shown = F.filter("spans", lambda s: (s["kind"] != "opaque") | ~s["copied"])

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    copied = F.size(F.filter("spans", lambda s: s["copied"])).cast("bigint")
    return found.select(
        "doc_id",
        number("assign"),
        number("access"),
        number("hex"),
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
        secret_scan.listed(shown).alias("spans"),
        copied.alias("n_copied"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = main_text.extract(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("bigint").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside passages of the benchmark, and of which items."""
    found = decontaminate.find(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.col("n_hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def fold(parts: int) -> Column:
    """Which of `parts` equal parts a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(4) == 2
    model = language_id.fit(documents.where(~held_out))
    answer = language_id.predicted(F.col("text"), model)
    return documents.select("doc_id", held_out.alias("held_out"), answer.alias("answer")).select(
        "doc_id", "held_out", F.col("answer.lang").alias("lang_pred"), F.col("answer.score").alias("score")
    )


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability by a model learnt from nine tenths of them."""
    held_out = fold(10) == 0
    scores = log_bilinear.score(read_table(spark, folder, "documents"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def stored_token_codes(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to compact files and summarise what the files give back.

    `tokenizer_dir` defaults to the folder named by TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = new_run_dir(spark, "token-codes")
    token_codes.write(read_table(spark, folder, "documents"), tokenizer, files, end_id=1)
    return token_codes.summarise(token_codes.read(spark, files))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, by inner product."""
    return ann_graph.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products, in whole numbers, of every twentieth vector with all others."""
    return kd_tree.largest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text rebuilt from that."""
    moved = fill_in_middle.rearrange(read_table(spark, folder, "documents"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine(read_table(spark, folder, "documents"))
