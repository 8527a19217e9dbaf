"""Benchmark passages in documents, by a prefix-filtered join on word shingles.

A passage leaks if a document holds a whole window of its words.  Such a
document holds every shingle of the window, so also the rarest one.  A first pass
over the documents counts the benchmark's shingles; a second one joins only the
rarest of each window, its prefix.  The places it proposes must leave room for the
window, and the words there are then compared with it.

Everything is DataFrame operations.  Only tables built from the benchmark are
broadcast, and they are cut into blocks of bounded size first.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII but digits and letters; A-Z are in lower case by then.
SEPARATORS = r"[\x00-/:-`{-\x7f]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: About the most shingles, or windows, that are broadcast at once: some tens of megabytes.
BLOCK_SHINGLES = 250_000


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def windows_of(benchmark: DataFrame, item_column: str, text_column: str, window_words: int) -> DataFrame:
    """Each distinct window with a number, its words and the items that hold it: (window, words, items)."""
    items = benchmark.select(F.col(item_column).alias("item"), words(F.col(text_column)).alias("all")).where("size(all) > 0")
    length = F.least(F.lit(window_words), F.size("all"))
    starts = items.select("item", "all", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("all") - length + 1)).alias("at"))
    distinct = starts.groupBy(F.slice("all", F.col("at"), F.col("length")).alias("words")).agg(F.collect_set("item").alias("items"))
    return distinct.checkpoint().withColumn("window", F.monotonically_increasing_id())


def find(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Benchmark words in every whole document: (id, n_words, n_hit, items), one row per input row.

    A window is `window_words` consecutive words of an item, or the whole item
    if it has fewer; items without words have none.  `n_hit` counts the words
    inside any occurrence of a window, each once, and `items` lists the items
    whose windows occur (null item ids are left out).  A null text has no words.
    Repeated rows get equal results; other columns play no part.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text")
    )
    windows = windows_of(benchmark, item_column, item_text_column, window_words).checkpoint()
    found = _occurrences(texts, _with_prefixes(texts, windows, block_shingles), block_shingles)
    result = texts.select("id", "version", F.size(words(F.col("text"))).alias("n_words"))
    passages = found.join(windows.select("window", "items"), "window").groupBy("id", "version").agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda so_far, s: F.struct(
            (so_far["total"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], so_far["end"]))).alias("total"),
            F.greatest(so_far["end"], s["stop"]).alias("end"),
        ),
        lambda so_far: so_far["total"],
    )
    hit = passages.select(F.col("id").alias("hit_id"), F.col("version").alias("hit_version"), covered.alias("n_hit"), "items")
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))
    return result.join(hit, same, "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(windows.schema["items"].dataType)).alias("items"),
    )


def _in_blocks(table: DataFrame, key: str, block_rows: int) -> list[DataFrame]:
    """The rows of a stored table in parts of about `block_rows` rows, by their key; none if it is empty."""
    blocks = -(-table.count() // block_rows)
    return [table.where(F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(blocks)) == block) for block in range(blocks)]


def _shingles(texts: DataFrame, length: int) -> DataFrame:
    """Every place in the texts with the hash of the `length` words from there: (id, version, all, at, hash).

    The hash passes over what is missing, so near a text's end it is that of fewer words.
    """
    rows = texts.select("id", "version", words(F.col("text")).alias("all")).select("id", "version", "all", F.posexplode("all").alias("at", "word"))
    return rows.select("id", "version", "all", "at", F.xxhash64("word", *(F.get("all", F.col("at") + i) for i in range(1, length))).alias("hash"))


def _with_prefixes(texts: DataFrame, windows: DataFrame, block_rows: int) -> DataFrame:
    """The windows whose shingles all occur in the texts, each with its rarest: (window, words, size, offset, hash)."""
    size = F.least(F.lit(SHINGLE_WORDS), F.size("words"))

    def hash_at(at: Column) -> Column:
        # A window of fewer words than a shingle is hashed as far as it goes.
        return F.xxhash64(*(F.get("words", at + i) for i in range(SHINGLE_WORDS)))

    offsets = F.sequence(F.lit(0), F.size("words") - size)
    placed = windows.select("window", size.alias("size"), F.posexplode(F.transform(offsets, hash_at)).alias("offset", "hash")).checkpoint()
    counts = None
    for length in range(1, SHINGLE_WORDS + 1):
        for known in _in_blocks(placed.where(F.col("size") == length).select("hash").distinct().checkpoint(), "hash", block_rows):
            met = _shingles(texts, length).select("hash").join(F.broadcast(known), "hash").groupBy("hash").agg(F.count("*").alias("count"))
            counts = met if counts is None else counts.unionByName(met)
    if counts is None:
        counts = placed.select("hash", F.lit(0).cast("bigint").alias("count"))
    # A shingle that no document holds rules its window out.
    rarest = placed.join(counts, "hash", "left").groupBy("window", "size").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "hash", "offset")).alias("rarest")
    )
    return windows.join(rarest.where("rarest.count > 0"), "window").select("window", "words", "size", "rarest.offset", "rarest.hash").checkpoint()


def _occurrences(texts: DataFrame, prefixed: DataFrame, block_rows: int) -> DataFrame:
    """Where windows occur: (id, version, window, start, stop), positions in words."""
    found = texts.limit(0).select("id", "version", *(F.lit(0).cast(t).alias(c) for c, t in [("window", "bigint"), ("start", "int"), ("stop", "int")]))
    start, length = F.col("at") - F.col("offset"), F.size("words")
    for size in range(1, SHINGLE_WORDS + 1):
        for known in _in_blocks(prefixed.where(F.col("size") == size).drop("size"), "window", block_rows):
            fits = (start >= 0) & (start + length <= F.size("all"))
            # Only places with room for the window are cut out, since a slice can't begin before the text.
            same = F.when(fits, F.slice("all", F.greatest(start, F.lit(0)) + 1, length) == F.col("words"))
            here = _shingles(texts, size).join(F.broadcast(known), "hash").where(same)
            found = found.unionByName(here.select("id", "version", "window", start.alias("start"), (start + length).alias("stop")))
    return found


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The `documents` that hold no benchmark window; rows count one by one, whatever ids they share."""
    text_column = options.get("text_column", "text")
    # Equal texts are equally contaminated, so a text stands for its rows.
    row = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text")).alias("#row")
    leaked = find(documents.select(row, text_column), benchmark, "#row", **options).where("n_hit > 0").select("#row").distinct()
    return documents.select("*", row).join(leaked, "#row", "left_anti").drop("#row")
