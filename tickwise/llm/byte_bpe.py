"""Byte-level BPE: texts to token ids and back.

A very long text is cut into chunks that overlap.  Each chunk is split into
pre-tokens on its own, in parallel; where two neighbours agree on a boundary
inside their overlap, they agree on everything after it, so the text is cut
there and the pieces are encoded independently.  Other texts are one piece.

Token ids travel packed, as little-endian unsigned 32-bit numbers in a BINARY
column.  The rank file must be readable under the same path on every executor.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Splits a text into pre-tokens; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the library can't search it with that pattern.
LONG_BLANK = regex.compile(r"\p{White_Space}{100000,}")
ONE_PIECE = r"(?s:.+)"
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
#: Rows sent on at once: what a task holds beside its input stays small.
ROWS_OUT = 256


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The vocabulary in a rank file (base64 token and rank on each line)."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, ranks_path: str) -> bytes:
    """The packed ids of a text of any length and content.

    Very long white space is one pre-token, but for its last character where more
    text follows; it is encoded without a search for pre-tokens.
    """
    encoding, ids, done = load_encoding(ranks_path), array("I"), 0
    for run in LONG_BLANK.finditer(text):
        stop = run.end() - (run.end() < len(text))
        ids.extend(encoding.encode_ordinary(text[done : run.start()]))
        ids.extend(load_encoding(ranks_path, ONE_PIECE).encode_ordinary(text[run.start() : stop]))
        done = stop
    ids.extend(encoding.encode_ordinary(text[done:]))
    return ids.tobytes()


def boundaries(text: str, first: int, last: int) -> set[int]:
    """Pre-token starts from `first` to `last` at which `text` may be cut.

    Only starts after a character that is not white space count: how a run of
    white space is split depends on what follows it.
    """
    starts = (m.start() for m in regex.finditer(SPLIT_PATTERN, text))
    return {s for s in starts if first <= s <= last and s > 0 and not text[s - 1].isspace()}


def encode(
    documents: DataFrame,
    ranks_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Token ids of every whole text: (id, ids BINARY), one row per input row.

    Special tokens' names in a text are ordinary text.  A null text counts as
    empty and has no ids.  Other columns of `documents` play no part.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    long = F.char_length("text") > chunk_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                rows = batch.slice(start, ROWS_OUT)
                ids = [array("I", encoding.encode_ordinary(t.as_py())).tobytes() for t in rows.column("text")]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    short = texts.where(~long).mapInArrow(whole, f"id {id_type}, ids binary")
    # Copies of a long text are encoded once.
    named = texts.where(long).withColumn("name", F.sha2("text", 256))
    encoded = _encode_long(named.select("name", "text"), ranks_path, chunk_chars, overlap_chars)
    joined = named.select("id", "name").join(encoded, "name").select("id", "ids")
    return short.unionByName(joined).withColumnRenamed("id", id_column)


def _encode_long(texts: DataFrame, ranks_path: str, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """(name, ids) of each distinct text in (name, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("name"), batch.column("text"), strict=True):
                text = text.as_py()
                for number, start in enumerate(range(0, len(text), chunk_chars)):
                    yield pa.RecordBatch.from_pylist(
                        [{"name": name.as_py(), "part": number, "text": text[start : start + chunk_chars + overlap_chars]}],
                        schema=pa.schema({"name": pa.string(), "part": pa.int32(), "text": pa.string()}),
                    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's boundaries in the overlap before it and the one after it, from its own start."""
        for batch in batches:
            found = [boundaries(t.as_py(), 0, chunk_chars + overlap_chars - 2) for t in batch.column("text")]
            head = pa.array([sorted(s for s in f if s < overlap_chars - 1) for f in found], pa.list_(pa.int32()))
            tail = pa.array([sorted(s - chunk_chars for s in f if s >= chunk_chars) for f in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("name"), batch.column("part"), head, tail], ["name", "part", "head", "tail"]
            )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py()[a.as_py() : b.as_py()] for t, a, b in zip(*map(batch.column, ("text", "start", "stop")), strict=True)]
            ids = [token_ids(t, ranks_path) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("name"), batch.column("part"), pa.array(ids, pa.binary())], ["name", "part", "ids"]
            )

    distinct = texts.groupBy("name").agg(F.first("text").alias("text"))
    chunks = distinct.mapInArrow(cut, "name string, part int, text string").repartition("name", "part").checkpoint()
    in_order = Window.partitionBy("name").orderBy("part")
    agreed = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    cuts = (
        chunks.mapInArrow(split, "name string, part int, head array<int>, tail array<int>")
        .select("name", "part", agreed.alias("start"))
        .select("name", "part", "start", F.lead("start").over(in_order).alias("next"), F.max("part").over(Window.partitionBy("name")).alias("last"))
        .withColumn("broken", F.max((F.col("part") > 0) & F.col("start").isNull()).over(Window.partitionBy("name")))
    )
    stop = F.when(F.col("part") < F.col("last"), F.col("next") + chunk_chars).otherwise(chunk_chars + overlap_chars)
    ranges = cuts.where("NOT broken").select("name", "part", F.coalesce("start", F.lit(0)).alias("start"), stop.alias("stop"))
    # A pre-token longer than the overlap leaves no common boundary: such a text is one piece.
    unbroken = (
        distinct.join(cuts.where("broken").select("name").distinct(), "name")
        .select("name", F.lit(0).alias("part"), "text", F.lit(0).alias("start"), F.char_length("text").alias("stop"))
    )
    encoded = (
        chunks.join(ranges, ["name", "part"])
        .select("name", "part", "text", "start", "stop")
        .unionByName(unbroken)
        .mapInArrow(pieces, "name string, part int, ids binary")
    )
    parts = encoded.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [b"".join(p["ids"] for p in parts.as_py()) for parts in batch.column("parts")]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(ids, pa.binary())], ["name", "ids"])

    return parts.mapInArrow(joined, "name string, ids binary")


def decode(encoded: DataFrame, ranks_path: str, ids_column: str = "ids") -> DataFrame:
    """Add `decoded` BINARY, the bytes of all tokens in order, to a table of packed ids; null stays null."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                rows = batch.slice(start, ROWS_OUT)
                ids = (x.as_py() for x in rows.column(ids_column))
                data = [None if x is None else encoding.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in ids]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(data, pa.binary())], [*rows.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return kept.mapInArrow(decoded, f"{fields}, decoded binary")
