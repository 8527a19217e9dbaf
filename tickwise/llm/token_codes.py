"""Token ids in compact binary files that give any token without decoding others.

An id is cut into chunks of eight bits, the lowest first.  Level 1 holds the
first chunk of every id, level 2 the second chunk of the ids that have one, and
so on.  A bitmap beside each level marks the ids that continue, and a directory
counts the marks up to every 512th place, so the place of an id's next chunk is
one lookup and a count within one block.

A file is a sequence of segments, each followed by a newline.  A segment, all
numbers little-endian, has
    magic `TCOD`, then unsigned 32-bit: documents, levels
    document ids (signed 64-bit), and the ends of their ids (unsigned 64-bit)
    per level: its length (unsigned 64-bit), chunks (a byte each),
        bitmap (a bit each, lowest first), directory (unsigned 32-bit)
Files and segments are in ascending order of document ids.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAGIC = b"TCOD"
BLOCK = 512
#: Ids in a segment before the next one begins; a longer document has one to itself.
SEGMENT_IDS = 2_000_000
#: Segments in a file before the next one begins, so that every file can be read back whole.
FILE_SEGMENTS = 100
#: Distinct words whose ids a worker remembers, twice: those met lately, and those before them.
KEPT_WORDS = 200_000
#: Stands for a null document id, which sorts first.
NO_ID = -(2**63)


def pack(doc_ids: list[int], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment; `ends` has where each document's ids end in `ids`."""
    rest, levels = np.asarray(ids, np.uint32), []
    while len(rest) or not levels:
        more = rest > 255
        marks = np.concatenate([[0], np.cumsum(more, dtype=np.uint32)])[: len(rest) + 1 : BLOCK].astype("<u4")
        bitmap = np.packbits(more, bitorder="little")
        levels.append(struct.pack("<Q", len(rest)) + (rest & 255).astype(np.uint8).tobytes() + bitmap.tobytes() + marks.tobytes())
        rest = rest[more] >> 8
    head = MAGIC + struct.pack("<II", len(doc_ids), len(levels))
    return head + np.array(doc_ids, "<i8").tobytes() + np.asarray(ends, "<u8").tobytes() + b"".join(levels)


class Segment:
    """A segment in a buffer: its documents, and the ids at any place."""

    def __init__(self, data: bytes, start: int = 0):
        documents, levels = struct.unpack_from("<II", data, start + 4)
        if data[start : start + 4] != MAGIC:
            raise ValueError("not a segment of token ids")
        place = start + 12
        self.doc_ids = np.frombuffer(data, "<i8", documents, place)
        self.ends = np.frombuffer(data, "<u8", documents, place + 8 * documents).astype(np.int64)
        place += 16 * documents
        self.levels = []
        for _ in range(levels):
            (size,) = struct.unpack_from("<Q", data, place)
            chunks = np.frombuffer(data, np.uint8, size, place + 8)
            bitmap = np.frombuffer(data, np.uint8, -(-size // 8), place + 8 + size)
            place += 8 + size + len(bitmap)
            marks = np.frombuffer(data, "<u4", size // BLOCK + 1, place)
            place += 4 * len(marks)
            self.levels.append((chunks, bitmap, marks))
        self.stop = place

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from `start` to before `stop`, read from their own places alone."""
        found = np.zeros(stop - start, "<u4")
        where = np.arange(stop - start)
        for level, (chunks, bitmap, marks) in enumerate(self.levels):
            if stop <= start:
                break
            found[where] |= chunks[start:stop].astype(np.uint32) << (8 * level)
            first = start // BLOCK * BLOCK
            bits = np.unpackbits(bitmap[first // 8 : -(-stop // 8)], bitorder="little")[: stop - first].astype(bool)
            before = int(marks[start // BLOCK]) + int(bits[: start - first].sum())
            where = where[bits[start - first :]]
            start, stop = before, before + len(where)
        return found

    def __getitem__(self, place: int) -> int:
        return int(self.ids(place, place + 1)[0])


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in shown else next(others)) for b in range(256)}


class WordEncoder:
    """Ids of whole texts by a vocabulary that never joins words across white space, remembering the words it has met."""

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The text's ids as unsigned 32-bit numbers, those of each word between ASCII white space in turn."""
        if b"<|" not in text:
            # Case makes no difference, but for the names of special tokens.
            text = text.lower()
        words = text.split()
        found = list(map(self.known.get, words))
        missing = found.count(None)
        at = -1
        for _ in range(missing):
            at = found.index(None, at + 1)
            found[at] = self.word(words[at])
        if len(self.known) > KEPT_WORDS:
            self.older, self.known = self.known, {}
        return b"".join(found)

    def word(self, word: bytes) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self.older.get(word) or self.look_up(word)
        return ids

    def look_up(self, word: bytes) -> bytes:
        """The ids of a word that isn't remembered."""
        text = word.decode()
        if text[-1] in ".," and unicodedata.normalize("NFC", text[:-1]).lower()[-1:].isalpha():
            # A letter and a mark after it are always in different tokens.  Some letters
            # end in a combining sign once they are normalised or in lower case; those may join.
            return self.word(word[:-1]) + self.word(word[-1:])
        # In Python a sigma's small form depends on its place, in the vocabulary it doesn't.
        lowered = text.replace("Σ", "σ").lower()
        if lowered.isalpha() and (text.isascii() or unicodedata.is_normalized("NFC", text)):
            letters = lowered.encode().decode("latin-1").translate(byte_letters())
            return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def load_encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of a worker process, which its tasks share one after another."""
    return WordEncoder(tokenizer_path)


def write(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_ids: int = SEGMENT_IDS,
    file_segments: int = FILE_SEGMENTS,
) -> None:
    """Write the ids of every whole text, `end_id` after each, to new files in `folder`.

    The vocabulary must lower-case, normalise to NFC and split words at white
    space and between letters and marks; its file must be readable on every
    executor.  A null text is empty.  Spark writes the files, so a failed task's
    part never shows.
    """
    ordered = (
        documents.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(text_column, F.lit("")).cast("binary").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        last = struct.pack("<I", end_id)
        doc_ids, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(p) // 4 for p in parts])
            return pa.RecordBatch.from_pydict({"segment": pa.array([pack(doc_ids, ends, np.frombuffer(b"".join(parts), "<u4"))], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch.column("id"), batch.column("text"), strict=True):
                doc_ids.append(doc_id.as_py() if doc_id.is_valid else NO_ID)
                parts.append(encoder.encode(text.as_py()) + last)
                size += len(parts[-1]) // 4
                if size >= segment_ids:
                    yield packed()
                    doc_ids, parts, size = [], [], 0
        if doc_ids:
            yield packed()

    packed_ids = ordered.mapInArrow(segments, "segment binary").select(F.col("segment").cast("string"))
    packed_ids.write.option("maxRecordsPerFile", file_segments).text(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in `folder`: (path, doc_id, start, ids), `ids` packed and `start` the number of ids before them in their file."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                data, place, before = content.as_py(), 0, 0
                while place < len(data):
                    segment = Segment(data, place)
                    starts = [0, *segment.ends[:-1].tolist()]
                    for at in range(0, len(starts), 256):
                        pairs = list(zip(starts[at : at + 256], segment.ends[at : at + 256].tolist(), strict=True))
                        yield pa.RecordBatch.from_pydict(
                            {
                                "path": pa.array([path.as_py()] * len(pairs)),
                                "doc_id": pa.array([None if d == NO_ID else d for d in segment.doc_ids[at : at + 256].tolist()], pa.int64()),
                                "start": pa.array([before + a for a, _ in pairs], pa.int64()),
                                "ids": pa.array([segment.ids(a, b).tobytes() for a, b in pairs], pa.binary()),
                            }
                        )
                    before += int(segment.ends[-1])
                    place = segment.stop + 1

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(documents, "path string, doc_id bigint, start bigint, ids binary")


def summarise(stored: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents as `read` gives them, `start` counted over all files."""

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.as_py()) for x in ids], pa.int64())

    rows = stored.select("path", "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), checksum("ids").alias("ids_crc32"))
    rows = rows.checkpoint()
    # One row for each file, so that this window stays small whatever the files hold.
    files = rows.groupBy("path").agg(F.sum("n_tokens").alias("size"), F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("first"))
    before = F.sum("size").over(Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(files, "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
