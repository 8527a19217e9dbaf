"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits.  Finding all pairs that differ in at most three bits
would compare everything with everything, so fingerprints are embedded first:
cut into 32 segments of two bits, each becomes the vector of its segments' bit
counts.  One flipped bit moves one count by one, so the Manhattan distance of
two vectors never exceeds the number of differing bits.  With at most three
differing bits, one half of the vector is at Manhattan distance 0 or 1, which a
grid lookup finds.  The other half then has an octet without a differing bit, which
is looked up with it, so that few pairs are found by chance; their exact bit
distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
LOW_OF_PAIR = 0x55555555
HALF = 0xFFFFFFFF


def simhash(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The fingerprint of one UTF-8 text, as a signed 64-bit number.

    Words are separated by ASCII white space, with A-Z in lower case.  Bit i is
    set if over half of the shingles' hashes have it set, repeats counted each
    time.  Fewer words than a shingle holds make one shingle; no words, or
    null, give 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), dtype=">u8", count=count)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """`simhash` of a string column, as BIGINT."""

    @F.pandas_udf("bigint")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def near_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values of `prints` (fp BIGINT) that differ in 1 to `max_bits` bits.

    `max_bits` is at most 3: beyond that neither half need be within distance 1.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    low, high = F.col("fp").bitwiseAND(F.lit(HALF)), F.shiftrightunsigned("fp", 32)
    halves = [F.struct(F.lit(i).alias("half"), near.alias("bits"), rest.alias("rest")) for i, (near, rest) in enumerate([(low, high), (high, low)])]
    # A half's sixteen counts stay packed in one number, two bits for each.
    counts = F.col("bits").bitwiseAND(F.lit(LOW_OF_PAIR)) + F.shiftright("bits", 1).bitwiseAND(F.lit(LOW_OF_PAIR))
    halved = prints.select("fp", F.inline(F.array(*halves))).select("fp", "half", "rest", counts.alias("counts"))

    def cell(counts: Column, octet: int) -> Column:
        """Counts, the place of an octet of the other half, and the octet, in one number."""
        place = F.shiftleft((F.col("half") * 4 + octet).cast("bigint"), 40)
        return counts + F.shiftleft(F.shiftright("rest", 8 * octet).bitwiseAND(F.lit(255)), 32) + place

    octets = F.array(*(cell(F.col("counts"), octet) for octet in range(4)))
    cells = halved.select("fp", F.explode(octets).alias("cell"))
    # Of two counts at distance 1, one is the other with a single count raised.  The
    # other half then differs in two bits at most, so in one of any three octets in none.
    raised = [F.when(F.col("counts").bitwiseAND(F.lit(3 << i)) < F.lit(2 << i), F.col("counts") + F.lit(1 << i)) for i in range(0, 32, 2)]
    near = halved.select("fp", "half", "rest", F.posexplode(F.array("counts", *raised)).alias("raised", "counts")).where("counts IS NOT NULL")
    probes = near.select(F.col("fp").alias("other"), F.explode(F.slice(octets, 1, F.when(F.col("raised") == 0, 4).otherwise(3))).alias("cell"))
    bits = F.bit_count(F.col("fp").bitwiseXOR(F.col("other")))
    return (
        cells.join(probes, "cell")
        .where((F.col("fp") != F.col("other")) & (bits <= max_bits))
        .select(F.least("fp", "other").alias("a"), F.greatest("fp", "other").alias("b"))
        .distinct()
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, `fingerprint` (16 lower-case hex
    digits) and `component_id`, the smallest id of the group.  Texts without a
    word, empty or null, have fingerprint zero and are linked like any other.
    Other columns of `documents` play no part; an empty table gives no rows.

    Copies share a fingerprint, so they are counted once in the search, however
    many there are.
    """
    hashed = documents.select(
        F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fp")
    ).checkpoint()
    prints = hashed.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(near_pairs(prints, max_bits)).withColumnRenamed("node", "fp")
    rooted = prints.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id").checkpoint()
    # Joined on the text form: neither side is then already placed by the key, and
    # Spark can split the partition of a fingerprint that very many documents share.
    text_form = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return (
        hashed.select("id", text_form.alias("fingerprint"))
        .join(groups.select(text_form.alias("fingerprint"), "component_id"), "fingerprint")
        .select(F.col("id").alias(id_column), "fingerprint", "component_id")
    )
