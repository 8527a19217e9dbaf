"""Credentials in documents, told apart from examples that everybody copies.

Patterns propose candidates.  The same value in many repositories of several
owners is a copied example, and so is one in very many repositories of a single
owner; any other value looks live.  How many are many grows with the corpus.  The
corpus-wide counts that decide this are aggregated over hashes of the values,
so no credential leaves the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_MIN = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Long random-looking strings; they count only if they mix cases and digits.
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{24,}")
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "opaque")
#: A copied example has at least so many owners and repositories, and at least this share of all there are.
COPIED_OWNERS = 3
COPIED_REPOSITORIES = 10
COPIED_SHARE = 1e-4
#: With so many times as many repositories, it may have fewer owners.
FEW_OWNERS = 100

SPANS = pa.list_(
    pa.struct(
        {"start": pa.int32(), "rank": pa.int32(), "stop": pa.int32(), "value_start": pa.int32(), "digest": pa.string()}
    )
)


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, rank of the kind, stop, start of the value) of each candidate, in order; offsets are code points."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        for match in ASSIGN.finditer(text):
            if match.end(2) - match.start(2) >= ASSIGN_MIN:
                found.append((match.start(), 0, match.end(), match.start(2)))
    for rank, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), rank, m.end(), m.start()) for m in pattern.finditer(text)]
    taken = list(found)
    for match in OPAQUE.finditer(text):
        start, stop, value = match.start(), match.end(), match.group()
        mixed = all(re.search(kind, value) for kind in ("[a-z]", "[A-Z]", "[0-9]"))
        if mixed and not any(start < b and a < stop for a, _, b, _ in taken):
            found.append((start, 3, stop, start))
    return sorted(found)


def scan(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
    copied_owners: int = COPIED_OWNERS,
    copied_repositories: int = COPIED_REPOSITORIES,
) -> DataFrame:
    """Candidate credentials of every whole text: (id, spans), one row per input row.

    `spans` is an array of (start, rank, stop, value_start, kind, digest,
    repositories, owners, copied), sorted by start and kind, empty if there is
    none.  `owners` counts the distinct owners that hold the value and
    `repositories` their distinct repositories.  It is `copied` from `copied_owners`
    owners and `copied_repositories` repositories, or the share `COPIED_SHARE` of
    all owners and repositories if that is more; from `FEW_OWNERS` times as many
    repositories the owners don't matter.
    A null text is empty; null owners count as one owner, as do null
    repositories.  Other columns of `documents` play no part.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans.append(
                    [
                        {
                            "start": start,
                            "rank": rank,
                            "stop": stop,
                            "value_start": value,
                            "digest": sha256(text[value:stop].encode()).hexdigest(),
                        }
                        for start, rank, stop, value in candidates(text)
                    ]
                )
            kept = [batch.column(name) for name in ("id", "owner", "repository")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(spans, SPANS)], ["id", "owner", "repository", "spans"])

    columns = {"id": id_column, "owner": owner_column, "repository": repository_column}
    kinds = {name: documents.schema[column].dataType.simpleString() for name, column in columns.items()}
    found = (
        documents.select(*(F.col(column).alias(name) for name, column in columns.items()), F.col(text_column).alias("text"))
        .mapInArrow(
            find,
            ", ".join(f"{name} {kind}" for name, kind in kinds.items())
            + ", spans array<struct<start:int,rank:int,stop:int,value_start:int,digest:string>>",
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    spans = found.select("row", "owner", "repository", F.inline("spans"))
    # Each value is counted per owner and repository first, so that a value which
    # a large part of the corpus holds reaches the last count as a few numbers.
    held = spans.groupBy("digest", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = held.groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
    counts = by_owner.groupBy("digest").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    counts = counts.checkpoint().withColumn("value", F.concat(F.lit("#"), "digest")).drop("digest")
    judged = spans.withColumn("value", F.concat(F.lit("#"), "digest")).join(counts, "value")
    all_owners, all_repositories = found.agg(F.approx_count_distinct("owner"), F.approx_count_distinct("repository")).first()
    least_owners = max(copied_owners, COPIED_SHARE * all_owners)
    least_repositories = max(copied_repositories, COPIED_SHARE * all_repositories)
    copied = (F.col("repositories") >= least_repositories) & (
        (F.col("owners") >= least_owners) | (F.col("repositories") >= FEW_OWNERS * least_repositories)
    )
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1)
    span = F.struct(
        "start", "rank", "stop", "value_start", kind.alias("kind"), "digest", "repositories", "owners",
        copied.alias("copied"),
    )
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    empty = F.array().cast(by_row.schema["spans"].dataType)
    return (
        found.select("row", "id")
        .join(by_row, "row", "left")
        .select(F.col("id").alias(id_column), F.coalesce("spans", empty).alias("spans"))
    )


def listed(spans: Column) -> Column:
    """An array of spans as text: `kind:start:stop`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redact(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: str = "[SECRET]", **scan_options) -> DataFrame:
    """`documents` with the value of every live-looking credential replaced by `mask`; copied examples stay.

    Rows, columns and their order stay, and each row is masked by its own
    candidates, whatever ids it shares.
    """
    # Equal texts under one id have equal candidates, so one of these rows stands for all.
    row = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text")).alias("#row")
    found = scan(documents.select("*", row), "#row", text_column, **scan_options)
    live = (
        found.select("#row", F.filter("spans", lambda s: ~s["copied"]).alias("#live"))
        .where(F.size("#live") > 0)
        .groupBy("#row")
        .agg(F.first("#live").alias("#live"))
    )

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, marks in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            # Overlapping values are replaced together, so that no part of one stays.
            ranges: list[list[int]] = []
            for start, stop, digest in sorted((s["value_start"], s["stop"], s["digest"]) for s in marks or ()):
                if sha256((text or "")[start:stop].encode()).hexdigest() != digest:
                    continue
                if ranges and start < ranges[-1][1]:
                    ranges[-1][1] = max(ranges[-1][1], stop)
                else:
                    ranges.append([start, stop])
            for start, stop in reversed(ranges):
                text = text[:start] + mask + text[stop:]
            out.append(text)
        return pa.array(out, pa.string())

    joined = documents.select("*", row).join(live, "#row", "left")
    text = F.when(F.col("#live").isNull(), F.col(text_column)).otherwise(masked(F.col(text_column), F.col("#live")))
    return joined.select(*(text.alias(c) if c == text_column else F.col(c) for c in documents.columns))
