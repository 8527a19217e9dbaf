"""Exact search for the largest inner products, on k-d trees.

The vectors, made whole numbers, are dealt to shards of bounded size.  A shard's
tree splits them at the median of their widest dimension, and each node has the
smallest box around its vectors.  The largest product that a box allows is easily
had, so a search opens the most promising node first and stops at one that can't
beat the answers found.

Each query first searches the shard that it is in itself.  The score of its last
answer there goes with it to all other shards, where most nodes then stay closed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 20_000
#: Queries searched together; a task holds one such block and one shard.
BLOCK_QUERIES = 2_000
LEAF_ROWS = 256
#: Whole numbers below this size are exact as doubles, and so are their sums.
EXACT = 2**53
BIGINT = -(2**63), 2**63 - 1


@dataclass
class Tree:
    """Vectors and ids in the order of the leaves; node i has the children 2i + 1 and 2i + 2 and the rows from first[i] to last[i]."""

    vectors: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def search(self, query: np.ndarray, own: int, most: int, floor: int | None, bounds: list) -> list[tuple[int, int]]:
        """The `most` best (-score, id) in order, without the id `own` and scores below `floor`; `bounds` has each node's largest product."""
        best: list[tuple[int, int]] = []
        open_ = [(-bounds[0], 0)]
        while open_ and (floor is None or -open_[0][0] >= floor):
            _, node = heapq.heappop(open_)
            if 2 * node + 2 < len(bounds):
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(open_, (-bounds[child], child))
                continue
            rows = slice(self.first[node], self.last[node])
            scores = np.clip(self.vectors[rows] @ query, *BIGINT)
            near = np.flatnonzero(scores >= floor) if floor is not None else np.arange(len(scores))
            if len(near):
                found = zip((-scores[near]).tolist(), self.ids[rows][near].tolist(), strict=True)
                best = heapq.nsmallest(most, [*best, *(f for f in found if f[1] != own)])
                if len(best) == most:
                    floor = -best[-1][0]
        return best

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest product that each node's box allows each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def build(vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Tree:
    """Splits are by place in order, not by value, so many equal vectors still give leaves of one size."""
    inner = 2 ** math.ceil(math.log2(max(1, len(ids) / leaf_rows))) - 1
    order = np.arange(len(ids))
    first, last = np.zeros(2 * inner + 1, np.int64), np.full(2 * inner + 1, len(ids))
    for node in range(inner):
        rows = slice(first[node], last[node])
        held = vectors[order[rows]]
        widest = (held.max(axis=0) - held.min(axis=0)).argmax()
        middle = len(held) // 2
        order[rows] = order[rows][np.argpartition(held[:, widest], middle)]
        left, right = 2 * node + 1, 2 * node + 2
        first[left], last[left] = first[node], first[node] + middle
        first[right], last[right] = first[node] + middle, last[node]
    vectors = vectors[order]
    boxes = [(vectors[a:b].min(axis=0), vectors[a:b].max(axis=0)) for a, b in zip(first, last, strict=True)]
    return Tree(vectors, ids[order], first, last, *(np.stack(side) for side in zip(*boxes, strict=True)))


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component x, as little-endian doubles; null if a component is null or not finite."""

    @F.arrow_udf("binary")
    def packed(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        with np.errstate(over="ignore"):
            values = np.floor(scale * vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)).astype("<f8")
        ends = np.cumsum(lengths)
        unusable = np.append(0, np.cumsum(~np.isfinite(values)))
        usable = (unusable[ends] == unusable[ends - lengths]) & (lengths > 0)
        data = values.tobytes()
        return pa.array([data[8 * (e - n) : 8 * e] if ok else None for e, n, ok in zip(ends, lengths, usable, strict=True)], pa.binary())

    return packed(vector)


def unpacked(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def exactly(*tables: np.ndarray) -> list[np.ndarray]:
    """The same whole numbers in a type whose products add up exactly: doubles if they are small, else Python's."""
    largest = math.prod(float(np.abs(t).max(initial=1)) for t in tables)
    if largest * tables[0].shape[1] < EXACT:
        return list(tables)
    return [np.array([int(x) for x in t.ravel()], object).reshape(t.shape) for t in tables]


def search_shard(row: dict, neighbours: int) -> list[dict]:
    """Answers to the queries of a row that holds a shard (`vectors`, `ids`) and `queries`."""
    queries = row["queries"]
    vectors, asked = exactly(np.frombuffer(row["vectors"], "<f8").reshape(len(row["ids"]), -1), unpacked([q["vector"] for q in queries]))
    first, last = (np.frombuffer(row[name], np.int64) for name in ("first", "last"))
    low, high = (np.stack([getattr(vectors[a:b], side)(axis=0) for a, b in zip(first, last, strict=True)]) for side in ("min", "max"))
    tree = Tree(vectors, np.array(row["ids"]), first, last, low, high)
    answers = []
    for query, vector, bounds in zip(queries, asked, tree.bounds(asked), strict=True):
        floor = None if query["floor"] is None else int(query["floor"])
        found = tree.search(vector, query["id"], neighbours, floor, bounds.tolist())
        ids, scores = [i for _, i in found], [int(-score) for score, _ in found]
        answers.append({"id": query["id"], "vector": query["vector"], "home": query["home"], "ids": ids, "scores": scores})
    return answers


QUERY = "id bigint, vector binary, home int"
ANSWERS = f"{QUERY}, ids array<bigint>, scores array<bigint>"
ANSWERS_SCHEMA = pa.schema(
    {"id": pa.int64(), "vector": pa.binary(), "home": pa.int32(), "ids": pa.list_(pa.int64()), "scores": pa.list_(pa.int64())}
)


def largest_products(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 64,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The rows with the largest inner product to each row for which `is_query` is true, all components made floor(scale * x).

    Returns (query_id, rank from 1, id, score), equal scores by smaller id; a row
    is not its own answer.  Ids are BIGINT; rows without one, and vectors that are
    null or have a null or non-finite component take no part, nor do those whose
    length isn't the most frequent one.  Rows that repeat count once.  A score
    beyond 64 bits counts as the nearest that fits.
    """
    rows = (
        vectors.select(
            F.col(id_column).alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), whole_numbers(F.col(vector_column), scale).alias("vector")
        )
        .where("vector IS NOT NULL AND id IS NOT NULL")
        .distinct()
        .checkpoint()
    )
    lengths = rows.groupBy(F.octet_length("vector").alias("length")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asks"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    if usual is None:
        empty = vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, `{id_column}` bigint, score bigint")
        return empty
    shards, blocks = math.ceil(usual.n / shard_rows), max(1, math.ceil(usual.asks / BLOCK_QUERIES))
    dealt = rows.where(F.octet_length("vector") == usual.length).withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int"))

    def built(table: pa.Table) -> pa.Table:
        tree = build(unpacked(table["vector"].to_pylist()), table["id"].to_numpy())
        row = {"shard": table["shard"][0].as_py(), "vectors": tree.vectors.tobytes(), "ids": tree.ids, "first": tree.first.tobytes(), "last": tree.last.tobytes()}
        kinds = {"shard": pa.int32(), "vectors": pa.binary(), "ids": pa.list_(pa.int64()), "first": pa.binary(), "last": pa.binary()}
        return pa.Table.from_pylist([row], pa.schema(kinds))

    trees = (
        dealt.select("shard", "id", "vector")
        .groupBy("shard")
        .applyInArrow(built, "shard int, vectors binary, ids array<bigint>, first binary, last binary")
        .checkpoint()
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                yield pa.RecordBatch.from_pylist(search_shard(row, neighbours), ANSWERS_SCHEMA)

    def answers(asked: DataFrame) -> DataFrame:
        return asked.join(trees, "shard").mapInArrow(searched, ANSWERS)

    def blocked(queries: DataFrame, *keys: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
        return queries.groupBy(*keys, block).agg(F.collect_list(F.struct("id", "vector", "home", "floor")).alias("queries"))

    own = dealt.where("asks").select("shard", "id", "vector", F.col("shard").alias("home"), F.lit(None).cast("bigint").alias("floor"))
    at_home = answers(blocked(own, "shard")).checkpoint()
    floor = F.when(F.size("scores") == neighbours, F.element_at("scores", -1)).alias("floor")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    abroad = blocked(at_home.select("id", "vector", "home", floor)).select("block", F.col("queries").alias("its"), every)
    others = F.filter("its", lambda q: q["home"] != F.col("shard"))
    elsewhere = answers(abroad.select("shard", others.alias("queries")).where(F.size("queries") > 0))

    found = at_home.unionByName(elsewhere).select("id", "vector", F.inline(F.arrays_zip("ids", "scores")))
    best = F.row_number().over(Window.partitionBy("id", "vector").orderBy(F.desc("scores"), "ids"))
    return (
        found.withColumn("rank", best)
        .where(F.col("rank") <= neighbours)
        .select(F.col("id").alias("query_id"), "rank", F.col("ids").alias(id_column), F.col("scores").alias("score"))
    )
