"""Approximate nearest neighbours by inner product, on pruned directed graphs.

The vectors are dealt to shards of bounded size.  In each shard a graph is built
point by point: a greedy search from the middle finds a new point's surroundings,
and of those it keeps edges to near points that no kept point is much closer to.
The few long edges that survive let a search cross the shard in few steps.
Every query is searched in every shard, with a beam of the best points so far,
and the shards' answers are merged by their exact scores.

Points that nearly coincide with one in the graph don't enter it but stand behind
that one; otherwise a large group of them would fill every beam that comes by.
They are scored like all others once the search has reached their place.

One more coordinate makes all vectors of a shard equally long, so that the
largest inner product is the smallest distance, which the graph needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 10_000
#: Queries searched together; a task holds one such block and one shard.
BLOCK_QUERIES = 2_000
EDGES = 32
BUILD_BEAM = 48
SEARCH_BEAM = 96
#: An edge goes if a kept neighbour is this many times closer to its end than the point itself is.
RELAXED = 1.2
INSERTED_AT_ONCE = 512
#: Squared distance, of vectors of length 1, up to which a point stands behind another.
SAME_PLACE = 0.04


@dataclass
class Graph:
    """Points of equal length (float32), each one's edges (padded with -1), where searches begin, and behind which point each one stands."""

    points: np.ndarray
    edges: np.ndarray
    start: int
    places: np.ndarray

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The points that each query's beam ends with, nearest first (-1 where there are fewer), and their squared distances."""
        count = len(queries)
        found = np.full((count, beam), -1, np.int32)
        apart = np.full((count, beam), np.inf, np.float32)
        seen = np.ones((count, beam), bool)
        found[:, 0], seen[:, 0] = self.start, False
        apart[:, 0] = ((queries - self.points[self.start]) ** 2).sum(axis=1)
        active = np.arange(count)
        while len(active):
            here, open_ = found[active], ~seen[active]
            first = open_.argmax(axis=1)
            more = open_[np.arange(len(active)), first]
            active, here, first = active[more], here[more], first[more]
            if not len(active):
                break
            seen[active, first] = True
            ends = self.edges[here[np.arange(len(active)), first]]
            far = ((self.points[ends] - queries[active, None]) ** 2).sum(axis=2)
            # Points that the beam has dropped are too far to come back; those in it stay as they are.
            far[(ends < 0) | (far > apart[active, -1:])] = np.inf
            far[(ends[:, :, None] == here[:, None, :]).any(axis=2)] = np.inf
            distances = np.concatenate([apart[active], far], axis=1)
            order = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            apart[active] = np.take_along_axis(distances, order, axis=1)
            found[active] = np.take_along_axis(np.concatenate([here, ends], axis=1), order, axis=1)
            seen[active] = np.take_along_axis(np.concatenate([seen[active], np.isinf(far)], axis=1), order, axis=1)
        found[np.isinf(apart)] = -1
        return found, apart


def prune(points: np.ndarray, near: np.ndarray, apart: np.ndarray, edges: int = EDGES) -> np.ndarray:
    """Of each row's candidates `near` (nearest first, at squared distances `apart`), those that keep an edge."""
    held = points[near]
    lengths = (held**2).sum(axis=2)
    between = lengths[:, :, None] + lengths[:, None, :] - 2 * held @ held.transpose(0, 2, 1)
    alive = np.isfinite(apart)
    kept = np.full((len(near), edges), -1, np.int32)
    size = np.zeros(len(near), int)
    for column in range(near.shape[1]):
        chosen = np.flatnonzero(alive[:, column] & (size < edges))
        kept[chosen, size[chosen]] = near[chosen, column]
        size[chosen] += 1
        alive[chosen] &= RELAXED**2 * between[chosen, column] > apart[chosen]
    return kept


def build(points: np.ndarray, edges: int = EDGES, beam: int = BUILD_BEAM) -> Graph:
    """The graph over distinct points; the same points always give the same graph."""
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = Graph(points, np.full((len(points), edges), -1, np.int32), start, np.arange(len(points), dtype=np.int32))
    order = np.random.default_rng(0).permutation(len(points))
    order = order[order != start]
    done = 0
    while done < len(order):
        new = order[done : done + min(INSERTED_AT_ONCE, max(1, done))]
        done += len(new)
        near, apart = graph.search(points[new], beam)
        enters = apart[:, 0] > SAME_PLACE
        graph.places[new[~enters]] = near[~enters, 0]
        new, near, apart = new[enters], near[enters], apart[enters]
        if not len(new):
            continue
        graph.edges[new] = prune(points, near, apart, edges)
        # Each new edge also leads back; a point with too many is pruned again.
        ends, backs = graph.edges[new], np.repeat(new[:, None], edges, axis=1)
        ends, backs = ends[ends >= 0], backs[ends >= 0]
        touched = np.unique(ends)
        old = graph.edges[touched]
        owner = np.concatenate([np.repeat(touched, edges)[old.ravel() >= 0], ends])
        other = np.concatenate([old[old >= 0], backs])
        distance = ((points[owner] - points[other]) ** 2).sum(axis=1)
        by = np.lexsort((other, distance, owner))
        owner, other, distance = owner[by], other[by], distance[by]
        row = np.searchsorted(touched, owner)
        column = np.arange(len(owner)) - np.searchsorted(owner, touched)[row]
        width = max(edges, min(2 * beam, int(column.max()) + 1))
        fits = column < width
        lists, gaps = np.full((len(touched), width), -1, np.int32), np.full((len(touched), width), np.inf, np.float32)
        lists[row[fits], column[fits]], gaps[row[fits], column[fits]] = other[fits], distance[fits]
        full = (lists[:, edges:] >= 0).any(axis=1)
        graph.edges[touched[~full]] = lists[~full, :edges]
        for part in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // INSERTED_AT_ONCE) or 1):
            graph.edges[touched[part]] = prune(points, lists[part], gaps[part], edges)
    return graph


def packed(vector: Column) -> Column:
    """An array of numbers as little-endian doubles; null unless all are finite and one isn't zero."""

    @F.arrow_udf("binary")
    def doubles(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors:
            values = np.array(v.as_py() if v.is_valid else [], dtype=object)
            usable = len(values) and not any(x is None for x in values)
            values = values.astype("<f8") if usable else None
            out.append(values.tobytes() if usable and np.isfinite(values).all() and values.any() else None)
        return pa.array(out, pa.binary())

    return doubles(vector)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    beam: int = SEARCH_BEAM,
) -> DataFrame:
    """The rows found nearest, by inner product in double precision, to each row for which `is_query` is true.

    Returns (query_id, rank from 1, id, score), nearest first and equal scores by
    smaller id; a row is not its own neighbour.  Ids are BIGINT and unique.
    Vectors that are null, zero, or have a null or non-finite component take no
    part, nor do those whose length isn't the most frequent one.
    """
    rows = (
        vectors.select(F.col(id_column).alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), packed(F.col(vector_column)).alias("vector"))
        .where("vector IS NOT NULL AND id IS NOT NULL")
        .checkpoint()
    )
    result = f"query_id bigint, `{id_column}` bigint, score double"
    lengths = rows.groupBy(F.octet_length("vector").alias("length")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asks"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), id_column, "score")
    rows = rows.where(F.octet_length("vector") == usual.length)
    shards, blocks = math.ceil(usual.n / shard_rows), max(1, math.ceil(usual.asks / BLOCK_QUERIES))
    most = neighbours + 1

    def first_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal vectors are one point; of their ids no answer needs more than the smallest few."""
        for batch in batches:
            ids: dict[bytes, list[int]] = {}
            for vector, its in sorted(zip(batch.column("vector").to_pylist(), batch.column("id").to_pylist(), strict=True)):
                known = ids.setdefault(vector, [])
                if len(known) < most:
                    known.append(its)
            yield pa.RecordBatch.from_pydict({"vector": pa.array(ids, pa.binary()), "ids": pa.array(ids.values(), pa.list_(pa.int64()))})

    points = (
        rows.select("id", "vector")
        .mapInArrow(first_ids, "vector binary, ids array<bigint>")
        .groupBy("vector")
        .agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, most).alias("ids"))
        .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    )

    def built(table: pa.Table) -> pa.Table:
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), "<f8").reshape(table.num_rows, -1)
        ids = table["ids"].to_pylist()
        order = np.array(sorted(range(len(ids)), key=lambda i: ids[i]))
        vectors = vectors[order]
        squares = (vectors**2).sum(axis=1)
        level = np.hstack([vectors, np.sqrt(np.maximum(0, squares.max() - squares))[:, None]]) / math.sqrt(squares.max())
        graph = build(level.astype(np.float32))
        row = {
            "shard": table["shard"][0].as_py(),
            "vectors": vectors.tobytes(),
            "points": graph.points.tobytes(),
            "edges": graph.edges.tobytes(),
            "start": graph.start,
            "places": graph.places.tobytes(),
            "ids": [ids[i] for i in order],
        }
        return pa.Table.from_pylist([row], SHARD)

    graphs = points.groupBy("shard").applyInArrow(
        built, "shard int, vectors binary, points binary, edges binary, start int, places binary, ids array<array<bigint>>"
    )
    asked = (
        rows.where("asks")
        .groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .select("block", "queries", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                values = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                queries = np.frombuffer(b"".join(q["vector"] for q in values["queries"]), "<f8").reshape(len(values["queries"]), -1)
                originals = np.frombuffer(values["vectors"], "<f8").reshape(-1, queries.shape[1])
                level = np.frombuffer(values["points"], np.float32).reshape(len(originals), -1)
                graph = Graph(level, np.frombuffer(values["edges"], np.int32).reshape(len(originals), -1), values["start"], np.frombuffer(values["places"], np.int32))
                by_place = np.argsort(graph.places, kind="stable")
                bounds = np.searchsorted(graph.places[by_place], np.arange(len(originals) + 1))
                # A query's length doesn't change which products are largest.
                scaled = np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])
                found, _ = graph.search(scaled.astype(np.float32), beam)
                answers = []
                for query, vector, its in zip(values["queries"], queries, found, strict=True):
                    its = np.concatenate([by_place[bounds[i] : bounds[i + 1]] for i in its[its >= 0].tolist()])
                    scores = (originals[its] * vector).sum(axis=1)
                    close = sorted((-s, i) for s, at in zip(scores.tolist(), its.tolist(), strict=True) for i in values["ids"][at] if i != query["id"])
                    answers += [(query["id"], i, -s) for s, i in close[:neighbours]]
                columns = zip(*answers, strict=True) if answers else ([], [], [])
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["query_id", id_column, "score"])

    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_column))
    return (
        asked.join(graphs, "shard")
        .mapInArrow(searched, result)
        .withColumn("rank", best)
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", id_column, "score")
    )


SHARD = pa.schema(
    {
        "shard": pa.int32(),
        "vectors": pa.binary(),
        "points": pa.binary(),
        "edges": pa.binary(),
        "start": pa.int32(),
        "places": pa.binary(),
        "ids": pa.list_(pa.list_(pa.int64())),
    }
)
