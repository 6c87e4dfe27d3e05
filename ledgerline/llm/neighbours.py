"""Approximate nearest neighbours through learned partitions.

The neighbour graph of a sample is cut into parts of equal size with few edges between
them. A small neural classifier learns the part from the vector; it deals out all vectors
and sends each query to its most probable parts, whose vectors are ranked exactly. Parts that
are too large for one task are cut again in the same way, each by a classifier of its own. How
many parts a query needs is learned from the data: few where vectors form clusters, and most of
them where near vectors are hardly nearer than others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize
from ledgerline.tables import read_table

# Vectors ranked together in one task. Parts with more are cut again.
CELL_ROWS = 20_000
# Times that parts may be cut again. It is reached only where vectors are too alike to be told apart;
# such a part is searched in several tasks.
LEVELS = 4
# Vectors on which the number of parts that a query needs is measured.
MEASURED = 256
# Smallest number of vectors that a part is meant to have.
PART_ROWS = 500


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    k = min(k, len(vectors) - 1)
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1024):
        near = vectors[at:at + 1024] @ vectors.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        out[at:at + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else out[at:at + 1024]
    return out


def cut(vectors: np.ndarray, graph: np.ndarray, parts: int, passes: int = 6, slack: float = 1.15) -> np.ndarray:
    """Part of each row: equal halves along the main direction, then moves that cut fewer edges."""
    part = np.zeros(len(vectors), np.int64)
    for _ in range(int(np.log2(parts))):
        halves = np.empty_like(part)
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            centred = vectors[rows] - vectors[rows].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[rows] = 2 * p + (np.argsort(np.argsort(along)) >= len(rows) / 2)
        part = halves
    room = slack * len(vectors) / parts
    sizes = np.bincount(part, minlength=parts)
    incoming = [[] for _ in range(len(vectors))]
    for row, others in enumerate(graph.tolist()):
        for other in others:
            incoming[other].append(row)
    around = [np.concatenate([graph[row], np.array(rows, np.int64)]) for row, rows in enumerate(incoming)]
    for _ in range(passes):
        moved = 0
        for row, others in enumerate(around):
            edges = np.bincount(part[others], minlength=parts)
            to = int(np.where(sizes < room, edges, -1).argmax())
            if edges[to] > edges[part[row]]:
                sizes[part[row]] -= 1
                sizes[to] += 1
                part[row], moved = to, moved + 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A classifier with one hidden layer, and how many of its most probable parts a query needs."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.hidden + self.hidden_bias, 0) @ self.output + self.output_bias

    def most_probable(self, vectors: np.ndarray, probes: int) -> pa.Array:
        """The ``probes`` most probable parts of each vector."""
        best = np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :probes]
        return pa.array(best.astype(np.int32).tolist(), pa.list_(pa.int32()))


def learn(vectors: np.ndarray, parts: int, recall: float, degree: int = 10, width: int = 128, epochs: int = 40) -> Router:
    """Cut the neighbour graph of a sample, train the classifier and choose the number of probes.

    A query gets as many parts as the sample needs to find ``recall`` of its neighbours.
    """
    random = np.random.default_rng(5)
    size = vectors.shape[1]
    router = Router(random.normal(0, np.sqrt(2 / size), (size, width)), np.zeros(width), np.zeros((width, parts)), np.zeros(parts))
    if parts == 1:
        return router
    graph = neighbour_graph(vectors, degree)
    part = cut(vectors, graph, parts)
    weights = [router.hidden, router.hidden_bias, router.output, router.output_bias]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(vectors))
        for at in range(0, len(order), 256):
            rows, step = order[at:at + 256], step + 1
            x = vectors[rows]
            inner = np.maximum(x @ router.hidden + router.hidden_bias, 0)
            raw = inner @ router.output + router.output_bias
            wrong = np.exp(raw - raw.max(1, keepdims=True))
            wrong /= wrong.sum(1, keepdims=True)
            wrong[np.arange(len(rows)), part[rows]] -= 1
            wrong /= len(rows)
            back = (wrong @ router.output.T) * (inner > 0)
            for w, g, m, s in zip(weights, (x.T @ back, back.sum(0), inner.T @ wrong, wrong.sum(0)), means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    scores = router.scores(vectors)
    place = np.argsort(np.argsort(-scores, axis=1), axis=1)
    needed = np.sort(place[np.arange(len(vectors))[:, None], scores.argmax(1)[graph]].ravel())
    router.probes = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1
    return router


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def number_of_parts(rows: int, sample: int) -> int:
    return 2 ** int(np.log2(np.clip(rows / PART_ROWS, 1, max(sample / 32, 1))))


ROUTED = "part string, vec_id long, vector array<double>, vector_hash long, pieces array<int>"


def follow(routed: DataFrame) -> DataFrame:
    """One row for each piece that a vector goes to, named by the path of parts that leads there."""
    return routed.withColumn("piece", F.explode("pieces")).select(F.concat_ws(".", "part", "piece").alias("part"), "vec_id", "vector", "vector_hash")


def probes_needed(placed: DataFrame, router: Router, asked: np.ndarray, recall: float, k: int) -> int:
    """Parts to visit for ``recall`` of the ``k`` nearest vectors, measured on the unit vectors ``asked`` against the whole table.

    Neighbours within a sample are farther away than these, and would ask for more parts.
    """
    def closest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, parts = np.full((len(asked), k), -np.inf), np.zeros((len(asked), k), np.int64)
        for batch in batches:
            if batch.num_rows:
                near = asked @ unit(matrix(batch.column("vector"))).T
                # The vector itself and its copies are always found.
                near[near > 1 - 1e-9] = -np.inf
                scores = np.hstack([scores, near])
                parts = np.hstack([parts, np.broadcast_to(batch.column("part").cast(pa.int64()).to_numpy(), near.shape)])
                best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                scores, parts = np.take_along_axis(scores, best, 1), np.take_along_axis(parts, best, 1)
        query, column = np.nonzero(np.isfinite(scores))
        yield pa.record_batch([pa.array(query), pa.array(parts[query, column]), pa.array(scores[query, column])], names=["query", "part", "score"])

    by_nearness = Window.partitionBy("query").orderBy(F.desc("score"), "part")
    found = placed.select("part", "vector").mapInArrow(closest, "query long, part long, score double")
    nearest_parts = found.withColumn("place", F.row_number().over(by_nearness)).where(F.col("place") <= k).select("query", "part").toArrow()
    if not len(nearest_parts):
        return router.probes
    order = np.argsort(np.argsort(-router.scores(asked), axis=1, kind="stable"), axis=1)
    needed = np.sort(order[nearest_parts["query"].to_numpy(), nearest_parts["part"].to_numpy()])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def cut_large_parts(placed: DataFrame, sent: DataFrame, recall: float, sample: int, cell_rows: int) -> tuple[DataFrame, DataFrame] | None:
    """Cut each part of more than ``cell_rows`` vectors again, and send its queries on to their most probable pieces.

    One task for each such part learns its classifier, from about ``sample`` of its vectors.
    Returns the vectors and queries in their new parts, or None where no part is too large.
    """
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > cell_rows)
    large = materialize(sizes.withColumn("slices", F.ceil(F.col("size") / cell_rows).cast("int")), "neighbours")
    if large.isEmpty():
        return None

    def train(rows: pa.Table) -> pa.Table:
        router = learn(unit(matrix(rows["vector"].combine_chunks())), number_of_parts(rows["size"][0].as_py(), min(sample, len(rows))), recall)
        return pa.table({"part": rows["part"][:1], "router": pa.array([pickle.dumps(router)], pa.binary())})

    share = F.pmod(F.xxhash64("vector_hash", "part"), F.lit(2 ** 31)) / 2 ** 31
    chosen = placed.join(large, "part").where(share < F.lit(sample) / F.col("size")).select("part", "size", "vector")
    routers = materialize(chosen.groupBy("part").applyInArrow(train, "part string, router binary"), "neighbours")
    copies = routers.join(large, "part").select("part", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "router")

    def deal(rows: DataFrame, probes: int | None) -> DataFrame:
        def run(group: pa.Table, router: pa.Table) -> pa.Table:
            group = group.drop_columns(["slice"])
            if not len(group):
                return group.append_column("pieces", pa.array([], pa.list_(pa.int32())))
            vectors = unit(matrix(group["vector"].combine_chunks()))
            # Without any sampled vector the part stays whole.
            known = pickle.loads(router["router"][0].as_py()) if len(router) else learn(vectors, 1, recall)
            return group.append_column("pieces", known.most_probable(vectors, probes or known.probes))

        sliced = rows.join(large, "part").select(*rows.columns, F.pmod("vector_hash", "slices").cast("int").alias("slice"))
        dealt = sliced.groupBy("part", "slice").cogroup(copies.groupBy("part", "slice")).applyInArrow(run, ROUTED)
        return rows.join(large, "part", "left_anti").unionByName(follow(dealt))

    return materialize(deal(placed, 1), "neighbours"), materialize(deal(sent, None), "neighbours")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.99, sample: int = 4096, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query.

    Both frames have vec_id and embedding. Rows with a null id, or whose vector is null, zero
    or holds a null or non-finite component, take no part; vectors must have one length. A
    query's own id is no candidate. Ties go to the smaller vec_id. An id with several vectors
    is searched for with each of them. Other columns are ignored.

    The first classifier learns from at most ``sample`` vectors, chosen by a hash, and so does that
    of each part with more than ``cell_rows`` vectors. Equal vectors are searched once, and only
    their ``k + 1`` smallest ids can be results.

    Returns query_id, rank (from 1), vec_id, score (the cosine in double precision).
    """
    spark = vectors.sparkSession

    def usable(frame: DataFrame) -> DataFrame:
        as_doubles = frame.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return as_doubles.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0)).withColumn("vector_hash", F.xxhash64("vector"))

    one_each = Window.partitionBy("vector_hash").orderBy("vec_id")
    base = materialize(
        usable(vectors).dropDuplicates(["vec_id", "vector_hash"]).withColumn("place", F.row_number().over(one_each)).where(F.col("place") <= k + 1).drop("place"),
        "neighbours")
    asked = usable(queries).dropDuplicates(["vec_id", "vector_hash"])
    chosen = base.orderBy(F.xxhash64("vector_hash"), "vec_id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    total = base.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = learn(unit(matrix(chosen)), number_of_parts(total, sample), recall)
    shared = spark.sparkContext.broadcast(router)

    def assign(probes: int) -> object:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield batch.append_column("pieces", shared.value.most_probable(unit(matrix(batch.column("vector"))), probes))
        return run

    start = [F.lit(None).cast("string").alias("part"), "vec_id", "vector", "vector_hash"]
    distinct = asked.groupBy("vector_hash").agg(F.min("vec_id").alias("vec_id"), F.any_value("vector").alias("vector"))
    placed = materialize(follow(base.select(*start).mapInArrow(assign(1), ROUTED)), "neighbours")
    probes = probes_needed(placed, router, unit(matrix(chosen[:MEASURED])), recall, k)
    sent = follow(distinct.select(*start).mapInArrow(assign(probes), ROUTED))
    for _ in range(LEVELS):
        deeper = cut_large_parts(placed, sent, recall, sample, cell_rows)
        if not deeper:
            break
        placed, sent = deeper
    cells = materialize(placed.groupBy("part").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("cells")), "neighbours")
    stored = placed.join(cells, "part").select("part", F.pmod(F.xxhash64("vec_id"), "cells").cast("int").alias("cell"), "vec_id", "vector")
    sent = sent.join(cells, "part").select("part", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), "vector_hash", "vector")

    def rank(query: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"vector_hash": [], "vec_id": [], "score": []}
        if len(query) and len(candidates):
            ids = candidates["vec_id"].to_numpy()
            rows, asked_for = matrix(candidates["vector"].combine_chunks()), matrix(query["vector"].combine_chunks())
            lengths, near_rows = np.sqrt((rows * rows).sum(1)), unit(rows)
            for name, vector in zip(query["vector_hash"].to_numpy(), asked_for):
                rough = near_rows @ (vector / np.linalg.norm(vector))
                last = np.partition(rough, -(k + 1))[-(k + 1)] if len(rough) > k + 1 else -2
                close = np.flatnonzero(rough >= last - 1e-9)
                # Summed row by row, so that equal vectors get equal scores.
                score = (rows[close] * vector).sum(1) / (lengths[close] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[close], -score))[:k + 1]
                found["vector_hash"].append(np.full(len(best), name)), found["vec_id"].append(ids[close][best]), found["score"].append(score[best])
        return pa.table({c: np.concatenate(v) if v else np.zeros(0, np.float64 if c == "score" else np.int64) for c, v in found.items()})

    ranked = sent.groupBy("part", "cell").cogroup(stored.groupBy("part", "cell")).applyInArrow(rank, "vector_hash long, vec_id long, score double")
    by_nearness = [F.desc("score"), F.asc("vec_id")]
    best = ranked.withColumn("place", F.row_number().over(Window.partitionBy("vector_hash").orderBy(*by_nearness))).where(F.col("place") <= k + 1)
    answers = asked.select(F.col("vec_id").alias("query_id"), "vector_hash").join(best, "vector_hash").where("query_id != vec_id")
    order = Window.partitionBy("query_id", "vector_hash").orderBy(*by_nearness)
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
