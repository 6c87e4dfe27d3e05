"""Text quality classifier: a factorisation machine over hashed words and structure statistics.

Every feature has a weight and a short vector; a pair of features adds the product of its
vectors. The sum over all pairs equals half the difference between the squared sum and
the sum of squares, so a text is scored in time linear in its distinct words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import text as tx
from ledgerline.tables import read_table

WORD_BITS = 15
# Upper edges of the bins of each structure statistic.
STATISTICS = {
    "words": [1, 5, 20, 50, 100, 200, 400, 800, 1600, 3200],
    "characters in a word": [2, 3, 4, 5, 6, 7, 8, 10],
    "distinct words": [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "words in a line": [1, 2, 4, 8, 12, 16, 24, 48],
    "symbols": [0.0001, 0.001, 0.005, 0.01, 0.03, 0.1],
    "digits": [0.0001, 0.001, 0.005, 0.01, 0.03, 0.1, 0.3],
    "capitals": [0.001, 0.005, 0.01, 0.02, 0.04, 0.08, 0.2],
    "punctuation": [0.001, 0.005, 0.01, 0.02, 0.03, 0.05, 0.1],
}
BINS = 16
SIZE = (1 << WORD_BITS) + BINS * len(STATISTICS)
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in order, and the number in each text."""
    flat, counts = tx.words(texts)
    n = len(counts)
    document = np.repeat(np.arange(n), counts)
    hashed = (tx.hash_unique(flat) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    keys, repeats = np.unique((document << WORD_BITS) | hashed, return_counts=True)
    owner = keys >> WORD_BITS
    values = np.sqrt(repeats / np.maximum(counts[owner], 1))
    raw, bounds = tx.buffers(texts)
    lengths = np.maximum(np.diff(bounds), 1)

    def total(of: np.ndarray) -> np.ndarray:
        return np.diff(tx.offsets_of(of[raw])[bounds])

    code = np.arange(256)
    some = np.maximum(counts, 1)
    measured = [
        counts, np.diff(bounds) / some, np.bincount(owner, minlength=n) / some,
        counts / (total(code == 10) + 1), total(SYMBOLS) / lengths, total((code >= 48) & (code < 58)) / lengths,
        total((code >= 65) & (code < 91)) / lengths, total(tx.MARK) / lengths,
    ]
    binned = np.stack([(1 << WORD_BITS) + BINS * k + np.searchsorted(edges, m, side="right")
                       for k, (edges, m) in enumerate(zip(STATISTICS.values(), measured))], 1)
    order = np.argsort(np.concatenate([owner, np.repeat(np.arange(n), len(STATISTICS))]), kind="stable")
    numbers = np.concatenate([keys & ((1 << WORD_BITS) - 1), binned.ravel()])[order]
    weights = np.concatenate([values, np.full(binned.size, 1 / np.sqrt(len(STATISTICS)))])[order]
    return numbers, weights.astype(np.float32), np.bincount(owner, minlength=n) + len(STATISTICS)


@dataclass
class FactorisationMachine:
    """Bias, weights and vectors of the features."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, numbers: np.ndarray, values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and the summed vectors that its gradient needs."""
        starts = tx.offsets_of(counts)[:-1]
        scaled = self.vectors[numbers] * values[:, None]
        summed = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled * scaled).sum(1), starts)
        linear = np.add.reduceat(self.weights[numbers] * values, starts)
        return self.bias + linear + 0.5 * ((summed * summed).sum(1) - squares), summed


def train(numbers: np.ndarray, values: np.ndarray, counts: np.ndarray, labels: np.ndarray,
          rank: int = 8, epochs: int = 12, batch: int = 128, rate: float = 0.1, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the log loss; classes weigh the same."""
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(SIZE, np.float32), random.normal(0, 0.05, (SIZE, rank)).astype(np.float32))
    good = labels.mean() if len(labels) else 0.5
    if good in (0, 1) or not len(labels):
        model.bias, model.vectors[:] = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), 0
        return model
    weight = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good))
    offsets = tx.offsets_of(counts)
    seen_w, seen_v, seen_b = np.full(SIZE, 1e-4, np.float32), np.full((SIZE, rank), 1e-4, np.float32), 1e-4
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            index, n = tx.ragged_take(np.arange(len(numbers)), offsets, rows)
            f, x = numbers[index], values[index]
            margin, summed = model.margin(f, x, n)
            error = ((1 / (1 + np.exp(-margin)) - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
            each = np.repeat(error, n) * x
            touched, back = np.unique(f, return_inverse=True)
            slope_w = np.bincount(back, each, len(touched)).astype(np.float32) + decay * model.weights[touched]
            pair = each[:, None] * (np.repeat(summed, n, axis=0) - model.vectors[f] * x[:, None])
            slope_v = np.stack([np.bincount(back, pair[:, k], len(touched)) for k in range(rank)], 1).astype(np.float32) + decay * model.vectors[touched]
            seen_w[touched] += slope_w ** 2
            seen_v[touched] += slope_v ** 2
            seen_b += float(error.sum()) ** 2
            model.weights[touched] -= rate * slope_w / np.sqrt(seen_w[touched])
            model.vectors[touched] -= 0.3 * rate * slope_v / np.sqrt(seen_v[touched])
            model.bias -= rate * float(error.sum()) / np.sqrt(seen_b)
    return model


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_ids(labels: DataFrame, size: int) -> DataFrame:
    """Ids (doc_id) and quality marks of at most ``size`` labelled documents outside the held-out third.

    They are chosen by a hash of the id. An id marked both ways is left out.
    """
    return (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
        .orderBy(F.xxhash64("doc_id")).limit(size).select("doc_id", "quality")
    )


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Texts and quality marks of the documents that ``labelled_ids`` chooses."""
    return documents.select("doc_id", "text").join(F.broadcast(labelled_ids(labels, size)), "doc_id").select("text", "quality")


def fit(documents: DataFrame, labels: DataFrame, sample: int = 6000) -> FactorisationMachine:
    """Learn quality marks from at most ``sample`` labelled documents."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            numbers, values, counts = features(part.column("text"))
            ends = tx.offsets_of(counts)
            yield pa.record_batch([part.column("quality").cast(pa.int32()), tx.binary(numbers.astype("<u4"), ends * 4), tx.binary(values.astype("<f4"), ends * 4)],
                                  names=["quality", "numbers", "values"])

    rows = labelled_sample(documents, labels, sample).mapInArrow(extract, "quality int, numbers binary, values binary").toArrow()
    # Sorted, so that the model doesn't depend on the order in which tasks end.
    rows = sorted(zip(rows["quality"].to_pylist(), rows["numbers"].to_pylist(), rows["values"].to_pylist()))
    numbers = np.frombuffer(b"".join(r[1] for r in rows), "<u4").astype(np.int64)
    values = np.frombuffer(b"".join(r[2] for r in rows), "<f4")
    return train(numbers, values, np.array([len(r[1]) // 4 for r in rows], np.int64), np.array([r[0] for r in rows], np.float64))


def score(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Quality of every whole text: doc_id, text, carried (see ``text.carry``), score from 0 to 1.

    A null text is scored as an empty one. Only the text is looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents if "carried" in documents.columns else tx.carry(documents)
    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [1 / (1 + np.exp(-shared.value.margin(*features(part.column("text")))[0].astype(np.float64))) for part in tx.slices([batch])]
            if scores:
                yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores))], names=[*batch.schema.names, "score"])

    return rows.mapInArrow(run, schema)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether its label was held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(documents, fit(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
