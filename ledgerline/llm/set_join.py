"""Jaccard join of documents on word n-grams as a blocked sparse matrix product.

The matrix has a row for each distinct n-gram set and a column for each n-gram. Sets
similar enough differ in few n-grams, and their sizes bound how many. With the columns
dealt into one part more than that, two such sets agree on a whole part. Sets that agree
on a part are brought together. There, a short sketch of each set tells pairs that differ in
too many n-grams, so that unrelated texts which share a rare phrase don't form chains. For
each block of the rows left together, the product with itself counts the n-grams that pairs
have in common, a block of columns at a time. Pairs below the overlap that their sizes
require are discarded. No link is missed, but for a chance of about one in a trillion.

Frequent n-grams say little about similarity, so they are left out of the parts. The same
bound holds for what remains, whichever n-grams are left out of all sets alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.llm.components import connected_components
from ledgerline.session import materialize
from ledgerline.tables import read_table

# A sketch has a bit for the parity of the n-grams that fall on it, and about so many n-grams.
SKETCH_WORDS = 3
SKETCHED = 128
SIGNATURE = np.dtype([("signature", "<i8"), ("set", "<i8"), ("sketch", "<u8", SKETCH_WORDS), ("apart", "<i2")])
# Rows and n-grams of one block of the product.
BLOCK_ROWS = 512
BLOCK_GRAMS = 1 << 20
COLUMNS = 2048
# N-grams left out of the parts: at most so many, the most frequent of those in so many sets.
MOST_FREQUENT = 1 << 17
FREQUENT = 50
# Parts are compared in so many turns, so that only those of one turn are on disk at a time.
TURNS = 2


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams (hashed) of all texts in order, and the number in each text.

    Words are compared with A-Z in lower case. A text with fewer words than ``size`` has
    its whole sequence as its one n-gram.
    """
    flat, counts = tx.words(pc.ascii_lower(texts))
    hashed, ends = tx.hash_unique(flat), tx.offsets_of(counts)
    document = np.repeat(np.arange(len(counts)), counts)
    spans = tx.windows(hashed, size)
    starts = np.flatnonzero(document[size - 1:] == document[:len(spans)]) if len(spans) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    bounds = tx.offsets_of(np.where(counts < size, counts > 0, counts - size + 1))
    grams = np.empty(bounds[-1], np.uint64)
    alone = np.zeros(len(grams), bool)
    alone[bounds[short]] = True
    grams[~alone] = spans[starts]
    grams[alone] = [tx.windows(hashed[ends[d]:ends[d + 1]], counts[d], seed=int(counts[d]))[0] for d in short]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        grams[a:b].sort()
    new = np.append(True, grams[1:] != grams[:-1])[:len(grams)]
    new[bounds[:-1][bounds[:-1] < len(grams)]] = True
    return grams[new], np.diff(tx.offsets_of(new)[bounds])


def fingerprints(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit number for each set, equal for equal sets."""
    sums = np.zeros(len(counts), np.uint64)
    np.add.at(sums, np.repeat(np.arange(len(counts)), counts), tx.mix(grams, 11))
    return tx.mix(sums ^ counts.astype(np.uint64)).view(np.int64)


@dataclass
class Band:
    """How sets are compared whose smaller one has ``low`` to ``high`` n-grams."""

    low: int
    high: int
    widest: int
    differ: int
    parts: int


def bands(percent: int, longest: int) -> list[Band]:
    """Size bands up to ``longest``, each with the parts its sets are cut into."""
    out, low = [], 1
    while low <= longest:
        high = max(low, int(low * 1.4))
        widest = high * 100 // percent
        differ = (high + widest) * (100 - percent) // (100 + percent)
        parts = differ + 1
        # Some parts more, so that hardly any set leaves too many of them empty.
        for _ in range(8):
            empty = parts * np.exp(-low / parts)
            parts = differ + 1 + int(np.ceil(empty + 4 * np.sqrt(empty)))
        out.append(Band(low, high, widest, differ, parts))
        low = high + 1
    return out


def sketches(mixed: np.ndarray, lengths: np.ndarray, band: Band) -> tuple[np.ndarray, int]:
    """A sketch of every set in a band, and the number of bits in which similar ones may differ.

    Each n-gram that only one of two sets has turns one bit at most, so sets that differ in
    more bits than n-grams can't be similar. Of large sets only a share of the n-grams is
    looked at; the limit then leaves room for an uneven share.
    """
    share = min(1.0, SKETCHED / band.high)
    bit = (mixed & np.uint64(0xFFFF)) % np.uint64(64 * SKETCH_WORDS)
    turned = np.uint64(1) << (bit % np.uint64(64))
    seen = (mixed >> np.uint64(16)) & np.uint64(0xFFFF) < np.uint64(int(share * 65536))
    out = np.zeros((len(lengths), SKETCH_WORDS), np.uint64)
    filled = np.flatnonzero(lengths)
    for word in range(SKETCH_WORDS if len(filled) else 0):
        mine = np.where(seen & (bit // np.uint64(64) == word), turned, np.uint64(0))
        out[filled, word] = np.bitwise_xor.reduceat(mine, tx.offsets_of(lengths)[filled])
    likely = band.differ * share
    return out, band.differ if share == 1 else min(band.differ, int(likely + 8 * np.sqrt(likely) + 9))


def signatures(grams: np.ndarray, counts: np.ndarray, sizes: np.ndarray, sets: np.ndarray, percent: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the parts of each set, for every band in which it may find a partner.

    ``sizes`` are those of the whole sets, ``grams`` and ``counts`` what is compared of them.
    Two sets within ``percent`` differ in at most ``differ`` n-grams, so ``parts - differ``
    parts or more are equal. If all of these are empty, both sets have as many empty parts.
    Sets with so many are returned as the second result, to be compared in another way; the
    ``last`` way gives signatures of their empty parts as well.
    """
    found, ends, sparse = [], tx.offsets_of(counts), np.zeros(len(counts), bool)
    for number, band in enumerate(bands(percent, int(sizes.max(initial=0)))):
        rows = np.flatnonzero((sizes >= band.low) & (sizes <= band.widest))
        if not len(rows) or not band.differ:
            continue
        mine, lengths = tx.ragged_take(grams, ends, rows)
        mixed = tx.mix(mine, number + 20)
        sketch, apart = sketches(mixed, lengths, band)
        part = ((mixed >> np.uint64(32)) * np.uint64(band.parts) >> np.uint64(32)).astype(np.int64)
        cell = np.repeat(np.arange(len(rows)) * band.parts, lengths) + part
        size = len(rows) * band.parts
        sums = np.zeros(size, np.uint64)
        np.add.at(sums, cell, tx.mix(mixed, 3))
        filled = np.bincount(cell, minlength=size) > 0
        thin = (~filled).reshape(-1, band.parts).sum(1) >= band.parts - band.differ
        sparse[rows[thin]] = True
        chosen = np.flatnonzero(filled | np.repeat(thin & last, band.parts))
        records = np.empty(len(chosen), SIGNATURE)
        place = (chosen % band.parts).astype(np.uint64) + np.uint64((2 * number + last) << 32)
        records["signature"] = tx.mix(sums[chosen] + tx.mix(place, 5)).view(np.int64)
        records["set"] = sets[rows][chosen // band.parts]
        records["sketch"] = sketch[chosen // band.parts]
        records["apart"] = min(apart, 64 * SKETCH_WORDS)
        found.append(records)
    return np.concatenate(found) if found else np.zeros(0, SIGNATURE), np.flatnonzero(sparse)


def without(grams: np.ndarray, counts: np.ndarray, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets without the n-grams in the sorted array ``left_out``."""
    if not len(left_out):
        return grams, counts
    kept = left_out[np.minimum(np.searchsorted(left_out, grams), len(left_out) - 1)] != grams
    return grams[kept], np.diff(tx.offsets_of(kept)[tx.offsets_of(counts)])


def describe(documents: DataFrame, size: int) -> DataFrame:
    """Set size and fingerprint of every document, and the n-grams that several sets share.

    Rows of documents have doc_id, text_hash, n_shingles and set. The others have gram and
    copies, the number of distinct sets with it in a slice of the documents.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            grams, counts = gram_sets(part.column("text"), size)
            sets = fingerprints(grams, counts)
            rows = pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), pa.array(counts, pa.int64()), pa.array(sets)], names=DESCRIBED[:4])
            none = pa.nulls(part.num_rows, pa.int64())
            yield pa.record_batch([*rows.columns, none, none], names=DESCRIBED)
            _, first = np.unique(sets, return_index=True)
            shared, copies = np.unique(tx.ragged_take(grams, tx.offsets_of(counts), first)[0], return_counts=True)
            shared, copies = shared[copies > 1], copies[copies > 1]
            none = pa.nulls(len(shared), pa.int64())
            yield pa.record_batch([none, none, none, none, pa.array(shared.astype(np.int64)), pa.array(copies)], names=DESCRIBED)

    return documents.mapInArrow(run, ", ".join(f"{c} long" for c in DESCRIBED))


DESCRIBED = ["doc_id", "text_hash", "n_shingles", "set", "gram", "copies"]


def close_sketches(sketch: np.ndarray, apart: int) -> np.ndarray:
    """Spanning links between sets that agree on a part and whose sketches allow a link."""
    links, left, queue = [], np.arange(1, len(sketch)), [0]
    while len(left):
        at = queue.pop() if queue else int(left[0])
        near = np.bitwise_count(sketch[left] ^ sketch[at]).sum(1, dtype=np.int64) <= apart
        found = left[near]
        left = left[~near]
        links.append(np.stack([np.full(len(found), at), found], 1)[found != at])
        queue.extend(found[found != at].tolist())
    return np.concatenate(links) if links else np.zeros((0, 2), np.int64)


def candidate_links(documents: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """Links a, b that join all sets which agree on a part and may be similar."""
    blocks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def sign(batches: Iterable[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            grams, counts = gram_sets(part.column("text"), size)
            sets = fingerprints(grams, counts)
            _, first = np.unique(sets, return_index=True)
            grams, _ = tx.ragged_take(grams, tx.offsets_of(counts), first)
            counts, sets = counts[first], sets[first]
            records, sparse = signatures(*without(grams, counts, shared.value), counts, sets, percent, last=False)
            grams, counts = tx.ragged_take(grams, tx.offsets_of(counts), sparse)
            others, _ = signatures(grams, counts, counts, sets[sparse], percent, last=True)
            records = np.concatenate([records, others])
            records = records[(records["signature"] >> 40) % TURNS == turn]
            yield tx.in_blocks(records["signature"] % blocks, records)

    def match(table: pa.Table) -> pa.Table:
        records = tx.from_blocks(table["records"], SIGNATURE)
        records = records[np.lexsort((records["set"], records["signature"]))]
        signature, sets = records["signature"], records["set"]
        # The same set may come from several slices.
        first = np.append(True, (signature[1:] != signature[:-1]) | (sets[1:] != sets[:-1]))[:len(sets)]
        records = records[first]
        signature, sets, sketch = records["signature"], records["set"], records["sketch"]
        starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])[:len(sets)])
        lengths = np.diff(np.append(starts, len(sets)))
        twos = starts[lengths == 2]
        near = np.bitwise_count(sketch[twos] ^ sketch[twos + 1]).sum(1, dtype=np.int64) <= records["apart"][twos]
        found = [np.stack([sets[twos[near]], sets[twos[near] + 1]], 1)]
        for a, n in zip(starts[lengths > 2].tolist(), lengths[lengths > 2].tolist()):
            found.append(sets[a:a + n][close_sketches(sketch[a:a + n], int(records["apart"][a]))])
        links = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    def links(turn: int) -> DataFrame:
        signed = documents.select("text").mapInArrow(lambda batches: sign(batches, turn), "block int, records binary")
        return materialize(signed.groupBy("block").applyInArrow(match, "a long, b long"), "set_join")

    return reduce(DataFrame.union, [links(turn) for turn in range(TURNS)])


def product_links(grams: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Spanning links between the rows of one block that are similar enough."""
    row = np.repeat(np.arange(len(counts)), counts)
    _, column, shared = np.unique(grams, return_inverse=True, return_counts=True)
    # A column that only one row fills adds to no pair.
    number = np.cumsum(shared > 1) - 1
    kept = shared[column] > 1
    row, column = row[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(counts), len(counts)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        incidence = np.zeros((len(counts), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        incidence[row[a:b], column[a:b] - first] = 1
        overlap += incidence @ incidence.T
    linked = (100 + percent) * overlap.astype(np.int64) >= percent * (counts[:, None] + counts[None, :])
    links, waiting = [], np.ones(len(counts), bool)
    for start in range(len(counts)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        for at in reached:
            new = np.flatnonzero(linked[at] & waiting)
            waiting[new] = False
            reached.extend(new.tolist())
            links.extend((at, other) for other in new.tolist())
    return np.array(links, np.int64).reshape(-1, 2)


def verified_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links a, b between similar sets. ``members`` has block, set and text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_block, held = None, []
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            edges = np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1, append=blocks[-1] + 1)) if len(blocks) else []
            for a, b in zip(edges[:-1], edges[1:]):
                if held and blocks[a] != held_block:
                    yield multiply(held)
                    held = []
                held_block = blocks[a]
                held.append(compact(batch.slice(a, b - a)))
        if held:
            yield multiply(held)

    def compact(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return rows.column("set").to_numpy(), *gram_sets(rows.column("text"), size)

    def multiply(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        sets, grams, counts = (np.concatenate(c) for c in zip(*held))
        sets, first = np.unique(sets, return_index=True)
        grams, _ = tx.ragged_take(grams, tx.offsets_of(counts), first)
        links = sets[product_links(grams, counts[first], percent)]
        return pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = members.select("block", "set", "text").repartition(partitions, "block").sortWithinPartitions("block")
    return dealt.mapInArrow(run, "a long, b long")


def join_similar(documents: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id that links lead to) and text_hash (xxhash64 of the text). Equal sets are one row of the matrix. A null text, or
    one without words, has an empty set and is its own group. Rows with the same doc_id are
    separate rows that may link; null ids never name a group that has another id. Other
    columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    both = materialize(describe(texts, size), "set_join")
    described = both.where("gram is null").drop("gram", "copies")
    counted = both.where("gram is not null").groupBy("gram").agg(F.sum("copies").alias("copies")).where(F.col("copies") >= FREQUENT)
    frequent = np.sort(counted.orderBy(F.desc("copies"), "gram").limit(MOST_FREQUENT).select("gram").toArrow()["gram"].to_numpy().astype(np.uint64))
    near = connected_components(candidate_links(texts, frequent, size, percent)).withColumnRenamed("node", "set")

    # One text stands for each set; groups too large for one block of the product are cut
    # into chunks, and every pair of chunks is multiplied.
    chosen = described.where("n_shingles > 0").groupBy("set").agg(F.min(F.struct("text_hash", "doc_id", "n_shingles")).alias("one")).select("set", "one.*")
    grouped = chosen.join(near, "set")
    sizes = grouped.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") * 2 / BLOCK_ROWS), F.ceil(F.sum("n_shingles") * 2 / BLOCK_GRAMS)).cast("int").alias("chunks"))
    sizes = sizes.withColumn("chunks", F.when(F.col("chunks") <= 2, 1).otherwise(F.col("chunks")))
    mine = F.pmod(F.xxhash64("set"), F.col("chunks"))
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.xxhash64("component", F.least(mine, other), F.greatest(mine, other))))
    members = grouped.join(sizes, "component").select("set", "text_hash", "doc_id", pair.alias("block"))
    placed = members.join(texts, (members.doc_id.eqNullSafe(texts.doc_id)) & (members.text_hash == texts.text_hash)).select("block", "set", "text")
    linked = connected_components(verified_links(placed, size, percent)).withColumnRenamed("node", "set")

    labelled = described.join(linked, "set", "left").select(
        "doc_id", "n_shingles", "text_hash", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set")).alias("component"))
    names = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash")


def keep_one_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near copies: of each group that ``join_similar`` finds, the smallest doc_id stays.

    All columns are kept. Rows that agree in doc_id and text count as copies too.
    """
    # Rows are dealt by one hash of both keys, which serves the join and the search for copies: texts are shuffled once.
    row = F.xxhash64("doc_id", "text_hash")
    rows = tx.carry(documents).withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit("")))).withColumn("row", row)
    groups = join_similar(documents, size, percent).withColumn("row", row)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("row").alias("kept_row"), F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    same = (F.col("row") == F.col("kept_row")) & (F.col("text_hash") == F.col("kept_hash"))
    # Written without an equality of doc_id, by which Spark would deal the rows as well.
    same_id = F.when(F.col("doc_id").isNull(), F.col("kept_id").isNull()).otherwise(F.col("doc_id") == F.col("kept_id"))
    chosen = rows.join(kept, same & same_id, "left_semi")
    return tx.restore(chosen.dropDuplicates(["row", "doc_id", "text_hash"]), documents.columns)


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles at a similarity of 0.85."""
    return join_similar(read_table(spark, root, "documents"))
