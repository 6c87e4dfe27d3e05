"""Drop lines that many documents share, keeping them in one document.

Lines are compared by a 128-bit hash of their key. Hashes are range-partitioned and
sorted by document and position, so that one pass over each partition meets the
occurrences of a line in order and keeps the first. What comes back to the documents is
one compressed bitmap each, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import text as tx
from ledgerline.session import new_work_path
from ledgerline.tables import read_table

# A null doc_id counts as one document that stands below all others.
NO_ID = np.iinfo(np.int64).min
SLICE_BYTES = 12 << 20
LINE = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("doc", pa.int64()), ("text_hash", pa.int64()),
                  ("position", pa.int32()), ("others", pa.int32()), ("decided", pa.bool_())])


def line_keys(texts: pa.Array, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """High and low hash half, text number and position of all lines with a long enough key."""
    split = pc.split_pattern(texts, "\n")
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(split.flatten()))
    chosen = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), shortest).to_numpy(zero_copy_only=False))
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(chosen)).to_pylist()))
    halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
    text = np.repeat(np.arange(len(texts)), counts)[chosen]
    return halves[:, 0], halves[:, 1], text, chosen - tx.offsets_of(counts)[text]


def runs(*columns: np.ndarray) -> np.ndarray:
    """Number of the run of equal values, over all columns together, that each row is in."""
    new = np.zeros(len(columns[0]), bool)
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


def shared_lines(documents: DataFrame, shortest: int, least: int) -> DataFrame:
    """Lines to drop: doc, text_hash, position. ``documents`` has doc, text_hash and text."""
    spark = documents.sparkSession

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, max_bytes=SLICE_BYTES):
            high, low, text, position = line_keys(part.column("text"), shortest)
            doc = part.column("doc").to_numpy()[text]
            order = np.lexsort((position, ~doc, low, high))
            high, low, text, position, doc = high[order], low[order], text[order], position[order], doc[order]
            key = runs(high, low)
            first = np.searchsorted(key, key)
            document = runs(key, doc)
            n_docs = (document[np.searchsorted(key, key, side="right") - 1] - document[first] + 1) if len(key) else key
            # With enough documents in this slice already, all but the largest one lose the
            # line. That one speaks for the others, so a frequent line costs a row a slice.
            enough = n_docs >= least
            yield pa.record_batch([
                pa.array(high), pa.array(low), pa.array(doc), part.column("text_hash").take(pa.array(text)),
                pa.array(position, pa.int32()), pa.array(np.where(enough, n_docs - 1, 0), pa.int32()),
                pa.array(enough & (document != document[first])),
            ], schema=LINE)

    path = new_work_path(spark, "line_dedup")
    documents.select("doc", "text_hash", "text").mapInArrow(scan, ", ".join(
        f"{f.name} {'long' if f.type == pa.int64() else 'int' if f.type == pa.int32() else 'boolean'}" for f in LINE)
    ).write.partitionBy("decided").parquet(path)
    lines = spark.read.schema("high long, low long, doc long, text_hash long, position int, others int, decided boolean").parquet(path)

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            high, low = rows["high"].to_numpy(), rows["low"].to_numpy()
            # The last line may go on in the next batch.
            end = int(np.flatnonzero((high != high[-1]) | (low != low[-1]))[-1:].sum() + 1) if (high[0], low[0]) != (high[-1], low[-1]) else 0
            held = rows.slice(end).to_batches()[0]
            if end:
                yield dropped(rows.slice(0, end))
        if held is not None:
            yield dropped(pa.Table.from_batches([held]))

    def dropped(rows: pa.Table) -> pa.RecordBatch:
        key = runs(rows["high"].to_numpy(), rows["low"].to_numpy())
        document = runs(key, rows["doc"].to_numpy())
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        new_document = np.diff(document, prepend=-1) != 0
        total = np.add.reduceat(new_document * (1 + rows["others"].to_numpy()), starts)
        drop = (total[key] >= least) & (document != document[starts][key])
        kept = rows.select(DROPPED.names).filter(pa.array(drop)).combine_chunks()
        return pa.record_batch([c.combine_chunks() for c in kept.columns], schema=DROPPED)

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        lines.where(~F.col("decided")).repartitionByRange(partitions, "high", "low")
        .sortWithinPartitions("high", "low", F.desc("doc"), "position")
    )
    streamed = ordered.mapInArrow(stream, "doc long, text_hash long, position int")
    return lines.where("decided").select("doc", "text_hash", "position").union(streamed)


DROPPED = pa.schema([("doc", pa.int64()), ("text_hash", pa.int64()), ("position", pa.int32())])


def pack_bitmap(positions: list[int]) -> bytes:
    """A compressed bitmap with the bits of ``positions`` unset and the others set."""
    bits = np.ones((max(positions) // 8 + 1) * 8, np.uint8)
    bits[positions] = 0
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def kept_lines(bitmap: bytes | None, n_lines: int) -> np.ndarray:
    """Which of a document's lines stay; lines beyond the bitmap do."""
    keep = np.ones(n_lines, bool)
    if bitmap is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:n_lines]
        keep[:len(bits)] = bits
    return keep


def keep_bitmaps(documents: DataFrame, shortest: int = 20, least: int = 3) -> DataFrame:
    """Compressed keep bitmaps of the documents that lose lines: doc, text_hash, bitmap."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [pack_bitmap(p) for p in batch.column("positions").to_pylist()]
            yield pa.record_batch([batch.column("doc"), batch.column("text_hash"), pa.array(maps, pa.binary())], names=["doc", "text_hash", "bitmap"])

    grouped = shared_lines(documents, shortest, least).groupBy("doc", "text_hash").agg(F.collect_set("position").alias("positions"))
    return grouped.mapInArrow(pack, "doc long, text_hash long, bitmap binary")


def drop_shared_lines(documents: DataFrame, shortest: int = 20, least: int = 3) -> DataFrame:
    """Documents without the lines that at least ``least`` documents hold.

    A line's key is the line without ASCII white space at its ends and with A-Z in lower
    case; keys under ``shortest`` characters always stay. A shared line stays, with all its
    repetitions, in the largest doc_id that holds it. A null or empty text is one empty
    line. Rows with the same doc_id count as one document, null ids as one below all others.

    Returns doc_id, text (the kept lines), carried (see ``text.carry``), n_lines, n_dropped.
    """
    rows = tx.carry(documents) if "carried" not in documents.columns else documents
    rows = rows.withColumns({"text": F.coalesce("text", F.lit("")), "doc": F.coalesce("doc_id", F.lit(int(NO_ID)))})
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    joined = rows.join(keep_bitmaps(rows, shortest, least), ["doc", "text_hash"], "left")

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, bitmap in zip(part.column("text").to_pylist(), part.column("bitmap").to_pylist()):
                lines = text.split("\n")
                keep = kept_lines(bitmap, len(lines))
                texts.append(text if keep.all() else "\n".join(line for line, k in zip(lines, keep) if k))
                n_lines.append(len(lines)), n_dropped.append(int((~keep).sum()))
            yield pa.record_batch([part.column("doc_id"), pa.array(texts, pa.string()), part.column("carried"),
                                   pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                  names=["doc_id", "text", "carried", "n_lines", "n_dropped"])

    counts = [T.StructField(name, T.LongType()) for name in ("n_lines", "n_dropped")]
    schema = T.StructType([*(joined.schema[c] for c in ("doc_id", "text", "carried")), *counts])
    return joined.select("doc_id", "text", "carried", "bitmap").mapInArrow(apply, schema)


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of all documents and a digest of the lines they keep."""
    kept = drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
