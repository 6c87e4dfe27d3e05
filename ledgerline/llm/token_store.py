"""Token files: every document compressed alone with a shared zstandard dictionary.

The files are Parquet tables whose rows are blocks of documents. A block holds the
compressed documents one after another (``frames``), the index to reach one of them
(``doc_ids``, ``ends``, ``counts``), the number of ids before it in its shard, and the
hash of the dictionary it needs. The dictionary lies beside the blocks. Short documents
compress well because the dictionary already knows the frequent id runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.llm.packing import read_definition
from ledgerline.llm.token_ids import PieceEncoder, worker_encoder
from ledgerline.session import new_work_path
from ledgerline.tables import read_table

BLOCKS = (
    "shard int, block int, ids_before long, n_ids long, dictionary_hash string, "
    "doc_ids array<long>, ends array<long>, counts array<long>, frames binary"
)


def train_dictionary(documents: DataFrame, tokenizer: str, sample: int = 1000, size: int = 64 << 10, longest: int = 1 << 16) -> bytes:
    """A zstandard dictionary for id arrays, trained on at most ``sample`` documents.

    The sample is fixed by a hash of the document id, and texts over ``longest``
    characters are left out of it, which bounds what reaches the driver. The dictionary
    only affects how well the files compress. Empty when there is too little text.
    """
    chosen = (
        documents.where(F.length("text").between(1, longest))
        .orderBy(F.xxhash64("doc_id"), "text").limit(sample).select("text").toArrow()
    )
    ids, counts = PieceEncoder(tokenizer).encode(chosen.column(0).combine_chunks())
    bounds = tx.offsets_of(counts)
    arrays = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int, level: int = 1) -> None:
    """Encode all documents and write them to ``path`` in ascending order of doc_id.

    A null text counts as empty and holds ``end_id`` alone. Null ids come first, equal
    ids in no fixed order. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text")
    dictionary = train_dictionary(rows, tokenizer)
    name = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, trained = shared.value
        encoder = worker_encoder(definition)
        compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        before = 0
        for block, part in enumerate(tx.slices(batches)):
            ids, counts = encoder.encode(part.column(1))
            ids = np.insert(ids, tx.offsets_of(counts)[1:], end_id).astype("<u4")
            bounds = tx.offsets_of(counts + 1)
            frames = [compressor.compress(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "block": block, "ids_before": before, "n_ids": len(ids),
                "dictionary_hash": name, "doc_ids": part.column(0).to_pylist(),
                "ends": np.cumsum([len(f) for f in frames]).tolist(), "counts": (counts + 1).tolist(), "frames": b"".join(frames),
            }], schema=ARROW_BLOCKS)
            before += len(ids)

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")


ARROW_BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("dictionary_hash", pa.string()),
    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("frames", pa.binary()),
])


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token file: doc_id, start (ids of all documents before it), n_tokens, ids.

    With ``doc_ids``, only these are decompressed; each is reached through the index.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    dictionaries = {r.dictionary_hash: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    # One row for each shard, that is for each task that wrote.
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect()
    first = dict(zip((r.shard for r in totals), np.cumsum([0, *(r.n for r in totals)]).tolist()))
    shared = spark.sparkContext.broadcast((dictionaries, first))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*(F.lit(i).cast("long") for i in wanted))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, shard_start = shared.value
        readers = {h: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None) for h, d in known.items()}
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at] for c in batch.schema.names}
                reader = readers[row["dictionary_hash"].as_py()]
                frames = memoryview(row["frames"].as_buffer())
                ends, counts, names = row["ends"].as_py(), row["counts"].as_py(), row["doc_ids"].as_py()
                starts = shard_start[row["shard"].as_py()] + row["ids_before"].as_py() + tx.offsets_of(np.array(counts))
                keep = [k for k, name in enumerate(names) if wanted is None or name in wanted]
                ids = [reader.decompress(frames[ends[k - 1] if k else 0:ends[k]]) for k in keep]
                yield pa.record_batch([
                    pa.array([names[k] for k in keep], pa.int64()), pa.array(starts[keep]),
                    pa.array([counts[k] for k in keep], pa.int64()), pa.array(ids, pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def run_token_store(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as byte-level BPE ids, read the files back and checksum each document."""
    path = new_work_path(spark, "token_store")
    write_tokens(read_table(spark, root, "documents"), path, read_definition(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
