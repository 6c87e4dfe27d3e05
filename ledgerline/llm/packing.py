"""Pack token sequences without padding by cutting documents into power-of-two pieces.

A document's length is written as a sum of powers of two, with as many full
sequences as fit. Each piece is a sequence of its own: its length is a power of two,
so batches are filled from sequences of one length and no sequence holds tokens of
two documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.llm.token_ids import PieceEncoder
from ledgerline.session import new_work_path
from ledgerline.tables import read_table

SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
])


def binary_lengths(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece lengths of documents with ``tokens`` tokens, longest first, and pieces per document."""
    powers = 2 ** np.arange(int(np.log2(longest)) - 1, -1, -1)
    full = tokens // longest
    small = (tokens[:, None] & powers) > 0
    counts = full + small.sum(1)
    lengths = np.full(counts.sum(), longest, np.int64)
    starts = tx.offsets_of(counts)
    rows, columns = np.nonzero(small)
    place = starts[rows] + full[rows] + (np.cumsum(small, 1) - 1)[rows, columns]
    lengths[place] = powers[columns]
    return lengths, counts


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Token sequences of at most ``longest`` (a power of two) tokens, one row per sequence.

    ``tokenizer`` is the content of a tokenizer's JSON file; ``end_id`` closes every
    document, so a null or empty text gives one sequence holding it alone. Repeated rows
    are packed separately and other columns are ignored.

    Returns doc_id, start and length (the piece of the document), doc_tokens, ids
    (little-endian unsigned 32-bit), sequence_id (unique) and offset (always 0).
    """
    if longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for part in tx.slices(batches):
            ids, counts = encoder.encode(part.column(1))
            ids = np.insert(ids, tx.offsets_of(counts)[1:], end_id).astype("<u4")
            counts = counts + 1
            lengths, pieces = binary_lengths(counts, longest)
            bounds = tx.offsets_of(lengths)
            document = np.repeat(np.arange(len(counts)), pieces)
            yield pa.record_batch([
                part.column(0).take(pa.array(document)),
                pa.array(bounds[:-1] - tx.offsets_of(counts)[document]),
                pa.array(lengths),
                pa.array(counts[document]),
                tx.binary(ids, bounds * 4),
            ], schema=SCHEMA)

    packed = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to one folder per length, from which batches are filled."""
    sequences.write.partitionBy("length").parquet(path)


def grouped_by_length(sequences: DataFrame) -> DataFrame:
    """The same sequences, written to one folder per length under the shared folder and read from there."""
    spark = sequences.sparkSession
    path = new_work_path(spark, "sequences")
    write_by_length(sequences, path)
    return spark.read.schema(sequences.schema).parquet(path).select(sequences.columns)


def with_checksums(sequences: DataFrame) -> DataFrame:
    """Packed sequences with the CRC-32 of their ids instead of the ids."""
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def read_definition(tokenizer_dir: str | None, name: str) -> str:
    """The content of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 word-level BPE tokens."""
    packed = pack_documents(read_table(spark, root, "documents"), read_definition(tokenizer_dir, "word_bpe_49k.json"), end_id=1)
    return with_checksums(grouped_by_length(packed))
