"""Vectorised text helpers shared by the operators: slicing, words, pieces, ragged arrays.

Everything here works on one Arrow batch inside a task; Spark partitions the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
# ASCII letters and ASCII punctuation, by byte.
LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text; a longer text stands alone.

    Null texts become empty ones.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text)
        filled = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, text, filled)
        ends = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def offsets_of(counts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def ragged_take(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``rows`` of a ragged array, joined, and their lengths."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    starts = offsets_of(lengths)
    index = np.arange(starts[-1]) + np.repeat(offsets[rows] - starts[:-1], lengths)
    return values[index], lengths


def hash_unique(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string, computed once for each distinct one."""
    coded = strings.dictionary_encode()
    digest = xxhash.xxh3_64_intdigest
    known = np.fromiter((digest(s) for s in coded.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(coded.dictionary))
    return known[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else np.zeros(0, np.uint64)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words ``[^\\x20\\x09-\\x0D]+`` of all texts in order, and the number in each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    split = pc.ascii_split_whitespace(trimmed)
    flat = split.flatten()
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    if blank.any():
        flat = flat.filter(pc.greater(pc.binary_length(flat), 0))
        counts = np.where(blank, 0, counts)
    return flat, counts


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    z = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def windows(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values; the last ``size - 1`` starts have none."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, seed, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(31) + hashes[k:k + n])
    return out


def pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts into pieces that byte-level tokenizers encode independently.

    The split patterns of these tokenizers leave the last white-space character of
    a run to the word after it and never join letters with the punctuation after
    them, so each text may be cut there. No cut is made where the next character
    might itself be white space outside ASCII. Returns the pieces, coded by distinct
    piece, and the number in each text. An empty text has none.
    """
    raw, bounds = buffers(texts)
    if not len(raw):
        return pa.array([], pa.large_binary()).dictionary_encode(), np.zeros(len(texts), np.int64)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    joined = np.ones(len(raw), bool)
    following = raw[1:]
    joined[:-1] = space[1:] | (following == 0xC2) | ((following >= 0xE1) & (following <= 0xE3))
    filled = bounds[1:] > bounds[:-1]
    joined[bounds[1:][filled] - 1] = True
    cut = space & ~joined
    letter, mark = LETTER[raw], MARK[raw]
    cut[1:] |= letter[:-1] & mark[1:]
    cut[bounds[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    counts = np.searchsorted(starts, bounds[1:]) - np.searchsorted(starts, bounds[:-1])
    edges = np.append(starts, len(raw)).astype(np.int64)
    array = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(raw))])
    return array.dictionary_encode(), counts


def carry(documents: DataFrame) -> DataFrame:
    """Only doc_id, text and one column, ``carried``, that holds all other columns.

    Operators work on these three names, so no other column can clash with theirs.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select("doc_id", "text", (F.struct(*others) if others else F.lit(None).cast("struct<none:int>")).alias("carried"))


def restore(frame: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``carry``: the given columns of the original documents, in their order."""
    return frame.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"carried.`{c}`").alias(c) for c in columns))


def binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each pair of neighbouring ``bounds`` into the bytes of ``data``."""
    edges = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    raw = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, edges, raw]).cast(pa.binary())


def in_blocks(block: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Structured records as one binary row per block, ready to shuffle by block."""
    order = np.argsort(block, kind="stable")
    names, first = np.unique(block[order], return_index=True)
    bounds = np.append(first, len(order)) * records.dtype.itemsize
    return pa.record_batch([pa.array(names, pa.int32()), binary(records[order], bounds)], names=["block", "records"])


def from_blocks(rows: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """The records of all binary rows that ``in_blocks`` made."""
    return np.frombuffer(b"".join(r.as_buffer() for r in rows), dtype)
