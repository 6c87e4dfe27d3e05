"""Byte-level BPE encoding and decoding with numpy matrices.

Texts are cut into words by the tokenizer's split pattern. The distinct words of a
batch are grouped by length and laid out as padded matrices of token ids; in each
round every row merges its leftmost pair of minimum rank, found through a hashed
pair table, and rows without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.tables import read_table

# The split pattern published with the vocabulary; white space is the Unicode property.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_RANK = np.iinfo(np.int32).max
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# Rows up to this length share matrices; longer words are merged one by one.
WIDEST = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Rank of each mergeable pair of token ids, in an open-addressed hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        self.bits = max(4, int(np.ceil(np.log2(max(1, len(keys)) * 4))))
        self.keys = np.full(1 << self.bits, EMPTY, np.uint64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == EMPTY)
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slot[placed]], self.ranks[slot[placed]] = keys[placed], rank[placed]
            left_over = np.ones(len(keys), bool)
            left_over[placed] = False
            keys, rank, slot = keys[left_over], rank[left_over], self._next(slot[left_over])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & ((1 << self.bits) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; ``NO_RANK`` where a pair cannot merge or an id is padding (-1)."""
        out = np.full(left.shape, NO_RANK, np.int32)
        open_at = np.flatnonzero((left >= 0) & (right >= 0))
        keys = (left.ravel()[open_at].astype(np.uint64) << np.uint64(32)) | right.ravel()[open_at].astype(np.uint64)
        slot = self._slot(keys)
        flat = out.reshape(-1)
        while len(open_at):
            found = self.keys[slot]
            hit = found == keys
            flat[open_at[hit]] = self.ranks[slot[hit]]
            more = ~hit & (found != EMPTY)
            open_at, keys, slot = open_at[more], keys[more], self._next(slot[more])
        return out


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = regex.compile(pattern)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        left, right, rank = [], [], []
        for token, merged in ranks.items():
            for k in range(1, len(token)):
                a, b = ranks.get(token[:k]), ranks.get(token[k:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), rank.append(merged)
        self.pairs = PairTable(np.array(left, np.int64), np.array(right, np.int64), np.array(rank, np.int32))
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            by_id[i] = token
        self.token_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.token_offsets = tx.offsets_of(np.array([len(t) for t in by_id]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the number in each text."""
        coded, per_text = tx.pieces(texts)
        split = [self.pattern.findall(p.decode("utf-8")) for p in coded.dictionary.to_pylist()]
        parts = pa.array([w for found in split for w in found], pa.large_string()).dictionary_encode()
        ids, counts = self._encode_words(parts.dictionary)
        ids, counts = tx.ragged_take(ids, tx.offsets_of(counts), parts.indices.to_numpy(zero_copy_only=False))
        word_ends = tx.offsets_of(np.array([len(found) for found in split], np.int64))
        piece_offsets = tx.offsets_of(counts)[word_ends]
        ids, counts = tx.ragged_take(ids, piece_offsets, coded.indices.to_numpy(zero_copy_only=False))
        return ids, np.diff(tx.offsets_of(counts)[tx.offsets_of(per_text)])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, and the number of bytes of each id."""
        return tx.ragged_take(self.token_bytes, self.token_offsets, ids)

    def _encode_words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, bounds = tx.buffers(distinct)
        tokens, lengths = self.byte_ids[raw], np.diff(bounds)
        out, counts = tokens.copy(), lengths.copy()
        low = 1
        while low < WIDEST:
            rows = np.flatnonzero((lengths > low) & (lengths <= 2 * low))
            width = 2 * low
            columns = np.arange(width)
            inside = columns < lengths[rows][:, None]
            matrix = np.where(inside, tokens[np.minimum(bounds[rows][:, None] + columns, max(0, len(tokens) - 1))], -1)
            for done, merged in self._merge(matrix, rows):
                counts[done] = (merged >= 0).sum(1)
                at = bounds[done][:, None] + np.arange(merged.shape[1])
                out[at[merged >= 0]] = merged[merged >= 0]
            low = width
        for row in np.flatnonzero(lengths > WIDEST):
            merged = self._merge_long(tokens[bounds[row]:bounds[row + 1]])
            counts[row] = len(merged)
            out[bounds[row]:bounds[row] + len(merged)] = merged
        kept = np.arange(len(out)) - np.repeat(bounds[:-1], lengths) < np.repeat(counts, lengths)
        return out[kept], counts

    def _merge(self, matrix: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge until no row has a mergeable pair; yields finished rows as they leave."""
        ranks = self.pairs.lookup(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            line = np.arange(len(rows))
            best = ranks[line, at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            live = best != NO_RANK
            if not live.all():
                yield rows[~live], matrix[~live]
                matrix, ranks, rows, at, best = matrix[live], ranks[live], rows[live], at[live], best[live]
                line = np.arange(len(rows))
            if not len(rows):
                return
            columns = np.arange(matrix.shape[1] - 1)
            matrix[line, at] = best
            matrix = np.take_along_axis(matrix, columns + (columns > at[:, None]), 1)
            if matrix.shape[1] == 1:
                ranks = np.zeros((len(rows), 0), np.int32)
                continue
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns > at[:, None]), 1)
            for side in (at - 1, at):
                valid = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                s = side[valid]
                ranks[valid, s] = self.pairs.lookup(matrix[valid, s], matrix[valid, s + 1])

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """One long word: every non-overlapping copy of the minimum pair merges in one round.

        A merged token only forms pairs of higher rank, so this gives what merging the
        copies one after another would.
        """
        while len(tokens) > 1:
            ranks = self.pairs.lookup(tokens[:-1], tokens[1:])
            best = ranks.min()
            if best == NO_RANK:
                break
            at = np.flatnonzero(ranks == best)
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            tokens = tokens.copy()
            tokens[at] = best
            tokens = np.delete(tokens, at + 1)
        return tokens


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit) and decoded (bytes).
    A null text counts as empty and has no ids; repeated rows are each encoded; other
    columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value, pattern)
        for part in tx.slices(batches):
            ids, counts = bpe.encode(part.column(1))
            raw, widths = bpe.decode(ids)
            ends = tx.offsets_of(counts)
            yield pa.record_batch({
                "doc_id": part.column(0),
                "n_tokens": pa.array(counts, pa.int64()),
                "ids": tx.binary(ids.astype("<u4").view(np.uint8), ends * 4),
                "decoded": tx.binary(raw, tx.offsets_of(widths)[ends]),
            }).cast(SCHEMA)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")


SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])


def run_byte_bpe_roundtrip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_documents(read_table(spark, root, "documents"), read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
