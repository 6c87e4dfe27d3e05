"""Count tokens by byte-pair merging over a heap and a linked list, without making ids.

A word starts as one symbol for each byte. The adjacent pair of lowest rank is merged
again and again, and each merge leaves one symbol fewer, so the count is the number of
first symbols minus the number of merges. A heap finds the next pair and a linked list its
neighbours: a word of n bytes takes n log n steps, however long it is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import text as tx
from ledgerline.llm.packing import read_definition
from ledgerline.llm.token_ids import byte_symbols
from ledgerline.tables import read_table

SCHEMA = "doc_id long, n_bytes long, n_tokens long"
# Pieces remembered by a Python worker, twice at most.
REMEMBERED = 300_000


def merged_length(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Symbols left of ``symbols`` after all merges.

    ``merges`` gives the rank and the merged symbol of a pair. Of equal pairs the leftmost
    goes first.
    """
    left, end = len(symbols), len(symbols)
    following, preceding = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(merges[pair][0], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(heap)
    while heap:
        rank, at = heappop(heap)
        after = following[at]
        # Merged symbols are -1, so no pair with one of them is found.
        found = merges.get((symbols[at], symbols[after])) if after < end else None
        if found is None or found[0] != rank:
            continue
        symbols[at], symbols[after] = found[1], -1
        left -= 1
        beyond = following[at] = following[after]
        if beyond < end:
            preceding[beyond] = at
            if new := merges.get((found[1], symbols[beyond])):
                heappush(heap, (new[0], at))
        before = preceding[at]
        if before >= 0 and (new := merges.get((symbols[before], found[1]))):
            heappush(heap, (new[0], before))
    return left


class TokenCounter:
    """Token counts of texts by a byte-level BPE tokenizer, given as the content of its JSON file.

    Special tokens written out in a text count as one token each. Texts are cut into
    pieces that the tokenizer treats independently, and the counts of pieces met lately are
    remembered.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("only byte-level BPE with plain special tokens can be counted")
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.folds = "Lowercase" in json.dumps(parts["normalizer"])
        self.vocabulary, self.ending = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(self.vocabulary[a], self.vocabulary[b]): (rank, self.vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = "|".join(map(re.escape, special))
        self.space = byte_symbols()[32]
        self.remembered = remembered
        self.lately: dict[bytes, int] = {}
        self.earlier: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        if not self.special or not pc.any(pc.match_substring_regex(texts, self.special)).as_py():
            return self._count(texts)
        # Special tokens part a text before anything else looks at it.
        parts = [re.split(self.special, text) for text in texts.to_pylist()]
        counts = np.array([len(p) for p in parts])
        between = self._count(pa.array([s for p in parts for s in p], pa.large_string()))
        return np.add.reduceat(between, tx.offsets_of(counts)[:-1]) + counts - 1

    def _count(self, texts: pa.Array) -> np.ndarray:
        coded, per_text = tx.pieces(texts)
        distinct = np.fromiter(map(self._of_piece, coded.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(coded.dictionary))
        sums = tx.offsets_of(distinct[coded.indices.to_numpy(zero_copy_only=False)])
        return np.diff(sums[tx.offsets_of(per_text)])

    def _of_piece(self, piece: bytes) -> int:
        count = self.lately.get(piece)
        if count is None:
            count = self.earlier.get(piece)
            if count is None:
                count = sum(map(self._of_word, self._words(piece)))
            if len(self.lately) >= self.remembered:
                self.earlier, self.lately = self.lately, {}
            self.lately[piece] = count
        return count

    def _words(self, piece: bytes) -> list[str]:
        """The words of a piece, one printable character for each byte."""
        text = piece.decode("utf-8")
        if text.isascii() and text.strip(" \n").isalpha() and (self.folds or text[1:].isalpha()) and (self.folds or text[0] != "\n"):
            return [text.strip(" \n").lower() if self.folds else text.replace(" ", self.space)]
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return [word for word, _ in self.splitter.pre_tokenize_str(text)]

    def _of_word(self, word: str) -> int:
        symbols = [*word[:-1], word[-1] + self.ending] if word else []
        return merged_length([self.vocabulary[s] for s in symbols if s in self.vocabulary], self.merges)


@lru_cache(maxsize=1)
def worker_counter(definition: str) -> TokenCounter:
    """The counter of this Python worker; it serves all tasks that the worker runs."""
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the content of a tokenizer's JSON file. Nothing is added, cut or padded.
    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit, one row for each input row,
    repeated rows included. A null text counts as empty, which has no tokens. Texts of any
    length are counted whole. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(shared.value)
        for part in tx.slices(batches):
            texts = part.column(1)
            yield pa.record_batch([part.column(0), pc.binary_length(texts), pa.array(counter.count(texts))], names=["doc_id", "n_bytes", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA).withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 2048 tokens."""
    return count_tokens(read_table(spark, root, "documents"), read_definition(tokenizer_dir, "word_bpe_49k.json"))
