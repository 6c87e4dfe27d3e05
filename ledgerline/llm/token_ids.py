"""Encode whole batches of texts with the tokenizers library, each distinct piece once."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerline.llm import text as tx

# Pieces sent to the tokenizer in one call.
CALL = 1024
# One word of Latin letters, with the white space before it. U+0130 is left out: in lower case it is two characters.
LATIN_WORD = re.compile(r"[ \t\n\r]?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]+")


def byte_symbols() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, the others for characters from
    U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class PieceEncoder:
    """Token ids of texts, through a cache of the pieces that a task has met.

    ``definition`` is the content of a tokenizer's JSON file. ``cache`` bounds the
    number of cached pieces; when it is full, those met in several batches stay.

    Single words of Latin letters are one unit for the split patterns, so they go
    straight to the tokenizer's merge model; all other pieces take its whole chain.
    """

    def __init__(self, definition: str, cache: int = 400_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        self.folds = "Lowercase" in json.dumps(parts["normalizer"])
        self.model = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
        self.symbols = byte_symbols()
        self.cache = cache
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.offsets = np.zeros(1 << 18, np.int64)
        self.uses = np.zeros(self.cache, np.int32)

    def _make_room(self) -> None:
        """Keep the pieces met in more than one batch, at most half of the cache."""
        uses = self.uses[:len(self.rows)]
        often = np.argsort(-uses, kind="stable")[:self.cache // 2]
        often = np.sort(often[uses[often] > 1])
        names = list(self.rows)
        ids, counts = tx.ragged_take(self.ids, self.offsets, often)
        self._clear()
        self._store([names[row] for row in often], ids, counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the number in each text."""
        coded, per_text = tx.pieces(texts)
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.rows) + len(distinct) > self.cache:
            self._make_room()
        self._learn([p for p in distinct if p not in self.rows])
        rows = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))
        if len(self.uses) < len(self.rows):
            self.uses = np.append(self.uses, np.zeros(len(self.rows) - len(self.uses), np.int32))
        self.uses[rows] += 1
        index = rows[coded.indices.to_numpy(zero_copy_only=False)]
        ids, counts = tx.ragged_take(self.ids, self.offsets, index)
        return ids, np.diff(tx.offsets_of(counts)[tx.offsets_of(per_text)])

    def _learn(self, new: list[bytes]) -> None:
        texts = pa.array(new, pa.large_binary()).cast(pa.large_string())
        simple = pc.match_substring_regex(texts, r"^[ \t\n\r]?[A-Za-z]+$" if self.folds else "^ ?[A-Za-z]+$")
        words = texts.filter(simple)
        words = pc.ascii_lower(pc.ascii_trim_whitespace(words)) if self.folds else pc.replace_substring(words, " ", self.symbols[32])
        mask = simple.to_numpy(zero_copy_only=False)
        self._encode(self.model, list(compress(new, mask)), words.to_numpy(zero_copy_only=False).tolist())

        latin, other = [], []
        for piece in compress(new, ~mask):
            word = piece.decode("utf-8")
            fits = LATIN_WORD.fullmatch(word) and (self.folds or word[0] == " " or word[0].isalpha())
            (latin if fits else other).append((piece, word))
        self._encode(self.model, [p for p, _ in latin], [self._spelled(w) for _, w in latin])
        self._encode(self.tokenizer, [p for p, _ in other], [w for _, w in other])

    def _spelled(self, word: str) -> str:
        """A word as the merge model reads it: one printable character for each byte."""
        return (word.strip().lower() if self.folds else word).encode("utf-8").decode("latin-1").translate(self.symbols)

    def _encode(self, tokenizer: Tokenizer, raw: list[bytes], texts: list[str]) -> None:
        for at in range(0, len(raw), CALL):
            part = raw[at:at + CALL]
            encoded = tokenizer.encode(texts[at:at + CALL], is_pretokenized=True, add_special_tokens=False)
            self._store(part, np.array(encoded.ids, np.uint32), np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(part)))

    def _store(self, raw: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        first = len(self.rows)
        used = self.offsets[first]
        while len(self.ids) < used + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.offsets) <= first + len(raw):
            self.offsets = np.concatenate([self.offsets, np.zeros_like(self.offsets)])
        self.ids[used:used + len(ids)] = ids
        self.offsets[first + 1:first + 1 + len(raw)] = used + np.cumsum(counts)
        self.rows.update(zip(raw, range(first, first + len(raw))))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> PieceEncoder:
    """The encoder of this Python worker; it and its pieces serve all tasks that the worker runs."""
    return PieceEncoder(definition)
