"""Quality rules from line labels: a linear-chain conditional random field.

Each line of a text is content or boilerplate. The field scores how well a line's
features fit a label and how well neighbouring labels fit each other; Viterbi decoding
finds the best labelling of the whole text. A text stays if enough of its words are in
content lines and it passes two base rules.

That a line is part of a template shows in other texts: several hold it, though they have
little else in common. Such lines are found over the whole corpus first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import text as tx
from ledgerline.llm.quality_model import SYMBOLS, labelled_ids
from ledgerline.session import materialize
from ledgerline.tables import read_table

BOILERPLATE, CONTENT = 0, 1
# Upper edges of the bins of each line feature.
LINE_FEATURES = {
    "words": [1, 2, 4, 8, 16, 32, 64, 128],
    "bytes in a word": [2, 3, 4, 5, 6, 7, 8, 10, 14],
    "distinct words": [0.1, 0.2, 0.3, 0.5, 0.7, 0.9],
    "symbols": [0.0001, 0.01, 0.03, 0.1],
    "digits": [0.0001, 0.03, 0.1, 0.3],
    "capitals": [0.001, 0.02, 0.05, 0.1, 0.3],
    "punctuation": [0.001, 0.01, 0.02, 0.04, 0.08, 0.15],
    "sentence end": [0.5],
    "repeated line": [0.5],
    "template line": [0.5],
}
BINS = 10
TEMPLATE = BINS * (len(LINE_FEATURES) - 1)
# Different texts that hold a line of a template.
SHARED_BY = 3
LINE = np.dtype([("hash", "<i8"), ("words", "<u4"), ("features", "u1", len(LINE_FEATURES))])


def occurrences(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each hash occurs with the same owner, and whether it occurred there before."""
    order = np.lexsort((hashes, owner))
    new = np.append(True, (owner[order][1:] != owner[order][:-1]) | (hashes[order][1:] != hashes[order][:-1]))[:len(order)]
    starts = np.flatnonzero(new)
    counts, before = np.empty(len(order), np.int64), np.empty(len(order), bool)
    counts[order] = np.repeat(np.diff(np.append(starts, len(order))), np.diff(np.append(starts, len(order))))
    before[order] = ~new
    return counts, before


@dataclass
class Lines:
    """Lines of a slice of texts: text number, word count, binned features and hash."""

    document: np.ndarray
    words: np.ndarray
    features: np.ndarray
    hashes: np.ndarray | None = None


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], Lines]:
    """Counts of each text for the base rules, and its lines."""
    n = len(texts)
    split = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    lines = split.flatten()
    owner = np.repeat(np.arange(n), line_counts)
    flat, line_words = tx.words(lines)
    word_line = np.repeat(np.arange(len(lines)), line_words)
    document = owner[word_line]
    hashed = tx.hash_unique(flat)
    line_hash = tx.hash_unique(lines)
    _, copied = occurrences(owner, line_hash)

    spans = tx.windows(hashed, 3)
    inside = document[2:] == document[:-2] if len(hashed) > 2 else np.zeros(0, bool)
    starts = np.flatnonzero(inside)
    often, _ = occurrences(document[starts], spans[starts])
    covered = np.zeros(len(hashed) + 2, bool)
    for k in range(3):
        covered[starts[often > 1] + k] = True

    raw, bounds = tx.buffers(lines)
    code = np.arange(256)
    size = np.maximum(np.diff(bounds), 1)

    def total(of: np.ndarray) -> np.ndarray:
        return np.diff(tx.offsets_of(of[raw])[bounds])

    symbols = total(SYMBOLS)
    # Bytes that begin a code point and aren't ASCII white space.
    characters = total(((code < 128) | (code >= 192)) & (code != 32) & ((code < 9) | (code > 13)))
    _, repeated_word = occurrences(word_line, hashed)
    distinct = np.bincount(word_line[~repeated_word], minlength=len(lines))
    some = np.maximum(line_words, 1)
    ending = pc.match_substring_regex(lines, r"[.!?:…][\"'»”)]*\s*$").to_numpy(zero_copy_only=False)
    measured = [
        line_words, characters / some, distinct / some, symbols / size, total((code >= 48) & (code < 58)) / size,
        total((code >= 65) & (code < 91)) / size, total(tx.MARK) / size, ending, copied, np.zeros(len(lines)),
    ]
    binned = np.stack([BINS * k + np.searchsorted(edges, m, side="right") for k, (edges, m) in enumerate(zip(LINE_FEATURES.values(), measured))], 1)

    def by_text(of: np.ndarray) -> np.ndarray:
        return np.diff(tx.offsets_of(of)[tx.offsets_of(line_counts)])

    counts = {
        "n_words": by_text(line_words), "word_chars": by_text(characters), "n_symbols": by_text(symbols),
        "n_dup_lines": by_text(copied & (line_words > 0)),
        "n_repeat_words": np.bincount(document[covered[:len(hashed)]], minlength=n).astype(np.int64),
    }
    full = np.flatnonzero(line_words)
    return counts, Lines(owner[full], line_words[full], binned[full], line_hash[full])


class Chains:
    """Lines of many texts, reachable by their place in the text: the t-th lines of all texts at once."""

    def __init__(self, document: np.ndarray):
        new = np.flatnonzero(np.diff(document, prepend=-1))
        lengths = np.diff(np.append(new, len(document)))
        order = np.argsort(-lengths, kind="stable")
        self.first, self.lengths = new[order], lengths[order]

    def steps(self) -> Iterator[np.ndarray]:
        """Line numbers at place 0, 1, ...; longer texts come first, so each step is a shorter prefix."""
        live = len(self.first)
        for t in range(int(self.lengths[0]) if live else 0):
            live = int(np.searchsorted(-self.lengths[:live], -t, side="left"))
            yield self.first[:live] + t


@dataclass
class LineField:
    """Weights of the field: one for each label and feature, and one for each pair of labels."""

    emission: np.ndarray
    transition: np.ndarray

    def fit_of(self, features: np.ndarray) -> np.ndarray:
        return self.emission[:, features].sum(2).T

    def decode(self, lines: Lines) -> np.ndarray:
        """The best label of each line, by Viterbi over each text."""
        fit = self.fit_of(lines.features)
        back = np.zeros((len(fit), 2), np.int8)
        best = np.zeros((len(fit), 2))
        steps = list(Chains(lines.document).steps())
        for t, at in enumerate(steps):
            if t == 0:
                best[at] = fit[at]
                continue
            paths = best[at - 1][:, :, None] + self.transition
            back[at] = paths.argmax(1)
            best[at] = paths.max(1) + fit[at]
        labels = best.argmax(1).astype(np.int8)
        for at in reversed(steps[1:]):
            # The last line of a text has its own best label; the others follow from the next line.
            labels[at - 1] = back[at, labels[at]]
        return labels

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label of each line, and expected number of each pair of neighbours."""
        fit = self.fit_of(lines.features)
        steps = list(Chains(lines.document).steps())
        forward, backward = fit.copy(), np.zeros_like(fit)
        for at in steps[1:]:
            forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + self.transition, 1)
        for at in reversed(steps[1:]):
            backward[at - 1] = np.logaddexp.reduce(self.transition + (fit[at] + backward[at])[:, None, :], 2)
        joint = forward + backward
        norm = np.logaddexp.reduce(joint, 1)
        later = np.concatenate(steps[1:]) if len(steps) > 1 else np.zeros(0, np.int64)
        pairs = forward[later - 1][:, :, None] + self.transition + (fit[later] + backward[later])[:, None, :] - norm[later][:, None, None]
        return np.exp(joint - norm[:, None]), np.exp(pairs).sum(0)


def train(lines: Lines, labels: np.ndarray, steps: int = 60, rate: float = 0.3, decay: float = 1e-3) -> LineField:
    """Maximise the likelihood of the given line labels with adaptive gradient steps."""
    size = BINS * len(LINE_FEATURES)
    field = LineField(np.zeros((2, size)), np.zeros((2, 2)))
    if not len(labels):
        field.emission[CONTENT] = 1
        return field
    follows = np.flatnonzero(lines.document[1:] == lines.document[:-1])
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[follows], labels[follows + 1]), 1)
    flat = lines.features.ravel()
    wanted = np.stack([labels == BOILERPLATE, labels == CONTENT], 1)
    seen_e, seen_t = np.full_like(field.emission, 1e-6), np.full_like(field.transition, 1e-6)
    for _ in range(steps):
        likely, expected = field.marginals(lines)
        gap = np.repeat((wanted - likely) / len(labels), lines.features.shape[1], axis=0)
        slope_e = np.stack([np.bincount(flat, gap[:, k], size) for k in range(2)]) - decay * field.emission
        slope_t = (pairs - expected) / len(labels) - decay * field.transition
        seen_e += slope_e ** 2
        seen_t += slope_t ** 2
        field.emission += rate * slope_e / np.sqrt(seen_e)
        field.transition += rate * slope_t / np.sqrt(seen_t)
    return field


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def describe(documents: DataFrame) -> DataFrame:
    """Counts and lines of every document, the input of ``fit`` and ``judge``.

    One row per input row: doc_id, the five counts that ``judge`` returns, ``lines`` (the
    features of each line with a word) and ``shared`` (places of the lines that three or more
    different texts hold). Repeated rows are rows of their own, but one text.
    """
    schema = T.StructType([
        documents.schema["doc_id"], T.StructField("text_hash", T.LongType()), *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("lines", T.BinaryType()),
    ])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            counts, lines = measure(part.column("text"))
            records = np.empty(len(lines.words), LINE)
            records["hash"], records["words"], records["features"] = lines.hashes.view(np.int64), lines.words, lines.features
            ends = tx.offsets_of(np.bincount(lines.document, minlength=part.num_rows)) * LINE.itemsize
            yield pa.record_batch([part.column("doc_id"), part.column("text_hash"), *(pa.array(counts[c], pa.int64()) for c in COUNTS), tx.binary(records, ends)], names=schema.names)

    def each_line(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = read_lines(batch.column("lines"))
            starts = np.searchsorted(lines.document, np.arange(batch.num_rows))
            owner = pa.array(lines.document)
            yield pa.record_batch([pa.array(lines.hashes), batch.column("text_hash").take(owner), batch.column("row").take(owner),
                                   pa.array((np.arange(len(lines.words)) - starts[lines.document]).astype(np.int32))], names=["line", "text_hash", "row", "place"])

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = materialize(texts.mapInArrow(extract, schema).withColumn("row", F.monotonically_increasing_id()), "line_labels")
    lines = rows.select("text_hash", "row", "lines").mapInArrow(each_line, "line long, text_hash long, row long, place int")
    often = lines.select("line", "text_hash").distinct().groupBy("line").count().where(F.col("count") >= SHARED_BY).select("line")
    shared = lines.join(often, "line", "left_semi").groupBy("row").agg(F.collect_list("place").alias("shared"))
    return materialize(rows.join(shared, "row", "left").drop("row", "text_hash"), "line_labels")


def read_lines(lines: pa.Array, shared: pa.Array | None = None) -> Lines:
    """Lines written by ``describe``.

    Those in ``shared`` have the template feature, unless they hold half of the text's words
    or more: then the whole text has copies, which says nothing about its lines.
    """
    raw, bounds = tx.buffers(lines.cast(pa.large_binary()).view(pa.large_string()) if len(lines) else pa.array([], pa.large_string()))
    records, counts = np.frombuffer(raw.tobytes(), LINE), np.diff(bounds) // LINE.itemsize
    document, features = np.repeat(np.arange(len(counts)), counts), records["features"].astype(np.int64)
    if shared is not None:
        places = shared.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        owner = np.repeat(np.arange(len(counts)), pc.fill_null(pc.list_value_length(shared), 0).to_numpy(zero_copy_only=False))
        found = np.zeros(len(records), bool)
        found[tx.offsets_of(counts)[owner] + places] = True
        words = np.bincount(document, records["words"], len(counts))
        partly = 2 * np.bincount(document, records["words"] * found, len(counts)) < words
        features[:, -1] = TEMPLATE + (found & partly[document])
    return Lines(document, records["words"].astype(np.int64), features, records["hash"])


def fit(described: DataFrame, labels: DataFrame, sample: int = 3000) -> LineField:
    """Learn the field from at most ``sample`` labelled documents.

    Template lines are boilerplate wherever they stand. There are no marks for single lines,
    so every other line takes the mark of its document.
    """
    marked = described.select("doc_id", "lines", "shared").join(F.broadcast(labelled_ids(labels, sample)), "doc_id")
    rows = marked.select("quality", "lines", "shared").toArrow()
    # Sorted, so that the model doesn't depend on the order in which tasks end.
    rows = rows.take(pa.array(sorted(range(len(rows)), key=list(zip(rows["quality"].to_pylist(), rows["lines"].to_pylist())).__getitem__), pa.int64())).combine_chunks()
    if not len(rows):
        return train(Lines(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, len(LINE_FEATURES)), np.int64)), np.zeros(0, np.int64))
    lines = read_lines(rows["lines"].combine_chunks(), rows["shared"].combine_chunks())
    quality = rows["quality"].to_numpy().astype(np.int64)[lines.document]
    return train(lines, np.where(lines.features[:, -1] > TEMPLATE, BOILERPLATE, quality))


def judge(described: DataFrame, field: LineField, least_content: float = 0.4) -> DataFrame:
    """Whether each document of ``describe`` stays, with the counts behind it.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word, equal to an earlier one), n_repeat_words (words in
    three-word windows that occur twice or more), base_failed (under 50 words, or over half
    of them repeated), kept, content_share (of the words, in content lines) and boilerplate
    (places of the other lines among those with a word). A null or empty text has no words
    and goes. Texts of any length are judged whole. No rows give no rows.
    """
    shared = described.sparkSession.sparkContext.broadcast(field)
    schema = T.StructType([
        described.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()), T.StructField("content_share", T.DoubleType()), T.StructField("boilerplate", T.ArrayType(T.IntegerType())),
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = read_lines(batch.column("lines"), batch.column("shared"))
            content = shared.value.decode(lines) == CONTENT
            words, repeated = (batch.column(c).to_numpy() for c in ("n_words", "n_repeat_words"))
            share = np.bincount(lines.document, lines.words * content, batch.num_rows) / np.maximum(words, 1)
            failed = (words < 50) | (100 * repeated > 50 * words)
            starts = np.searchsorted(lines.document, np.arange(batch.num_rows))
            out = np.flatnonzero(~content)
            places = pa.array((out - starts[lines.document[out]]).astype(np.int32))
            ends = tx.offsets_of(np.bincount(lines.document[out], minlength=batch.num_rows)).astype(np.int32)
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", *COUNTS)), pa.array(failed), pa.array(~failed & (share >= least_content)), pa.array(share),
                                   pa.ListArray.from_arrays(pa.array(ends), places)], names=schema.names)

    return described.select("doc_id", *COUNTS, "lines", "shared").mapInArrow(run, schema)


def run_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict on every document."""
    described = describe(read_table(spark, root, "documents"))
    return judge(described, fit(described, read_table(spark, root, "labels"))).drop("boilerplate")
