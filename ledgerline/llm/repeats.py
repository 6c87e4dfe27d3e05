"""Remove passages that repeat earlier text, by comparing suffixes that share a prefix.

Every suffix of a text is a run of words from some position to the end. Only suffixes at
chosen positions are kept: in each window, the position whose next words hash lowest, so
equal windows choose the same one. A suffix goes to the group of its prefix, which has
variable length: a short one as a rule, and the whole window where so many suffixes begin
alike that one task would get too many of them. In a group, the windows are matched by
hash, as the nodes of a suffix tree at that depth would be. All places of a window but the
first are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import text as tx
from ledgerline.session import materialize
from ledgerline.tables import read_table

# A null doc_id counts as the smallest one.
NO_ID = np.iinfo(np.int64).min
# A suffix: hash of its prefix, where the windows around it start, how far before the suffix
# the first one does, and how many follow one another.
SUFFIX = np.dtype([("prefix", "<u8"), ("doc", "<i8"), ("version", "<i4"), ("start", "<i4"), ("back", "u1"), ("windows", "u1")])
# Suffixes in the counted documents from which a prefix may be frequent.
LEAST_FREQUENT = 200
SPAN = np.dtype([("doc", "<i8"), ("version", "<i4"), ("start", "<i4"), ("end", "<i4")])


def lowest(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Distance from each start to the first smallest of the next ``width`` values."""
    best, at = values[starts], np.zeros(len(starts), np.int64)
    for k in range(1, width):
        other = values[starts + k]
        lower = other < best
        best[lower], at[lower] = other[lower], k
    return at


def spans(doc: np.ndarray, version: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Windows of ``size`` words, sorted by place, as the spans they cover together."""
    new = np.ones(len(start), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (start[1:] > start[:-1] + size)
    first = np.flatnonzero(new)
    out = np.empty(len(first), SPAN)
    out["doc"], out["version"], out["start"] = doc[first], version[first], start[first]
    out["end"] = start[np.append(first[1:], len(start))[:len(first)] - 1] + size
    return out


def suffixes(texts: pa.Array, doc: np.ndarray, version: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes with the hashes of their windows, and spans that repeat text of the same slice.

    The texts are in order. Windows met before in the slice are settled here, so a frequent
    passage goes on once for each slice.
    """
    depth = max(1, size * 2 // 5)
    flat, counts = tx.words(texts)
    hashed, ends = tx.hash_unique(flat), tx.offsets_of(counts)
    document = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(document[size - 1:] == document[:len(document) - size + 1]) if len(document) >= size else np.zeros(0, np.int64)
    prefixes = tx.windows(hashed, depth)
    window = np.zeros(len(starts), np.uint64)
    for k in [*range(0, size - depth, depth), size - depth]:
        window = tx.mix(window * np.uint64(31) + prefixes[starts + k])
    at = starts + lowest(prefixes, starts, size - depth + 1) if len(starts) else starts
    order = np.argsort(window, kind="stable")
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:]] = window[order[1:]] == window[order[:-1]]
    place = starts - ends[document[starts]]
    owner = document[starts]
    settled = spans(doc[owner[repeated]], version[owner[repeated]], place[repeated], size)

    starts, at, owner, place, window = (c[~repeated] for c in (starts, at, owner, place, window))
    new = np.ones(len(starts), bool)
    new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    found = np.empty(len(first), SUFFIX)
    found["prefix"], found["doc"], found["version"] = prefixes[at[first]], doc[owner[first]], version[owner[first]]
    found["start"], found["back"] = place[first], (at - starts)[first]
    found["windows"] = np.diff(np.append(first, len(starts)))
    return found, window, settled


def deal(found: np.ndarray, windows: np.ndarray, frequent: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes and their groups. Those with a prefix in the sorted ``frequent`` become one for each window."""
    if not len(found):
        return found, np.zeros(0, np.int64)
    often = np.zeros(len(found), bool)
    if len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, found["prefix"]), len(frequent) - 1)] == found["prefix"]
    parts = np.where(often, found["windows"], 1).astype(np.int64)
    row = np.repeat(np.arange(len(found)), parts)
    step = np.arange(len(row)) - tx.offsets_of(parts)[row]
    out = found[row]
    out["start"] += step.astype(np.int32)
    out["back"] -= step.astype(np.uint8)
    out["windows"] = np.where(often[row], 1, out["windows"])
    whole = tx.mix(windows[tx.offsets_of(out["windows"].astype(np.int64))[:-1]])
    return out, (np.where(often[row], whole, out["prefix"]) % np.uint64(groups)).astype(np.int64)


def frequent_prefixes(documents: DataFrame, size: int, groups: int) -> np.ndarray:
    """Prefixes with a sixteenth of a group's fair share of suffixes or more, so at most 16 for each group.

    They are counted in one document of 16, chosen by hash. The count only evens out the
    groups; what is found doesn't depend on it.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            doc = np.arange(part.num_rows)
            found, _, _ = suffixes(part.column("text"), doc, doc, size)
            prefix, number = np.unique(found["prefix"], return_counts=True)
            # All others are counted together.
            several = number > 1
            names = np.append(prefix[several].view(np.int64), 0)
            yield pa.record_batch([pa.array(names), pa.array(np.append(number[several], number[~several].sum())), pa.array(np.append(several[several], False))],
                                  names=["prefix", "number", "named"])

    chosen = documents.where(F.pmod(F.xxhash64("doc", "version"), F.lit(16)) == 0).select("text")
    found = chosen.mapInArrow(count, "prefix long, number long, named boolean")
    counts = materialize(found.groupBy("prefix", "named").agg(F.sum("number").alias("number")), "repeats")
    share = (counts.agg(F.sum("number")).first()[0] or 0) / (16 * groups)
    often = counts.where(F.col("named") & (F.col("number") >= max(share, LEAST_FREQUENT)))
    return np.sort(often.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64))


def repeated_windows(found: np.ndarray, windows: np.ndarray, size: int) -> np.ndarray:
    """Spans of the windows in one group of suffixes that occur at an earlier place too."""
    order = np.argsort(found["prefix"], kind="stable")
    prefix = found["prefix"][order]
    alone = np.ones(len(prefix), bool)
    alone[1:] &= prefix[1:] != prefix[:-1]
    alone[:-1] &= prefix[1:] != prefix[:-1]
    order = order[~alone]
    windows, lengths = tx.ragged_take(windows, tx.offsets_of(found["windows"].astype(np.int64)), order)
    found = found[order]
    row = np.repeat(np.arange(len(found)), lengths)
    step = np.arange(len(row)) - np.repeat(tx.offsets_of(lengths)[:-1], lengths)
    back = (found["back"][row] - step).astype(np.uint64)
    # Where the window lies around its prefix; with the hash of all its words, this tells nodes apart by 128 bits.
    branch = found["prefix"][row] ^ tx.mix(back)
    doc, version, start = found["doc"][row], found["version"][row], found["start"][row] + step
    order = np.lexsort((start, version, doc, windows, branch))
    branch, windows, doc, version, start = branch[order], windows[order], doc[order], version[order], start[order]
    new = np.ones(len(order), bool)
    new[1:] = (branch[1:] != branch[:-1]) | (windows[1:] != windows[:-1])
    first = np.flatnonzero(new)
    leaf = np.repeat(first, np.diff(np.append(first, len(order))))
    later = (doc != doc[leaf]) | (version != version[leaf]) | (start != start[leaf])
    doc, version, start = doc[later], version[later], start[later]
    order = np.lexsort((start, version, doc))
    return spans(doc[order], version[order], start[order], size)


def repeated_spans(documents: DataFrame, size: int) -> DataFrame:
    """Word spans to remove: doc, version, start, end. ``documents`` has doc, version and text."""
    groups = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_prefixes(documents, size, groups))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            doc, version = part.column("doc").to_numpy(), part.column("version").to_numpy()
            order = np.lexsort((version, doc))
            # A row that is there twice is one document.
            once = np.ones(len(order), bool)
            once[1:] = (doc[order[1:]] != doc[order[:-1]]) | (version[order[1:]] != version[order[:-1]])
            order = order[once]
            found, windows, settled = suffixes(part.column("text").take(pa.array(order)), doc[order], version[order], size)
            found, group = deal(found, windows, frequent.value, groups)
            order = np.argsort(group, kind="stable")
            windows, lengths = tx.ragged_take(windows, tx.offsets_of(found["windows"].astype(np.int64)), order)
            names, first = np.unique(group[order], return_index=True)
            edges = np.append(first, len(order))
            yield pa.record_batch([
                pa.array(names, pa.int32()), tx.binary(found[order], edges * SUFFIX.itemsize), tx.binary(windows, tx.offsets_of(lengths)[edges] * 8),
                pa.nulls(len(names), pa.binary()),
            ], names=COLUMNS)
            rows = tx.in_blocks(settled["doc"] % groups, settled)
            yield pa.record_batch([rows.column(0), pa.nulls(rows.num_rows, pa.binary()), pa.nulls(rows.num_rows, pa.binary()), rows.column(1)], names=COLUMNS)

    def search(table: pa.Table) -> pa.Table:
        found = tx.from_blocks(table["suffixes"].drop_null(), SUFFIX)
        later = repeated_windows(found, tx.from_blocks(table["windows"].drop_null(), np.dtype("<u8")), size)
        both = np.concatenate([tx.from_blocks(table["settled"].drop_null(), SPAN), later])
        return pa.table({"doc": both["doc"], "version": both["version"], "start": both["start"], "end": both["end"]})

    dealt = documents.select("doc", "version", "text").mapInArrow(split, "group int, suffixes binary, windows binary, settled binary")
    return dealt.groupBy("group").applyInArrow(search, "doc long, version int, start int, end int")


COLUMNS = ["group", "suffixes", "windows", "settled"]


def remove_repeats(documents: DataFrame, size: int = 20, keep_layout: bool = False) -> DataFrame:
    """Documents without the words of any window of ``size`` words that starts earlier as well.

    Earlier means in a smaller doc_id, or before in the same document; all windows are
    compared in the input. Words are compared as they are. Kept words are joined by one
    space; with ``keep_layout``, a text that loses none stays as it is. A null text has no
    words. A null doc_id is smaller than all others; rows with the same doc_id and text are
    one document, and such with other texts are ordered by a hash of the text.

    Returns doc_id, text, carried (see ``text.carry``), n_words, n_removed.
    """
    rows = documents if "carried" in documents.columns else tx.carry(documents)
    rows = rows.withColumns({"text": F.coalesce("text", F.lit("")), "doc": F.coalesce("doc_id", F.lit(int(NO_ID)))})
    rows = rows.withColumn("version", F.xxhash64("text").bitwiseAND(0x7FFFFFFF).cast("int"))
    removed = repeated_spans(rows, size).groupBy("doc", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    joined = rows.join(removed, ["doc", "version"], "left")

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            flat, counts = tx.words(part.column("text"))
            bounds = tx.offsets_of(counts)
            change = np.zeros(len(flat) + 1, np.int64)
            for name, sign in (("starts", 1), ("ends", -1)):
                places = part.column(name)
                row = np.repeat(np.arange(len(counts)), pc.fill_null(pc.list_value_length(places), 0).to_numpy(zero_copy_only=False))
                np.add.at(change, bounds[row] + places.flatten().to_numpy(zero_copy_only=False), sign)
            keep = np.cumsum(change[:-1]) == 0
            kept = np.diff(tx.offsets_of(keep)[bounds])
            lists = pa.LargeListArray.from_arrays(pa.array(tx.offsets_of(kept)), flat.filter(pa.array(keep)).cast(pa.large_string()))
            texts = pc.binary_join(lists, pa.scalar(" ", pa.large_string()))
            if keep_layout:
                texts = pc.if_else(pa.array(kept == counts), part.column("text"), texts)
            yield pa.record_batch([part.column("doc_id"), texts.cast(pa.string()), part.column("carried"), pa.array(counts), pa.array(counts - kept)],
                                  names=["doc_id", "text", "carried", "n_words", "n_removed"])

    counts = [T.StructField(name, T.LongType()) for name in ("n_words", "n_removed")]
    schema = T.StructType([*(joined.schema[c] for c in ("doc_id", "text", "carried")), *counts])
    return joined.select("doc_id", "text", "carried", "starts", "ends").mapInArrow(apply, schema)


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated passages of 20 words or more: counts and a digest of what is left."""
    kept = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
