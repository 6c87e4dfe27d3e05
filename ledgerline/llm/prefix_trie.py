"""Prefix trie of conversations, to see how much of a corpus a prefix cache would save.

Conversations are sorted by their turns and cut into shards. In each shard the trie is a
sequence of balanced parentheses: a node opens before its children and closes after them.
The excess (open minus closed) of blocks of parentheses, kept with the least value of each
block and of ever larger groups of blocks, leads from an opening parenthesis to its closing
one. All that a node's subtree adds up to is then a difference of two running sums.

Neighbouring shards share the nodes on the path between them, their spines. A turn that a
shard shares with the conversation before it counts there as known and a conversation that
the next one continues is no leaf, so what shards find about a shared node adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.session import materialize

# Characters by which a turn is known in a path: the base64 form of 128 bits.
TURN = 24
# Turns of one shard; a single longer conversation is a shard of its own.
SHARD_TURNS = 1 << 20
BLOCK = 64
NODE = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("parent_conv_id", pa.int64()), ("ends_sha256", pa.string()),
    ("key", pa.binary()), ("parent_key", pa.binary()), ("place", pa.int64()), ("ends", pa.string()),
])
SQL_NODE = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, parent_conv_id long, "
            "ends_sha256 string, key binary, parent_key binary, place long, ends string")
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, path (its turns as one text) and the length of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.base64(F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))))
    rows = turns.select("conv_id", F.struct("turn", name.alias("name"), F.length(text).alias("chars")).alias("one"))
    everyone = conversations.select("conv_id", F.lit(None).cast(rows.schema["one"].dataType).alias("one"))
    grouped = rows.union(everyone).groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return grouped.select("conv_id", F.array_join("all.name", "").alias("path"), F.col("all.chars").alias("chars"))


def common_turns(a: str, b: str) -> int:
    """The number of turns with which both paths begin."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * TURN] == b[:middle * TURN] else (low, middle - 1)
    return low


def neighbours(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Per range of sorted conversations: turns shared with the range before, and with the one after.

    Only the first and last conversation of each range are looked at, and two numbers of
    each range come to Spark's driver.
    """
    key = F.struct("path", "conv_id")
    ends = ordered.groupBy("range").agg(F.min(key)["path"].alias("first"), F.max(key)["path"].alias("last"))
    beside = Window.orderBy("range")
    pairs = ends.select("range", F.lag("last").over(beside).alias("before"), "first", "last", F.lead("first").over(beside).alias("after"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            shared = [[-1 if r[a] is None or r[b] is None else common_turns(r[a], r[b]) for r in rows] for a, b in (("before", "first"), ("last", "after"))]
            yield pa.record_batch([batch.column(0), pa.array(shared[0], pa.int64()), pa.array(shared[1], pa.int64())], names=["range", "before", "after"])

    return {r.range: (r.before, r.after) for r in pairs.mapInArrow(run, "range int, before long, after long").collect()}


def find_close(opened: np.ndarray, excess: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one.

    ``excess`` is the number of open parentheses after each position. An opening parenthesis
    is closed at the first later position with one less than after itself. Most are closed
    in their own block. For the others the search climbs over blocks and ever larger groups
    of them until one reaches so low, then descends into it.
    """
    least = [np.minimum.reduceat(excess, np.arange(0, len(excess), BLOCK))]
    while len(least[-1]) > 1:
        least.append(np.minimum.reduceat(least[-1], np.arange(0, len(least[-1]), 2)))
    wanted, at = excess[opened] - 1, opened + 1

    def scan(left: np.ndarray) -> np.ndarray:
        """Look at single parentheses up to the end of the block; gives those not closed there."""
        beyond = []
        while len(left):
            left = left[excess[at[left]] != wanted[left]]
            at[left] += 1
            out = at[left] % BLOCK == 0
            beyond.append(left[out])
            left = left[~out]
        return np.concatenate(beyond) if beyond else left

    starts = at % BLOCK == 0
    far = np.concatenate([np.flatnonzero(starts), scan(np.flatnonzero(~starts))])
    group, level, moving = at[far] // BLOCK, np.zeros(len(far), np.int64), np.arange(len(far))
    while len(moving):
        moving = moving[lowest(least, level[moving], group[moving]) > wanted[far[moving]]]
        group[moving] += 1
        up = moving[group[moving] % 2 == 0]
        group[up] //= 2
        level[up] += 1
    moving = np.flatnonzero(level)
    while len(moving):
        group[moving] *= 2
        level[moving] -= 1
        group[moving] += lowest(least, level[moving], group[moving]) > wanted[far[moving]]
        moving = moving[level[moving] > 0]
    at[far] = group * BLOCK
    scan(far)
    return at


def lowest(least: list[np.ndarray], level: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The least excess of each group of its level."""
    out = np.empty(len(group), np.int64)
    for k in np.unique(level):
        here = level == k
        out[here] = least[k][group[here]]
    return out


def spine_keys(path: str, depth: int) -> list[bytes]:
    """Keys of the nodes on ``path``, from the root down to ``depth``."""
    state = hashlib.blake2b(digest_size=16)
    keys = [state.digest()]
    for at in range(0, depth * TURN, TURN):
        state.update(path[at:at + TURN].encode())
        keys.append(state.digest())
    return keys


def shard_nodes(convs: np.ndarray, names: list[str], chars: np.ndarray, before: int, after: int, place: int) -> pa.RecordBatch:
    """The nodes of one shard's trie from its sorted conversations.

    ``before`` and ``after`` are the turns shared with the conversation before the shard and
    with the one after it, -1 if there is none. Nodes at most as deep are on a spine: they get
    a key, and what is found about them is a part of the whole.
    """
    total = len(convs)
    size = np.array([len(n) for n in names]) // TURN
    shared = np.array([-1] + [common_turns(a, b) for a, b in zip(names, names[1:])])
    fresh = size - shared
    # Between two conversations, nodes close down to what they share, then the new ones open.
    closed = np.append(np.insert(size[:-1], 0, -1) - shared, size[-1] + 1)
    sides = np.stack([closed, np.append(fresh, 0)], 1).ravel()
    opens = np.repeat(np.tile([False, True], total + 1), sides)
    conv_at = np.repeat(np.repeat(np.arange(total + 1), 2), sides)
    excess = np.cumsum(np.where(opens, 1, -1))
    opened = np.flatnonzero(opens)
    close, depth, node = find_close(opened, excess), excess[opened] - 1, np.arange(len(opened))

    first, last = conv_at[opened], conv_at[close]
    count = last - first
    length = np.zeros(len(node), np.int64)
    length[1:] = chars[(tx.offsets_of(size)[first] + depth - 1)[1:]]
    known = (first == 0) & (depth <= before)
    # A node without children is an opening parenthesis right before a closing one.
    leaf = ~opens[opened + 1]
    leaf[-1] &= after < size[-1]
    # What a subtree adds up to is the difference of running sums at its two parentheses.
    stop = np.cumsum(opens)[close]
    leaves, saved = tx.offsets_of(leaf), tx.offsets_of((count - ~known) * length)

    # The parent is the last node before it that is one turn shorter.
    order = np.lexsort((node, depth))
    ranked = depth[order] * len(node) + node[order]
    parent = np.append(0, order[np.searchsorted(ranked, (depth[1:] - 1) * len(node) + node[1:]) - 1])
    children = np.bincount(parent[1:][~known[1:]], minlength=len(node))
    smallest = np.minimum.reduceat(np.append(convs, convs[-1]), np.stack([first, last], 1).ravel())[::2]

    keys = np.full(len(node), None, object)
    ahead, behind = known, (last == total) & (depth <= after)
    keys[ahead] = np.array(spine_keys(names[0], before), object)[depth[ahead]] if before >= 0 else None
    keys[behind] = np.array(spine_keys(names[-1], after), object)[depth[behind]] if after >= 0 else None
    spine = ahead | behind

    # Equal conversations follow each other and end at the last node that the first of them opens.
    runs = np.flatnonzero(fresh)
    ends, digests = np.full(len(node), None, object), np.full(len(node), hashlib.sha256().hexdigest(), object)
    for at, a, b in zip((np.cumsum(fresh)[runs] - 1).tolist(), runs.tolist(), [*runs[1:].tolist(), total]):
        text = ",".join(map(str, convs[a:b].tolist()))
        if spine[at]:
            ends[at] = text
        else:
            digests[at] = hashlib.sha256(text.encode()).hexdigest()
    digests[spine] = None
    top = node == 0
    return pa.record_batch([
        pa.array(smallest), pa.array(depth), pa.array(count), pa.array(children), pa.array(leaves[stop] - leaves[:-1]), pa.array(saved[stop] - saved[:-1]),
        pa.array(smallest[parent], mask=top | spine[parent]), pa.array(digests, pa.string()),
        pa.array(keys, pa.binary()), pa.array(keys[parent], pa.binary(), mask=top), pa.array(np.full(len(node), place)), pa.array(ends, pa.string()),
    ], schema=NODE)


def local_nodes(ordered: DataFrame, shard_turns: int) -> DataFrame:
    """The nodes of all shards, of about ``shard_turns`` turns each."""
    beside = neighbours(ordered)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, here, before, shard = [], 0, None, -1, 0

        def nodes(after: int) -> pa.RecordBatch:
            convs, names, chars = zip(*held)
            lengths = np.concatenate([np.array(c, np.int64) for c in chars])
            return shard_nodes(np.array(convs, np.int64), names, lengths, before, after, (here << 32) + shard)

        for batch in batches:
            for number, conv, path, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if held and number != here:
                    yield nodes(beside[here][1])
                    held, turns = [], 0
                elif turns >= shard_turns:
                    after = common_turns(held[-1][1], path)
                    yield nodes(after)
                    held, turns, before, shard = [], 0, after, shard + 1
                if number != here:
                    here, before, shard = number, beside[number][0], 0
                held.append((conv, path, chars))
                turns += len(chars) + 1
        if held:
            yield nodes(beside[here][1])

    dealt = ordered.select("range", "conv_id", "path", "chars").repartition("range").sortWithinPartitions("range", "path", "conv_id")
    return dealt.mapInArrow(run, SQL_NODE)


def merged_spines(parts: DataFrame) -> DataFrame:
    """One row for each shared node, from the rows that its shards have for it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, filled = None, None, False
        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if node is None or part["key"] != node["key"]:
                    done += [node | {"ends_sha256": digest.hexdigest()}] if node else []
                    node, digest, filled = part | {"ends": None}, hashlib.sha256(), False
                else:
                    node["conv_id"] = min(node["conv_id"], part["conv_id"])
                    node.update({c: node[c] + part[c] for c in COUNTS})
                if part["ends"]:
                    digest.update(("," * filled + part["ends"]).encode())
                    filled = True
            yield pa.RecordBatch.from_pylist(done, NODE)
        if node:
            yield pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], NODE)

    return parts.repartition("key").sortWithinPartitions("key", "place").mapInArrow(run, SQL_NODE)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of a conversation, with what a cache of prefixes would save on it.

    ``turns`` has conv_id (long), turn, role and text; turns are ordered by turn, null first,
    then by content, and repeated ones count. A null role or text is empty. Turns without
    conv_id are left out and other columns ignored. ``conversations`` names (conv_id) those
    that may have no turns. ``shard_turns`` bounds what a task holds, but for a longer
    conversation, which it holds whole.

    Returns a row for each node: conv_id (the smallest whose conversation begins so), depth
    in turns, parent_conv_id (that of the parent; null for the root, which has no turn),
    n_convs, n_children, n_leaves (nodes without children in its subtree, itself included),
    saved_tokens (characters that need not be read again, in its subtree) and ends_sha256 (of
    the conversations that end there). Without conversations there are no rows.
    """
    if conversations is None:
        conversations = turns.select("conv_id").limit(0)
    known = F.col("conv_id").isNotNull()
    ordered = paths(turns.where(known), conversations.where(known)).repartitionByRange("path", "conv_id").withColumn("range", F.spark_partition_id())
    nodes = materialize(local_nodes(materialize(ordered, "prefix_trie"), shard_turns), "prefix_trie")
    spines = materialize(merged_spines(nodes.where("key is not null")), "prefix_trie")
    names = spines.select(F.col("key").alias("above"), F.col("conv_id").alias("above_id"))
    every = nodes.where("key is null").union(spines)
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    settled = every.where("parent_conv_id is not null or parent_key is null").select(columns)
    joined = every.where("parent_conv_id is null and parent_key is not null").join(names, F.col("parent_key") == F.col("above"))
    return settled.union(joined.withColumn("parent_conv_id", F.col("above_id")).select(columns))
