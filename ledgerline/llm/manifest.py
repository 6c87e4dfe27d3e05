"""Merkle manifest of a dataset: a digest for all of it, and short proofs for single rows.

Rows are the leaves of one tree for each group (a source); the roots of these trees are the
leaves of one more. Up to 16 neighbouring nodes become their parent. Only every second
level is written. A proof needs the levels between as well: they are computed again from the
stored nodes below them, one aligned subtree of at most 256 nodes at a time, and dropped
once the siblings of its nodes are known. So no task holds more than one such subtree,
whatever the size of a group, and a lost executor costs one level at most.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

FAN_OUT = 16
SUBTREE = FAN_OUT * FAN_OUT
PROOF = "array<struct<left: string, right: string>>"


def digest_of(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields, each written with its length, so that no two rows are written alike."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def with_positions(leaves: DataFrame) -> DataFrame:
    """Number the rows of each tree in the order of their ``key``: position (from 0) and n_nodes.

    Rows are written in ordered ranges, so one large tree is numbered by many tasks. Rows
    with equal keys follow each other by digest.
    """
    order = ["key", "digest"]
    ranges = materialize(leaves.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "manifest")
    counts = ranges.groupBy("tree", "range").agg(F.count("*").alias("here"))
    whole = Window.partitionBy("tree")
    before = F.sum("here").over(whole.orderBy("range")) - F.col("here")
    counts = counts.select(F.col("tree").alias("t"), F.col("range").alias("r"), before.alias("before"), F.sum("here").over(whole).alias("n_nodes"))
    numbered = ranges.withColumn("place", F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1)
    placed = numbered.join(counts, F.col("tree").eqNullSafe(F.col("t")) & (F.col("range") == F.col("r")))
    return materialize(placed.select("tree", (F.col("place") + F.col("before")).alias("position"), "n_nodes", "digest", "kept"), "manifest")


def subtrees(level: DataFrame, *kept: str) -> DataFrame:
    """Aligned subtrees of a level: tree, block, n_nodes, the sorted nodes and the digests of their parents."""
    nodes = F.sort_array(F.collect_list(F.struct("position", "digest", *kept)))
    grouped = level.groupBy("tree", "n_nodes", F.floor(F.col("position") / SUBTREE).alias("block")).agg(nodes.alias("nodes"))
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("nodes") - 1) / FAN_OUT).cast("int")), lambda r: F.slice("nodes", r * FAN_OUT + 1, FAN_OUT))
    grouped = grouped.withColumn("runs", runs)
    return grouped.withColumn("parents", F.transform("runs", lambda run: F.sha2(joined(F.transform(run, lambda n: n["digest"])), 256)))


@dataclass
class Forest:
    """The stored levels of the trees, leaves first, and the root of each tree (tree, digest)."""

    levels: list[DataFrame]
    roots: DataFrame


def grow(leaves: DataFrame) -> Forest:
    """Trees over rows with tree, position, n_nodes and digest."""
    levels = [leaves]
    largest = leaves.agg(F.max("n_nodes")).first()[0] or 0
    while largest > 1:
        below = subtrees(levels[-1].where("n_nodes > 1"))
        # A tree with one run left ends with that run's parent.
        top = F.when(F.col("n_nodes") <= FAN_OUT, F.col("parents")[0]).otherwise(F.sha2(joined(F.col("parents")), 256))
        above = F.ceil(F.col("n_nodes") / SUBTREE).alias("n_nodes")
        levels.append(materialize(below.select("tree", F.col("block").alias("position"), above, top.alias("digest")), "manifest"))
        largest = -(-largest // SUBTREE)
    roots = None
    for level in levels:
        found = level.where("n_nodes = 1").select("tree", "digest")
        roots = found if roots is None else roots.union(found)
    return Forest(levels, roots)


def proofs(forest: Forest, above: DataFrame) -> DataFrame:
    """Every leaf with its digest, kept, proof (siblings by level) and what is ``above``.

    ``above`` has one row for each tree: tree, the proof of its root, and ``roots``, which is
    handed down.
    """
    above = above.select(F.col("tree").alias("t"), F.col("proof").alias("upper"), "roots")
    found = None
    for number in range(len(forest.levels) - 1, -1, -1):
        level, mine = forest.levels[number], [] if number else ["kept"]
        same = F.col("tree").eqNullSafe(F.col("t"))
        ended = level.where("n_nodes = 1").join(above, same).select("tree", "position", "digest", *mine, F.col("upper").alias("proof"), "roots")
        if found is None:
            found = ended
            continue
        parents = found.select(F.col("tree").alias("t"), F.col("position").alias("b"), F.col("proof").alias("upper"), "roots")
        whole = subtrees(level.where("n_nodes > 1"), *mine).join(parents, same & (F.col("block") == F.col("b")))
        found = siblings(whole, mine).union(ended)
    return found


def siblings(whole: DataFrame, kept: list[str]) -> DataFrame:
    """The nodes of whole subtrees, each with its siblings, those of its parent and what is above."""

    def beside(digests: Column, at: Column) -> Column:
        left, right = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.lit(SUBTREE))
        return F.struct(joined(left).alias("left"), joined(right).alias("right"))

    runs = F.transform("runs", lambda run, at: F.struct(run.alias("nodes"), beside(F.col("parents"), at).alias("beside")))
    by_run = whole.select("tree", "upper", "n_nodes", "roots", F.explode(runs).alias("run"))
    parent = F.when(F.col("n_nodes") > FAN_OUT, F.array("run.beside")).otherwise(F.array().cast(PROOF))
    by_run = by_run.select("tree", "roots", F.concat(parent, "upper").alias("upper"), F.col("run.nodes").alias("nodes"))
    digests = F.transform("nodes", lambda n: n["digest"])
    each = F.transform("nodes", lambda n, at: F.struct(n.alias("node"), beside(digests, at).alias("beside")))
    rows = by_run.select("tree", "roots", "upper", F.explode(each).alias("one"))
    return rows.select("tree", *(f"one.node.{c}" for c in ("position", "digest", *kept)), F.concat(F.array("one.beside"), "upper").alias("proof"), "roots")


def prove(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Merkle root of all rows and the proof of every row.

    ``leaves`` has tree (the group of a row, null allowed), digest and the columns of
    ``order``, by which rows follow each other in a group; equal ones follow by digest.
    Further columns are kept. Adds proof, subroot (the root of the row's group) and root,
    in place of columns with these names. The roots of groups are ordered by group, null
    first. A proof lists, from the leaf up, the digests ``left`` and ``right`` of the node
    among its siblings. Repeated rows are separate leaves, and no rows give no rows.
    """
    kept = [c for c in leaves.columns if c not in ("tree", "digest", "proof", "subroot", "root")]
    forest = grow(with_positions(leaves.select("tree", "digest", F.struct(*order).alias("key"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"))))
    groups = forest.roots.select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("key"), F.struct("tree").alias("kept"))
    top = grow(with_positions(groups))
    root = top.roots.select("tree", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("roots"))
    above = proofs(top, root).select("kept.tree", "proof", F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"))
    return proofs(forest, materialize(above, "manifest")).select("tree", "digest", "kept.*", "proof", "roots.*")


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(joined(F.transform(proof, lambda level: F.concat(level["left"], level["right"]))), 256)


def fold(digest: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's ``digest`` and its proof lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))
