"""Token counts against the tokenizers library; manifest and prefix trie against plain Python."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import manifest, token_counts
from ledgerline.llm.packing import read_definition
from ledgerline.llm.prefix_trie import prefix_trie
from ledgerline.llm.token_ids import PieceEncoder

# Characters that tokenizers treat in special ways, for texts made up at random.
POOLS = ["abcdefghij ABC\n\t'", "İıΣσςßéÀ́̈ \x1c\x1f\x85 　", "0123 $$$<|>_-", "漢字かな한글 العربية 😀👍🏽", "'s're'll don't"]
SPECIAL = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


def random_texts(number):
    chance = random.Random(5)
    texts = ["".join(chance.choice(chance.choice(POOLS)) for _ in range(chance.randint(0, 25))) for _ in range(number)]
    return ["".join(chr(chance.randint(0, 0x2FFF)) for _ in range(12)) if i % 9 == 0 else t for i, t in enumerate(texts)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(tokenizer_dir, name):
    definition = read_definition(tokenizer_dir, name)
    library = Tokenizer.from_str(definition)
    texts = [t + SPECIAL[i % 3] * (i % 5 == 0) + t[:3] for i, t in enumerate(random_texts(20000))]
    # A small memory, so that pieces are forgotten and met again.
    got = token_counts.TokenCounter(definition, remembered=500).count(pa.array(texts, pa.large_string()))
    assert got.tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_ids_of_random_unicode_equal_the_library(tokenizer_dir):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        definition = read_definition(tokenizer_dir, name)
        library = Tokenizer.from_str(definition)
        library.encode_special_tokens = True
        texts = random_texts(50000)
        ids, counts = PieceEncoder(definition).encode(pa.array(texts, pa.large_string()))
        want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_every_row_is_counted(documents, rows, tokenizer_dir):
    definition = read_definition(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    counts = token_counts.count_tokens(documents, definition, limit=100)
    want = [(d, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t in rows]
    assert sorted(map(str, counts.collect())) == sorted(f"Row(doc_id={d}, n_bytes={b}, n_tokens={n}, over_limit={n > 100})" for d, b, n in want)
    assert token_counts.count_tokens(documents.limit(0), definition).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests, at):
    """Siblings by level of one node, and the root."""
    beside = []
    while len(digests) > 1:
        start = at // 16 * 16
        beside.append(("".join(digests[start:at]), "".join(digests[at + 1:start + 16])))
        digests, at = [sha(*digests[i:i + 16]) for i in range(0, len(digests), 16)], at // 16
    return beside, digests[0]


def test_proofs_equal_whole_trees(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 300, "z": 4200}
    leaves = [(group, k, sha(f"{group} {k // 2}")) for group, n in sizes.items() for k in range(n)] + [("a", 3, sha("a 1"))] * 2
    frame = spark.createDataFrame(leaves, "tree string, id long, digest string").withColumn("position", F.lit("kept")).repartition(5)
    proven = manifest.prove(frame, ["id"])
    got = proven.withColumns({"ends": manifest.fold("digest", "proof"), "all": manifest.proof_digest("proof")}).collect()
    trees = defaultdict(list)
    for group, k, digest in sorted(leaves, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        trees[group].append((k, digest))
    subroots = [climb([d for _, d in t], 0)[1] for t in trees.values()]
    want = []
    for number, (group, tree) in enumerate(trees.items()):
        above, root = climb(subroots, number)
        for at, (k, digest) in enumerate(tree):
            proof = climb([d for _, d in tree], at)[0] + above
            want.append((group, k, digest, [tuple(p) for p in proof], subroots[number], root, sha(*(x for p in proof for x in p))))
    assert sorted(((r.tree, r.id, r.digest, [tuple(p) for p in r.proof], r.subroot, r.root, r.all) for r in got), key=str) == sorted(want, key=str)
    assert all(r.ends == r.root and r.position == "kept" for r in got)
    assert manifest.prove(frame.limit(0), ["id"]).count() == 0


def test_fields_of_a_digest_cannot_run_together(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("é", "")], "x string, y string")
    got = [r[0] for r in rows.select(manifest.digest_of("x", "y")).collect()]
    assert got[0] == sha("1:a", "2:bc") and got[4] == sha("2:é", "0:") and len(set(got)) == 5


@pytest.mark.parametrize("shard_turns", [7, 1 << 20])
def test_prefix_trie_equals_all_prefixes(spark, shard_turns):
    # Chat turns made up for the test: few different ones, so that conversations share beginnings.
    chance = random.Random(2)
    turns = [(c, None if t == 0 else t, chance.choice(["user", None]), chance.choice(["hi", "é", None])) for c in range(200) for t in range(c % 9)]
    turns += [(c, t, "user", "same") for c in range(300, 420) for t in range(4)] + [(500, t, "user", str(t)) for t in range(400)] + [(500, 3, "user", "3")]
    everyone = [(c,) for c in [*range(200), 900]]
    talks = {c: [] for c, in everyone}
    for c, t, role, text in sorted(turns, key=lambda r: (r[0], r[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(c)
            children[tuple(talk[:depth - 1])] |= {tuple(talk[:depth])} if depth else set()
    leaves, saved, want = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        want.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node], sha(ends)))
    frame = spark.createDataFrame(turns + [(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string").withColumn("path", F.lit(1))
    trie = prefix_trie(frame, spark.createDataFrame(everyone, "conv_id long"), shard_turns)
    assert sorted(map(tuple, trie.collect()), key=str) == sorted(want, key=str)
    assert prefix_trie(frame.limit(0)).count() == 0
