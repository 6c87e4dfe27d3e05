"""Duplicate operators against plain-Python readings of their definitions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import line_dedup, repeats, set_join
from ledgerline.llm.components import connected_components

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    got = {(r.node, r.component) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 1) for i in range(1, 41)} | {(i, 100) for i in range(100, 130)}


def test_similar_documents_equal_all_pairs(spark, documents, rows):
    sets = []
    for _, text in rows:
        w = words((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = defaultdict(list)
    for (doc_id, _), g in zip(rows, group):
        smallest[g] += [] if doc_id is None else [doc_id]
    want = Counter((d, len(s), min(smallest[g], default=None)) for (d, _), s, g in zip(rows, sets, group))
    assert Counter(tuple(r)[:3] for r in set_join.join_similar(documents).collect()) == want
    assert set_join.join_similar(documents.limit(0)).count() == 0
    kept = set_join.keep_one_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} >= {1, 5, 6, 7, 15} and kept.where("doc_id in (2, 3)").count() == 0


def test_shared_lines_stay_in_the_largest_document(documents, rows):
    held = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            held[line.strip(SPACE).translate(LOWER)].add(doc_id or -1)
    want = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(LOWER) for line in lines]
        kept = [line for line, k in zip(lines, keys) if len(k) < 20 or len(held[k]) < 3 or max(held[k]) == (doc_id or -1)]
        want[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.drop_shared_lines(documents)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == want
    assert line_dedup.drop_shared_lines(documents.limit(0)).count() == 0


def test_repeated_windows_stay_where_they_start_first(documents, rows):
    distinct = sorted({(doc_id or -1, text or "") for doc_id, text in rows})
    first = {}
    for doc_id, text in distinct:
        w = words(text)
        for i in range(len(w) - 19):
            first.setdefault(tuple(w[i:i + 20]), (doc_id, i))
    want = Counter()
    for doc_id, text in rows:
        w = words(text)
        gone = {k for i in range(len(w) - 19) if first[tuple(w[i:i + 20])] != (doc_id or -1, i) for k in range(i, i + 20)}
        want[doc_id, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)] += 1
    got = repeats.remove_repeats(documents)
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()) == want
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_passages_whose_hashes_agree_in_half_their_bits_both_stay(spark):
    # Texts made up for the test: 20 words with one beginning, whose hashes have the same upper 32 bits.
    texts = [f"all parts below stay under clause number 9627 item {k} of the list is kept as it was written here" for k in (14779, 185483)]
    got = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text, r.n_removed) for r in got} == {(0, texts[0], 0), (1, texts[1], 0)}


def test_texts_that_share_rare_phrases_form_no_candidate_groups(spark):
    # Phrases made up at random: each is in 20 of the texts, and no two texts are alike.
    chance = random.Random(4)
    phrases = [" ".join(f"w{chance.randrange(50000)}" for _ in range(12)) for _ in range(600)]
    deck = [p for p in range(600) for _ in range(20)]
    chance.shuffle(deck)
    texts = [(i, " ".join(phrases[p] for p in deck[i * 12:i * 12 + 12])) for i in range(1000)]
    near = [(2000 + i, text.replace(text.split()[9], "changed", 1)) for i, text in texts[:50]]
    frame = spark.createDataFrame(texts + near, "doc_id long, text string").repartition(4)
    links = set_join.candidate_links(frame, np.zeros(0, np.uint64), 4, 85)
    assert links.distinct().count() == 50
    groups = {r.doc_id: r.component_id for r in set_join.join_similar(frame).collect()}
    assert groups == {i: i for i, _ in texts} | {2000 + i: i for i in range(50)}


def test_long_texts_have_exact_set_sizes():
    words_ = [f"{i:x}" for i in range(1_500_000)]
    _, counts = set_join.gram_sets(pa.array(["a b", " ".join(words_), "", "a b c d a b c d a"]), 4)
    assert counts.tolist() == [1, 1_499_997, 0, 4]


def test_suffixes_with_one_frequent_prefix_are_dealt_to_all_groups(spark, monkeypatch):
    # Made-up notices that all begin alike; the first 40 are there twice.
    start = "this page was last changed by one of our authors on day"
    texts = [f"{start} {k} of the year when {k * 7} readers had seen it at least {k % 5} times or more" for k in range(3000)]
    texts += [f"note {k} {t}" for k, t in enumerate(texts[:40])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeats, "LEAST_FREQUENT", 20)
    prepared = frame.select(F.col("doc_id").alias("doc"), F.lit(0).alias("version"), "text")
    frequent = repeats.frequent_prefixes(prepared, 20, 4)
    assert 0 < len(frequent) <= 64
    numbers = np.arange(3000)
    found, windows, _ = repeats.suffixes(pa.array(texts[:3000]), numbers, numbers * 0, 20)
    _, together = repeats.deal(found, windows, frequent[:0], 4)
    dealt, apart = repeats.deal(found, windows, frequent, 4)
    assert dealt["windows"].sum() == len(windows) == found["windows"].sum()
    assert np.bincount(apart, minlength=4).max() < 0.4 * len(apart) and np.bincount(together).max() > 0.4 * len(together)
    first = {}
    for doc, text in enumerate(texts):
        w = words(text)
        for i in range(len(w) - 19):
            first.setdefault(tuple(w[i:i + 20]), (doc, i))
    want = {}
    for doc, text in enumerate(texts):
        w = words(text)
        want[doc] = len({k for i in range(len(w) - 19) if first[tuple(w[i:i + 20])] != (doc, i) for k in range(i, i + 20)})
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(frame).collect()} == want and sum(v > 0 for v in want.values()) == 40
