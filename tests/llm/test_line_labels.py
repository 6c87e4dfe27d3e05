"""Counts behind the line verdict against plain Python, and template lines inside good texts."""

import random
import re
from collections import Counter

import numpy as np

from ledgerline.llm import line_labels


def counts(text):
    lines = [re.findall(r"[^\x20\x09-\x0D]+", line) for line in text.split("\n")]
    words = [w for line in lines for w in line]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
    seen, copies = set(), 0
    for line, found in zip(text.split("\n"), lines):
        copies += bool(found) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), copies, len(repeated)


def test_counts_equal_plain_python(documents, rows):
    described = line_labels.describe(documents)
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in described.collect())
    assert got == Counter((d, *counts(t or "")) for d, t in rows)


def test_template_lines_are_boilerplate_inside_good_texts(spark):
    # Pages made up at random: good ones share a footer, poor ones are strings of symbols.
    chance = random.Random(6)
    footer = "Read more stories like this one on our pages every day."

    def line(good):
        words = [f"{'word' if good else '$#'}{chance.randrange(9999)}" for _ in range(14)]
        return " ".join(words) + "."

    pages = [(i, "\n".join([*(line(i % 4) for _ in range(8)), footer] if i % 4 else [line(False) for _ in range(8)])) for i in range(400)]
    # Copies of one page have all lines in common, which doesn't make them templates.
    pages += [(400 + k, pages[1][1].replace("0", str(k))) for k in range(1, 6)]
    documents = spark.createDataFrame(pages, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    described = line_labels.describe(documents)
    judged = line_labels.judge(described, line_labels.fit(described, labels)).collect()
    assert np.mean([r.kept == bool(r.doc_id % 4 or r.doc_id >= 400) for r in judged]) == 1
    assert np.mean([r.boilerplate == [8] for r in judged if r.kept]) > 0.98
