"""Learned operators on held-out rows, nearest neighbours against brute force, and licences."""

import math
import random
import textwrap
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import licences, line_labels, neighbours, quality_model
from ledgerline.llm.licence_texts import KNOWN_TEXTS


def test_quality_scores_separate_held_out_documents(spark, data_dir, documents):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = quality_model.fit(table, labels)
    held = quality_model.score(table, model).join(labels, "doc_id").where(quality_model.held_out(F.col("doc_id"))).collect()
    assert len(held) > 50 and np.mean([(r.score >= 0.5) == bool(r.quality) for r in held]) > 0.95
    scores = quality_model.score(documents, model).collect()
    assert len(scores) == documents.count() and all(0 <= r.score <= 1 for r in scores)
    nothing = quality_model.fit(documents, labels.limit(0))
    assert {r.score for r in quality_model.score(documents, nothing).collect()} == {0.5}


def test_pairwise_sum_equals_all_pairs():
    random_state = np.random.default_rng(1)
    model = quality_model.FactorisationMachine(0.1, random_state.normal(size=9).astype("f4"), random_state.normal(size=(9, 3)).astype("f4"))
    numbers, values = np.array([1, 4, 7]), np.array([0.5, 1.0, 2.0], "f4")
    pairs = sum(model.vectors[numbers[i]] @ model.vectors[numbers[j]] * values[i] * values[j] for i in range(3) for j in range(i))
    assert math.isclose(model.margin(numbers, values, np.array([3]))[0][0], 0.1 + model.weights[numbers] @ values + pairs, rel_tol=1e-5)


def test_viterbi_finds_the_best_of_all_labellings():
    random_state = np.random.default_rng(2)
    field = line_labels.LineField(random_state.normal(size=(2, 5)), random_state.normal(size=(2, 2)))
    document, features = np.repeat([0, 1, 2], [4, 1, 6]), random_state.integers(0, 5, (11, 2))
    got = field.decode(line_labels.Lines(document, np.ones(11), features))
    for d in range(3):
        rows = np.flatnonzero(document == d)

        def total(labels):
            return sum(field.emission[y, features[r]].sum() for y, r in zip(labels, rows)) + sum(field.transition[a, b] for a, b in zip(labels, labels[1:]))

        best = max(([int(c) for c in f"{k:0{len(rows)}b}"] for k in range(2 ** len(rows))), key=total)
        assert got[rows].tolist() == best


def test_line_quality_keeps_good_documents(spark, data_dir, documents):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    described = line_labels.describe(table)
    field = line_labels.fit(described, labels)
    judged = line_labels.judge(described, field).join(labels, "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept == bool(r.quality) for r in judged]) > 0.95
    odd = {r.doc_id: r for r in line_labels.judge(line_labels.describe(documents), field).collect()}
    assert line_labels.judge(line_labels.describe(documents.limit(0)), line_labels.fit(described, labels.limit(0))).count() == 0
    assert odd[5].n_words == 0 and odd[5].base_failed and not odd[5].kept
    assert (odd[11].n_words, odd[11].n_dup_lines, odd[11].n_repeat_words) == (360, 29, 360)
    assert odd[12].n_symbols == 7


@pytest.mark.parametrize("limits", [{}, {"sample": 256, "cell_rows": 100}], ids=["cut once", "cut again"])
def test_nearest_vectors_against_brute_force(spark, limits):
    random.seed(3)
    vectors = [(i, [random.gauss(0, 1) + 3 * (i % 7 == k) for k in range(8)]) for i in range(1500)]
    vectors += [(k, [1.0] * 8) for k in range(2000, 2300)]
    odd = [(3000, None), (3001, [0.0] * 8), (3002, [math.nan] * 8), (3003, [None] * 8), (None, [1.0] * 8), (1, vectors[1][1])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit(1))
    got = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 50 = 0"), **limits).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    ids, matrix = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    found = total = 0
    for query in ids[ids % 50 == 0]:
        near = np.round(matrix @ matrix[ids == query][0], 12)
        near[ids == query] = -2
        want = ids[np.lexsort((ids, -near))[:5]].tolist()
        found, total = found + len(set(want) & set(got[query].values())), total + 5
        if query >= 2000:
            assert [got[query][k] for k in range(1, 6)] == want
    assert found / total >= 0.9
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_licences_in_other_spelling_and_inside_documents(spark, documents):
    mit = KNOWN_TEXTS["MIT"][0]
    rows = [(1, "The MIT Licence\n\nCopyright (c) 2001 A. Person\n\n" + mit.replace("sublicense", "sub-license").upper()), (2, "Some code.\n\nreleased under the MIT licence\n"),
            (3, mit[:-90]), (4, None), (5, "Copyright (c) 2001 A. Person\n" + KNOWN_TEXTS["ISC"][0].replace("that the above copyright", "that the above\ncopyright"))]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][0] == "MIT" and got[2] == (None, ["MIT"]) and got[3] == (None, []) and got[4] == (None, []) and got[5][0] == "ISC"
    assert licences.scan(documents).count() == documents.count()


def test_long_licences_file_headers_and_texts_inside_documents(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    full = {name: (Path(licences.__file__).parent / "licence_files" / f"{name}.txt").read_text() for name in names}
    rows = [(k, full[name]) for k, name in enumerate(names)]
    # The same paragraphs in lines of another width.
    rows += [(10 + k, "\n\n".join(textwrap.fill(p, 61) if "Copyright (" not in p else p for p in full[name].split("\n\n"))) for k, name in enumerate(names)]
    # Source files made up for the test.
    header = full["Apache-2.0"][full["Apache-2.0"].index("   Licensed under the Apache"):]
    gnu = full["GPL-3.0"][full["GPL-3.0"].index("    This program is free software: you"):].split("\n\n")[0]
    rows += [(20, "# Copyright 2001 A. Person\n#\n" + "".join(f"# {line}\n" for line in header.splitlines()) + "\nimport os\n"),
             (21, "/*\n" + "".join(f" * {line}\n" for line in gnu.splitlines()) + " */\nint x;\n"),
             (22, "About this tool.\n\n" + KNOWN_TEXTS["MIT"][0] + "\nThanks to all.\n"),
             (23, "Terms:\n" + KNOWN_TEXTS["BSD-3-Clause"][0].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ") + "\nEnd of file.\n"),
             (24, "The Apache License and the GNU General Public License are licences.")]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, name in enumerate(names):
        assert got[k] == got[10 + k] == (name, [name])
    assert [got[k] for k in range(20, 25)] == [(None, ["Apache-2.0"]), (None, ["GPL-3.0"]), (None, ["MIT"]), (None, ["BSD-3-Clause"]), (None, [])]
