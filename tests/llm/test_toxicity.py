"""Toxicity scores: pairwise effects, held-out accuracy and odd input. Sentences are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from polytally.llm import toxicity as X
from llm.conftest import ODD_TEXTS


def labelled(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pairs_decide_where_single_terms_cannot():
    # An insult counts against a group, praise against a thing: no word tells alone.
    random = np.random.default_rng(0)
    word, target = random.integers(0, 2, 3000), random.integers(0, 2, 3000)
    x = np.zeros((3000, 10), np.float32)
    x[np.arange(3000), word], x[np.arange(3000), 2 + target] = 1, 1
    x[:, 4:] = random.random((3000, 6)) < 0.5
    labels = (word == target).astype(float)
    machine = X.Machine(np.arange(10, dtype=np.int32), np.zeros(0), np.zeros((0, X.FACTORS)), 0.0)
    machine.fit(x[:2000], labels[:2000], seed=1)
    assert ((machine.scores(x[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    assert np.abs(machine.weights[:4]).max() < 3


def test_pair_sums_equal_a_loop_over_pairs():
    random = np.random.default_rng(2)
    machine = X.Machine(np.arange(6, dtype=np.int32), random.normal(0, 1, 6), random.normal(0, 1, (6, X.FACTORS)), 0.3)
    x = (random.random((5, 6)) < 0.6).astype(np.float32)
    for row, score in zip(x, machine.scores(x)):
        on = np.flatnonzero(row)
        total = 0.3 + machine.weights[on].sum() + sum(machine.factors[a] @ machine.factors[b] for a in on for b in on if a < b)
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = X.toxicity_of_documents(spark, folder)
    rows = got.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    toxic, clean = ([r.predicted for r in held if r.toxic == t] for t in (1, 0))
    assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_one_insult_in_a_long_text_is_enough(spark, corpus):
    pick = random.Random(6)
    words = ["".join(pick.choice("ba de fi go lu ma ne".split()) for _ in range(3)) for _ in range(300)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    rows = [(i, prose(60) + (" you utter Blockhead! " if i % 3 == 0 else " ") + prose(60)) for i in range(300)]
    rows += [(1000, prose(20_000) + " BLOCKHEAD, " + prose(20_000)), (1001, prose(40_000)), (300, rows[0][1]), (None, rows[0][1])]
    rows += [(2000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    folder = labelled(spark, corpus(rows), [(i, None, int(i % 3 == 0)) for i in range(300)] + [(None, 1, 1), (5, 1, None), (6, 0, 1)])
    got = X.toxicity_of_documents(spark, folder).collect()
    assert len(got) == len(rows)
    scores = {r.doc_id: r.predicted for r in got}
    assert scores[1000] == scores[300] == scores[None] == 1 and scores[1001] == 0
    assert all(scores[i] == (i % 3 == 0) for i in range(300))
    assert all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_without_labels_all_scores_are_even(spark, corpus, rows):
    got = X.toxicity_of_documents(spark, labelled(spark, corpus(rows), [])).collect()
    assert [r.score for r in got] == [0.5] * len(rows)
