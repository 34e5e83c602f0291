"""Quality measures, learned scores, likelihoods and vector search against plain recounts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from polytally.llm.language_model import Lattice, document_likelihood
from polytally.llm.quality_classifier import isotonic, scored_documents
from polytally.llm.quality_rules import document_quality
from polytally.llm import vector_search
from polytally.llm.vector_search import nearest_embeddings
from llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of_prose(n=60):
    pick = random.Random(5)
    words = "the a of and to in river stone garden music window market quiet early under letter".split()
    rows = [(i, t, None, None) for i, t in enumerate(ODD_TEXTS)]
    for i in range(20, 20 + n):
        text = " ".join(pick.choice(words) for _ in range(pick.randrange(5, 200)))
        rows.append((i, text + "\nsame line #1\n same line #1\nsame line #1\n\n", "en", "a"))
    return rows + [rows[-1], (None, "the river | $5", "en", None), (21, "the Garden 中文", None, None)]


def test_counts_match_a_plain_recount(spark, corpus):
    rows = rows_of_prose()
    want = []
    for i, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = sum(c in "#*$%&|<>" for c in text)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.append((i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed))
    got = document_quality(spark, corpus(rows)).collect()
    assert sorted((tuple(r)[:7] for r in got), key=repr) == sorted(want, key=repr)
    assert not any(r.kept and r.base_failed for r in got)
    assert sum(r.kept for r in got) > 0.9 * sum(not r.base_failed for r in got) > 0


def test_symbols_in_every_word_are_rejected(spark, corpus):
    rows = rows_of_prose(80)
    noisy = " ".join(f"{w}{'#*$%&'[k % 5] * 3}" for k, w in enumerate(rows[40][1].split() * 3))
    got = document_quality(spark, corpus([*rows, (500, noisy + " tail", "en", "a")])).where("doc_id = 500").first()
    assert not got.base_failed and not got.kept


def test_long_clean_texts_are_kept(spark, corpus):
    pick = random.Random(8)
    syllables = "ba de fi go lu ma ne pi ro su ta ve".split()
    words = ["".join(pick.choice(syllables) for _ in range(pick.randrange(1, 5))) for _ in range(5000)]
    often = [1 / (k + 10) for k in range(len(words))]
    lengths = [pick.randrange(80, 800) for _ in range(150)] + [5000, 20_000]
    rows = [(i, " ".join(pick.choices(words, often, k=n)), "en", "a") for i, n in enumerate(lengths)]
    got = {r.n_words: r for r in document_quality(spark, corpus(rows)).collect()}
    assert not got[5000].base_failed and not got[20_000].base_failed
    assert got[5000].kept and got[20_000].kept


def test_isotonic_fit_averages_violators():
    at, values = isotonic(np.array([0.0, 1, 2, 3]), np.array([0.0, 1, 0, 1]), np.array([1, 1, 1, 2]))
    assert at.tolist() == [0, 1.5, 3] and values.tolist() == [0, 0.5, 1]


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = scored_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = got.join(labels, "doc_id").where("held_out").collect()
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_scores_without_labels_are_even(spark, corpus):
    folder = corpus(rows_of_prose(3))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert {r.score for r in scored_documents(spark, folder).collect()} == {0.5}


def test_lattice_sums_all_segmentations():
    lattice = Lattice({"▁": 3, "a": 4, "b": 2, "ab": 5, "▁a": 1}, [1] * 256, 2)
    p = {piece: math.exp(w) for piece, w in lattice.pieces.items()}
    byte = {c: math.exp(sum(lattice.bytes[b] for b in c.encode())) for c in "▁ab"}
    one = {c: p[c] + byte[c] for c in "▁ab"}
    want = one["▁"] * one["a"] * one["b"] + one["▁"] * p["ab"] + p["▁a"] * one["b"]
    assert math.isclose(math.exp(lattice.word(b"ab")), want)


def test_likelihoods_match_a_plain_recount(spark, corpus):
    rows = rows_of_prose()
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1
    tokens = lambda text: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter(t for i, text, *_ in rows if not held(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    want = []
    for i, text, *_ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        want.append((i, held(i), len(own), sum(counts[t] > 0 for t in own), n, round(base, 6)))
    got = document_likelihood(spark, corpus(rows)).collect()
    assert sorted(((*tuple(r)[:5], round(r.base_score, 6)) for r in got), key=repr) == sorted(want, key=repr)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_search_is_exact(spark, scratch):
    random = np.random.default_rng(2)
    vectors = random.normal(0, 0.2, (400, 12)).round(2).tolist()
    vectors[51], vectors[52], vectors[53] = vectors[50], None, [math.nan] * 12
    vectors[54], vectors[100] = [None, *vectors[54][1:]], [math.inf] * 12
    vectors[55] = [1e9] * 12
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(None, vectors[0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    frame.repartition(4).write.parquet(f"{scratch}/embeddings.parquet")
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, nearest_embeddings(spark, scratch).collect())) == sorted(want)


def whole_vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(3)


def test_blocks_of_queries_are_searched_one_after_another(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 7)
    random = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(random.integers(-90, 90, (150, 24)).astype(float))}
    rows = whole_vectors(spark, list(vectors.items()))
    got = vector_search.top_k(rows.where("vec_id % 3 = 0"), rows, k=4)
    want = []
    for q in range(0, 150, 3):
        scores = sorted((-sum(int(a * b) for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:4]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_essential_terms_follow_the_bounds():
    reach = np.array([9.0, 5.0, 2.0, 1.0])
    assert [vector_search.essential_terms(reach, needed) for needed in (-1, 0.5, 2, 4, 8.5, 20)] == [4, 4, 3, 2, 1, 0]


def test_scores_beyond_64_bits_name_their_vectors(spark):
    rows = whole_vectors(spark, [(1, [2.0**40] * 2), (2, [2.0**40] * 2), (3, [1.0, 1.0])])
    with pytest.raises(PySparkException, match="vectors 1 and 2"):
        vector_search.top_k(rows.where("vec_id = 1"), rows).collect()


def test_no_vectors_find_nothing(spark, scratch):
    spark.createDataFrame([(None, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    assert nearest_embeddings(spark, scratch).collect() == []


@pytest.mark.parametrize("job", [document_quality, document_likelihood])
def test_no_documents_give_no_rows(spark, corpus, job):
    assert job(spark, corpus([])).count() == 0
