"""Learned and corpus-wide results recomputed plainly: calibrated scores, verdicts, likelihoods, very long texts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from polytally.llm import quality_classifier as QC
from polytally.llm import quality_rules as QR
from polytally.llm.language_model import document_likelihood
from polytally.llm.words import SLICE_BYTES, slices, word_hashes
from llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(n, seed=5):
    pick = random.Random(seed)
    words = "the a of and to in river stone garden music window market quiet early under letter bridge".split()
    return [" ".join(pick.choice(words) + pick.choice(["", "", "", "s", "ly,", "#1"]) for _ in range(pick.randrange(30, 300))) for _ in range(n)]


# ------------------------------------------------------------------ quality score


def test_fit_and_calibration_equal_a_direct_solution(spark):
    random = np.random.default_rng(1)
    stats = random.normal(0, 1, (600, QC.N_STATISTICS))
    labels = ((stats[:, 0] ** 2 + stats[:, 1] > 1) ^ (random.random(600) < 0.1)).astype(float)
    rows = spark.createDataFrame([(i, s, y) for i, (s, y) in enumerate(zip(stats.tolist(), labels.tolist()))], "doc_id long, stats array<double>, label double")
    model = QC.fit(rows.repartition(5), F.col("doc_id") % 3 == 0)
    learned, calibrating = np.arange(600) % 3 != 0, np.arange(600) % 3 == 0
    x = model.features(stats[learned])
    ridge = QC.RIDGE * learned.sum() / QC.FEATURES * np.eye(x.shape[1])
    assert np.allclose(model.weights, np.linalg.solve(x.T @ x + ridge, x.T @ labels[learned]), atol=1e-6)
    # An isotonic fit is, at each score, the greatest of the least means of the runs that hold it.
    steps = np.rint(model.raw_scores(stats[calibrating]) * QC.STEPS)
    order = np.argsort(steps, kind="stable")
    steps, own = steps[order], labels[calibrating][order]
    ends = {s: (np.searchsorted(steps, s), np.searchsorted(steps, s, side="right")) for s in np.unique(steps)}
    for s in list(ends)[:: max(1, len(ends) // 20)]:
        want = max(min(own[a:b].mean() for _, b in ends.values() if b >= ends[s][1]) for a, _ in ends.values() if a <= ends[s][0])
        block = model.calibrated[np.argmin(np.abs(model.calibrated - want))]
        assert math.isclose(block, want, abs_tol=1e-9)
    assert (np.diff(model.calibrated) >= 0).all()


# ------------------------------------------------------------------ quality rules


def test_verdicts_follow_from_the_reported_rates(spark, corpus):
    texts = prose(120)
    texts += [" ".join(f"{w}{'#*$%&'[k % 5] * 3}" for k, w in enumerate(t.split())) for t in texts[:6]]
    rows = [(i, t, "en" if i % 3 else None, "a") for i, t in enumerate(texts + ODD_TEXTS)]
    got = QR.document_quality(spark, corpus(rows)).collect()
    languages = defaultdict(list)
    for r in got:
        if not r.base_failed:
            languages[r.lang].append(r)
    middle = lambda values: sorted(values)[math.ceil(len(values) / 2) - 1]
    root = lambda r: math.sqrt(min(r.word_chars / r.chars_per_token, QR.MOST_TOKENS))
    for own in languages.values():
        inside = {r.doc_id: True for r in own}
        for rate in QR.RATES:
            centre = middle([r[rate] for r in own])
            off = {r.doc_id: abs(r[rate] - centre) * root(r) for r in own}
            reach = QR.DEVIATIONS[rate] * max(QR.LEAST_DEVIATION[rate], middle(list(off.values())))
            inside = {i: ok and off[i] <= reach for i, ok in inside.items()}
        assert inside == {r.doc_id: r.kept for r in own}
    assert not any(r.kept for r in got if r.base_failed)
    assert {r.kept for r in got if r.doc_id in range(120, 126)} == {False}


def test_rates_match_a_plain_recount(spark, corpus):
    texts = [*prose(40), *prose(3, seed=6) * 2, *ODD_TEXTS, " ".join(prose(30, seed=7)), "z z z", "#1 \t caf\u00e9\n\u4e2d\u6587 \U0001f600"]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r for r in QR.document_quality(spark, corpus(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        tokens = [t for word in words for t in model.encode(word)]
        if not tokens:
            assert [got[i][rate] for rate in QR.RATES] == [None] * 3
            continue
        size = min(len(tokens), QR.ENTROPY_WINDOW)
        shares = []
        for start in np.linspace(0, len(tokens) - size, math.ceil(len(tokens) / size)).round().astype(int):
            counts = Counter(tokens[start : start + size]).values()
            shares.append(sum(n / size * math.log2(size / n) for n in counts) / max(1, math.log2(size)))
        want = [sum(map(len, words)) / len(tokens), sum(map(model.is_byte, tokens)) / len(tokens), sum(shares) / len(shares)]
        assert np.allclose([got[i][rate] for rate in QR.RATES], want, rtol=1e-12, atol=1e-12)


def test_words_that_texts_share_are_looked_up_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = QR.Pieces(file.read())
    asked, ids = [], pieces.memory.ids
    pieces.memory.ids = lambda words: asked.extend(words) or ids(words)
    texts = [text.encode() for text in prose(200)]
    assert len(QR.measure(texts, pieces)) == 200
    assert sorted(asked) == sorted({word for text in texts for word in text.split()})


# ------------------------------------------------------------------ likelihoods


def splits(text):
    """All ways to cut a text into parts."""
    if not text:
        yield []
    for k in range(1, len(text) + 1):
        for rest in splits(text[k:]):
            yield [text[:k], *rest]


def test_likelihood_sums_every_segmentation(spark, corpus):
    texts = ["ab Caf\u00e9 the", "the the river", "ab \u4e2d", "", None, "rivers ab"] * 3
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    words = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] for i, t in enumerate(texts)}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    used = Counter(p for i, own in words.items() if not held(i) for w in own for p in model.encode(w))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    ends = sum(not held(i) for i in words)
    size = sum(used[i] for i in ids) + ends + 0.5 * (len(ids) + 1)
    piece = {model.id_to_piece(i): (used[i] + 0.5) / size for i in ids if not model.is_byte(i)}
    byte = {int(model.id_to_piece(i)[3:5], 16): (used[i] + 0.5) / size for i in ids if model.is_byte(i)}
    part = lambda p: piece.get(p, 0.0) + (math.prod(byte[b] for b in p.encode()) if len(p) == 1 else 0.0)
    word = {w: sum(math.prod(map(part, s)) for s in splits("\u2581" + w)) for own in words.values() for w in own}
    got = {r.doc_id: r.score for r in document_likelihood(spark, corpus(list(enumerate(texts)))).collect()}
    for i, own in words.items():
        want = math.log10((ends + 0.5) / size) + sum(math.log10(word[w]) for w in own)
        assert math.isclose(got[i], want, rel_tol=1e-9)


# ------------------------------------------------------------------ very long texts


def test_texts_are_cut_between_words_only():
    pick = random.Random(1)
    text = " ".join(str(pick.randrange(10**9)) for _ in range(600_000)).encode() + b"\t" + b"x" * (SLICE_BYTES + 7) + b"\nend"
    parts = list(slices(text))
    assert len(text) > 2 * SLICE_BYTES and len(parts) > 2 and b"".join(parts) == text
    assert [w for part in parts for w in part.split()] == text.split()
    assert len(word_hashes(text)) == len(text.split())


def test_a_text_of_several_slices_is_measured_whole(spark, corpus):
    pick = random.Random(2)
    text = " ".join(str(pick.randrange(10**9)) for _ in range(500_000))
    row = QR.document_quality(spark, corpus([(1, text, "en", "a")])).first()
    assert len(text) > SLICE_BYTES and (row.n_words, row.word_chars, row.n_repeat_words) == (500_000, len(text) - 499_999, 0)
