"""Fill-in-the-middle outputs against a plain rebuild over code points."""

from __future__ import annotations

import hashlib
import random

import pytest

from polytally.llm import fill_in_middle as FIM
from llm.conftest import ODD_TEXTS


def plainly(doc_id, text):
    """The same rules with ordinary string slices: form, sizes and output."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_outputs_equal_plain_slices_and_give_the_text_back(spark, corpus):
    pick = random.Random(3)
    texts = [*ODD_TEXTS, "holds <P> itself", "<M>", "<<P", "ends <", "S>"]
    texts += ["".join(pick.choice("ab <>PSM\n\u00e9\u4e2d\U0001f600") for _ in range(pick.randrange(60))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (9, "same id"), (9, "same id")]
    want, sha = [], lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, t in rows:
        n, form, prefix, middle, output = plainly(i, t or "")
        want.append((i, n, form, prefix, middle, sha(output), sha(t or "")))
    folder = corpus(rows)
    got = FIM.infilled_documents(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    outputs = FIM.with_infilling(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "output")
    assert sorted(map(tuple, outputs.collect()), key=repr) == sorted(((i, plainly(i, t or "")[4]) for i, t in rows), key=repr)


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_cuts_fall_between_characters_across_chunks(monkeypatch, form):
    monkeypatch.setattr(FIM, "CHUNK", 5)
    text = "\u00e9a\U0001f600\u4e2d<b" * 4
    raw = text.encode()
    counts = FIM.characters(raw)
    assert counts.sum() == len(text)
    for k in range(len(text) + 1):
        assert raw[: FIM.place(raw, counts, k)].decode() == text[:k]
        parts = FIM.whole(raw).split(FIM.place(raw, counts, k // 2), FIM.place(raw, counts, k))
        output = FIM.joined(FIM.arranged(parts, form))
        assert FIM.joined(FIM.restored(output, form)) == raw


def test_own_columns_stay_and_no_rows_give_none(spark):
    rows = spark.createDataFrame([(1, "some text", "mine", 5)], "doc_id long, text string, key string, n long")
    got = FIM.with_infilling(rows).first()
    assert (got.text, got.key, got.n) == ("some text", "mine", 9)
    assert FIM.with_infilling(rows.limit(0)).count() == 0
