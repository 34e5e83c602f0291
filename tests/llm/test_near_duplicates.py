"""Near-duplicate groups against all pairs of a small corpus."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from polytally.llm import near_duplicates as N
from llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_with_copies():
    pick = random.Random(11)
    vocabulary = [f"word{k}" for k in range(300)]
    rows = [(i, t, "en", "a") for i, t in enumerate(ODD_TEXTS)]
    rows += [(8, "Word", "en", "a"), (9, "two words", "en", "a"), (10, "TWO\twords", "en", "a")]
    passage = [pick.choice(vocabulary) for _ in range(60)]
    for family in range(8):
        words = [pick.choice(vocabulary) for _ in range(pick.randrange(20, 150))] + passage
        for copy in range(30 if family == 0 else 6):
            for _ in range(pick.randrange(0, 4)):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            rows.append((100 + 50 * copy + family, " ".join(words), "en", "a"))
    return rows + [rows[-1], (None, rows[-1][1], None, None), (None, "", None, None), (12, rows[-20][1] + " end", None, None)]


def expected(rows, width, percent):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall((text or "").lower() if (text or "").isascii() else text)
        k = min(width, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = lambda g: [r[0] for r, h in zip(rows, group) if h == g and r[0] is not None]
    return [(r[0], len(s), min(ids(g), default=None)) for r, s, g in zip(rows, sets, group)]


@pytest.mark.parametrize("family_bytes,least_met", [(N.FAMILY_BYTES, 10**6), (20_000, 3), (N.FAMILY_BYTES, 25)])
def test_groups_match_all_pairs(spark, corpus, monkeypatch, family_bytes, least_met):
    monkeypatch.setattr(N, "FAMILY_BYTES", family_bytes)
    monkeypatch.setattr(N, "LEAST_MET", least_met)
    rows = rows_with_copies()
    got = [tuple(r) for r in N.document_groups(spark, corpus(rows)).collect()]
    want = expected(rows, 4, 85)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len({c for _, _, c in want}) < len(rows) - 30


@pytest.mark.parametrize("seed", range(5))
def test_derived_answers_lose_no_link(seed):
    random = np.random.default_rng(seed)
    base = np.arange(100, dtype=np.uint64)
    sets = []
    for _ in range(120):
        own = base.copy()
        own[random.integers(0, 100, random.integers(0, 18))] += np.uint64(1000 * random.integers(1, 5))
        sets.append(np.unique(own[: random.integers(70, 101)]))
    sets.sort(key=len)
    group = N.links(sets, np.array([len(s) for s in sets]), 85)
    want = list(range(120))
    for a in range(120):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                want = [want[b] if g == want[a] else g for g in want]
    same = lambda g: {frozenset(np.flatnonzero(np.array(g) == k).tolist()) for k in set(list(g))}
    assert same(group) == same(want)


def test_no_documents_give_no_rows(spark, corpus):
    assert N.document_groups(spark, corpus([])).count() == 0
