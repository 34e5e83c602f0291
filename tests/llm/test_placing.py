"""Sharding, mixing and packing: every row placed once, against plain recounts."""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from polytally.llm.mixing import fill_budget, mixed_documents
from polytally.llm.packing import packed_documents
from polytally.llm.sharding import permuted, shard_documents
from polytally.llm.vocabularies import WordIds, vocabulary
from llm.conftest import ODD_TEXTS


def odd_rows():
    texts = ODD_TEXTS + ["some words to fill a page " * k for k in range(1, 60)]
    rows = [(i, t, "en", (None, "a", "b", "￿", "\U00010000")[i % 5]) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "no id", None, None), (None, "no id", None, None), (7, "other text", None, "a")]


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000])
def test_permutation_reaches_every_place_once(spark, n):
    places = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, 7)).collect()]
    assert sorted(places) == list(range(n))
    assert n < 10 or places != sorted(places)


def test_shards_hold_every_row_in_equal_numbers(spark, corpus):
    rows = odd_rows()
    folder = corpus(rows)
    got = shard_documents(spark, folder).collect()
    assert len(got) == len(rows)
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in data)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(16)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, shard_documents(spark, folder).collect()), key=repr)


def test_budget_is_met_to_the_word():
    random = np.random.default_rng(1)
    lengths = np.unique(random.integers(0, 3000, 400))
    counts = random.integers(1, 5, len(lengths))
    total = int((lengths * counts).sum())
    for budget in (0, 1000, total // 3, total // 2 + 1, total - 1, total, total + 5):
        taken = fill_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        if budget < total - 1:
            assert (taken * lengths).sum() == budget


def expected_targets(rows):
    size = Counter()
    for _, text, _, source in rows:
        size[source] += len((text or "").encode().split())
    names = sorted((s for s in size if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in size)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(size.values()), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit >= 2 * size[s]}
        for s in full or free:
            target[s] = 2.0 * size[s] if full else weight[s] * unit
            left -= target[s]
        free -= full or free
    return size, target


def test_mix_comes_near_each_target(spark, corpus):
    rows = odd_rows()
    got = mixed_documents(spark, corpus(rows)).collect()
    size, target = expected_targets(rows)
    assert Counter((r.doc_id, r.size, r.source) for r in got) == Counter((i, len((t or "").encode().split()), s) for i, t, _, s in rows)
    taken = Counter()
    for r in got:
        assert r.source_size == size[r.source] and abs(r.target - target[r.source]) < 1e-6 * (1 + r.target)
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 60 for s in size)


def test_pieces_give_back_the_tokens(spark, corpus):
    from tokenizers import Tokenizer

    rows = odd_rows()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packed_documents(spark, corpus(rows)).collect()
    want = Counter()
    ids_of = {}
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        ids_of[i, len(ids)] = ids
        want[i, len(ids)] += len(ids)
    found = Counter()
    for r in got:
        ids = ids_of[r.doc_id, r.doc_tokens][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) and len(ids) == r.length
        found[r.doc_id, r.doc_tokens] += r.length
    assert found == want
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    at = 0
    for sequence, offset, length in places:
        assert sequence * 4096 + offset == at and offset + length <= 4096
        at += length


def test_added_tokens_get_their_own_ids():
    from tokenizers import Tokenizer

    content = vocabulary(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_str(content.decode()), WordIds(content)
    # Made up for the test: pages that quote a tokenizer's marks.
    for text in ["One page<|endoftext|>Next page", "<|ENDOFTEXT|> in capitals", "a <|startoftext|> b", "no mark"]:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), encoder.kind).tolist() == want
        assert (49407 in want) == ("<|endoftext|>" in text)


@pytest.mark.parametrize("job", [shard_documents, mixed_documents, packed_documents])
def test_no_documents_give_no_rows(spark, corpus, job):
    rows = corpus([])
    assert job(spark, rows).count() == 0
