"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, corpus):
    pick = random.Random(4)
    syllables = "ba de fi go lu ma ne pi ro su ta ve".split()
    word = lambda: "".join(pick.choice(syllables) for _ in range(pick.randrange(1, 4)))
    shared = "This line stands on a great many pages of the corpus."
    rows = [(i, " ".join(word() for _ in range(200)) + f"\n{shared}", "en", f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, "head " + rows[i][1], "en", "s0") for i in range(5)]
    rows += [(200, "too short", "en", "s1"), (201, None, None, None), (202, "", "en", "s2"), (None, rows[7][1], "en", None)]
    docs = spark.read.parquet(f"{corpus(rows)}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        kept[name] = docs.collect()
    ids = {name: [r.doc_id for r in found] for name, found in kept.items()}
    assert not {200, 201, 202} & set(ids["quality rules"]) and len(ids["quality rules"]) >= 60
    assert sum(shared in r.text for r in kept["line dedup"] if r.doc_id is not None) == 1
    assert all(r.n_chars == len(r.text) for r in kept["line dedup"])
    assert set(range(100, 105)) <= set(ids["near duplicates"]) and not set(range(5)) & set(ids["near duplicates"]) and len(ids["near duplicates"]) >= 55
    assert len(ids["source mix"]) > len(set(ids["source mix"]))
    assert sum(r.length for r in kept["packing"] if r.start + r.length == r.doc_tokens) > 0
    assert sum(r.start == 0 for r in kept["packing"]) == len(ids["source mix"])


def test_shared_lines_outlast_their_keepers(spark, corpus):
    text = lambda name: " ".join(f"{name}{k}" for k in range(100))
    first, second = (f"This {n} line stands on a great many pages of the corpus." for n in ("first", "second"))
    rows = [(i, f"{text(f'n{i}x')}\n{first if i < 6 else second}") for i in range(12)]
    rows[3] = (3, f"{rows[5][1]}\ncopy")  # 5 keeps the first line and has a near copy with a smaller id.
    rows.append((20, text("n11x")))  # 11 keeps the second line; its near copy with a larger id never had it.
    docs = spark.read.parquet(f"{corpus([(*r, 'en', 'a') for r in rows])}/documents.parquet")
    cleaned = corpus_pipeline.stored(corpus_pipeline.drop_shared_lines(spark, docs, ""), "cleaned")
    got = corpus_pipeline.keep_one_of_each_group(spark, cleaned, "").select(docs.columns).collect()
    assert {r.doc_id for r in got} == {*range(12), 20} - {3, 11}
    assert all(sum(r.text.split("\n").count(line) for r in got) == 1 for line in (first, second))
    assert all(r.n_chars == len(r.text) for r in got)


def test_copies_without_an_id_of_their_own_go(spark, corpus):
    text = lambda name: " ".join(f"{name}{k}" for k in range(80))
    rows = [(None, text("a")), (None, text("a")), (None, text("a") + " end"), (5, text("b")), (5, text("b")), (None, text("b")), (6, text("c"))]
    docs = spark.read.parquet(f"{corpus([(*r, 'en', 'a') for r in rows])}/documents.parquet")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.text[0], r.doc_id) for r in got.collect()) == [("a", None), ("b", 5), ("c", 6)]


def test_no_documents_pass_through(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).count() == 0


def test_own_columns_stay_with_their_documents(spark, corpus):
    pick = random.Random(4)
    text = lambda: " ".join(pick.choice("river stone garden music window market quiet early under letter".split()) + str(pick.randrange(30)) for _ in range(90))
    shared = "This line stands on a great many pages of the corpus."
    rows = [(i, f"{text()}\n{shared}", "en", f"s{i % 2}") for i in range(40)]
    docs = spark.read.parquet(f"{corpus(rows)}/documents.parquet")
    own = ["row_number", "key", "kept", "base_failed", "n_words", "n_lines", "shared_lines", "times", "group", "a.b"]
    names = [*docs.columns[:2], *own, *docs.columns[2:]]
    docs = docs.selectExpr("*", *[f"concat('{name} of ', doc_id) AS `{name}`" for name in own]).select(*[f"`{c}`" for c in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        found = docs.collect()
        assert [c for c in docs.columns if not c.startswith("__")] == names
        assert len({r.doc_id for r in found}) > 20 and all(r[c] == f"{c} of {r.doc_id}" for r in found for c in own)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0
