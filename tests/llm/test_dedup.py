"""Line, passage and near-duplicate removal against brute-force recounts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from polytally.llm.line_dedup import LineRuns, documents_without_common_lines
from polytally.llm.substring_dedup import _later, _without, documents_without_repeats, window_keys
from polytally.llm.tables import stored, tidied
from llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def line_rows():
    shared = "A line that many pages carry, with an É and more"
    rows = [(i, t, "en", "a") for i, t in enumerate(ODD_TEXTS)]
    for i in range(20, 60):
        own = f"{i} is a line of this page alone and long enough"
        lines = [own, shared.upper().replace("É", "É") if i % 2 else f" \t{shared}\r", "short line"]
        if i % 10 == 0:
            lines += ["x" * 39 + "é", "é" * 40, "é" * 39, shared]
        rows.append((i, "\n".join(lines), "en", "a"))
    rows += [rows[-1], (None, shared, "en", None), (3, "é" * 40 + "\n" + shared, None, None)]
    return rows


def test_common_lines_stay_in_the_largest_document(spark, corpus):
    rows = line_rows()
    strip = lambda line: line.strip(" \t\n\v\f\r")
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), strip(line))
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                holders[key(line)].add(i)
    want = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = lambda line: i is not None and len(holders.get(key(line), ())) >= 5 and max(holders[key(line)]) != i
        kept = [line for line in lines if not gone(line)]
        want.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    got = [tuple(r)[:4] for r in documents_without_common_lines(spark, corpus(rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(r[2] for r in want) > 40


def test_a_later_job_goes_on_with_the_runs(spark, scratch):
    pick = random.Random(9)
    rows = [(bytes([pick.randrange(90)]) * 16, doc) for doc in range(60) for _ in range(8)]
    lines = spark.createDataFrame(rows, "key binary, doc_id long").distinct()
    # Later batches have smaller ids, so the first document to bring a line keeps it.
    batches = [lines.where(f"doc_id > {low} AND doc_id <= {low + 12}") for low in (47, 35, 23, 11, -1)]
    repeats, names = set(), set()
    for batch in batches:
        index = LineRuns(spark, f"{scratch}/runs")
        repeats |= {(bytes(r.key), r.doc_id) for r in index.add(batch).collect()}
        names |= {name for level in index.levels for name in level}
        index.close()
    keeper = {key: max(doc for k, doc in rows if k == key) for key, _ in rows}
    assert repeats == {(key, doc) for key, doc in rows if keeper[key] != doc}
    assert names and not names & {table.name for table in spark.catalog.listTables()}
    assert len(LineRuns(spark, f"{scratch}/runs").tables()) == 3  # 5 runs, of which 3 were merged


def test_a_failed_run_leaves_no_table(spark, corpus, monkeypatch):
    monkeypatch.setattr(LineRuns, "_place", lambda *_: 1 / 0)
    before = len(spark.catalog.listTables())
    with pytest.raises(ZeroDivisionError):
        documents_without_common_lines(spark, corpus([(1, "a line"), (2, "another line")]))
    assert len(spark.catalog.listTables()) == before


def test_tables_that_a_result_does_not_read_go(spark, scratch):
    folders = []

    @tidied
    def job(session, factor):
        first = stored(session.range(5), "first")
        second = stored(first.selectExpr(f"id * {factor} AS id"), "second")
        folders.extend(os.path.dirname(df.inputFiles()[0].removeprefix("file://")) for df in (first, second))
        return second.where("id > 2")

    assert sorted(r.id for r in job(spark, factor=2).collect()) == [4, 6, 8]
    assert [os.path.exists(folder) for folder in folders] == [False, True]


def test_repeated_passages_stay_in_the_smallest_document(spark, corpus):
    pick = random.Random(3)
    words = [f"w{k}" for k in range(30)] + ["Über", "中文"]
    passage = [" ".join(pick.choice(words) for _ in range(40)) for _ in range(4)]
    rows = [(i, t, "en", "a") for i, t in enumerate(ODD_TEXTS)]
    for i in range(20, 70):
        text = [" ".join(pick.choice(words) for _ in range(pick.randrange(0, 30))) for _ in range(3)]
        text.insert(pick.randrange(3), " ".join(pick.choice(passage).split()[pick.randrange(9) :]))
        rows.append((i, "\t".join(text) + "\n", "en", "a"))
    rows += [rows[-1], (25, rows[-2][1], None, None), (None, passage[0], None, None)]
    first = {}
    windows = lambda w: [tuple(w[k : k + 13]) for k in range(len(w) - 12)]
    for i, text, *_ in rows:
        for window in windows(WORD.findall(text or "")):
            if i is not None:
                first[window] = min(i, first.get(window, i))
    want = []
    for i, text, *_ in rows:
        found, gone = WORD.findall(text or ""), set()
        for k, window in enumerate(windows(found)):
            if i is not None and first[window] < i:
                gone.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        want.append((i, len(found), len(gone), sha(kept)))
    got = [tuple(r)[:4] for r in documents_without_repeats(spark, corpus(rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(r[2] for r in want) > 500


def test_no_documents_give_no_rows(spark, corpus):
    folder = corpus([])
    assert documents_without_common_lines(spark, folder).count() == 0
    assert documents_without_repeats(spark, folder).count() == 0


def test_windows_that_share_a_hash_are_told_apart():
    hashes = np.array([7, 7, 7, 7, 9], np.uint64)
    checks = np.array([1, 2, 1, 2, 1], np.uint32)
    later, first = _later(hashes, checks, np.array([1, 2, 3, 4, 5]))
    assert later.tolist() == [False, False, True, True, False] and first.tolist() == [0, 1, 4]
    text = b"a b c d e"
    own, own_checks = window_keys(text, 3)
    assert _without(text, own[:1].tobytes(), own_checks[:1].tobytes(), 3)[:3] == (b"d e", 5, 3)
    assert _without(text, own[:1].tobytes(), own_checks[1:2].tobytes(), 3)[:3] == (text, 5, 0)
