"""Jobs without reference SQL, checked against brute force, exact results or held-out accuracy."""

from __future__ import annotations

import os
import unicodedata

import random

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, sf_dir
from polytally.plans import breakdowns as B
from polytally.functions.vectorized import fold_name_text
from polytally.operators.components import connected_components
from polytally.plans import components as C
from polytally.plans.records import parse_decimal
from polytally.plans import estimates as E
from polytally.plans import inbox as IN
from polytally.plans import learning as LR
from polytally.plans import reports as R
from polytally.sources.register import register_lines
from polytally.streaming import inbox as ST


def union_find_components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    roots = {}
    for n in nodes:
        roots.setdefault(find(n), []).append(n)
    out = {}
    for members in roots.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            out[m] = smallest
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_components_match_union_find(spark, sf):
    d = sf_dir(sf)
    got = dict(rows_of(C.origin_cooccurrence_components(spark, d)))
    keys = [k for k, _ in rows_of(R.count_by_origin(spark, d)) if k != "?"]
    pairs = [(a, b) for a, b, _ in rows_of(B.origin_pair_counts(spark, d))]
    assert got == union_find_components(keys, pairs)
    assert set(got.values()) <= set(got)


def test_components_of_a_shuffled_chain(spark):
    order = [f"n{i:04d}" for i in range(1000)]
    random.Random(1).shuffle(order)
    nodes = spark.createDataFrame([(n,) for n in [*order, "z1", "z2"]], "node string")
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a string, b string")
    comps = dict(rows_of(connected_components(nodes, edges)))
    assert all(v == "n0000" for k, v in comps.items() if k.startswith("n"))
    assert comps["z1"] == "z1" and comps["z2"] == "z2"


def test_marks_and_white_space_of_names():
    assert fold_name_text("\u3000E\u0301a\u20dd\xa0") == "ea"
    assert fold_name_text("\x1ca") == "\x1ca"


def test_decimals_end_where_the_field_ends(spark):
    fields = spark.createDataFrame([("5",), ("5\r",), ("5\u2028",), ("5\x85",)], "f string")
    assert [r[0] for r in fields.select(parse_decimal("f")).collect()] == [5.0, None, None, None]


def test_gender_model_beats_accuracy_floor_on_held_out_lines(spark):
    lines = register_lines(spark, sf_dir("sf0.01"), ("line_id",))
    predictions, accuracy = LR.gender_model(lines)
    row = accuracy.first()
    assert row.check_lines > 0
    assert row.accuracy >= 0.8
    names = {r[0] for r in rows_of(predictions)}
    assert "" not in names
    assert all(g in ("male", "female") for _, g in rows_of(predictions))


def test_gender_model_never_trains_on_held_out_lines(spark):
    lines = register_lines(spark, sf_dir("sf0.01"), ("line_id",))
    labelled = LR.labelled_names(lines)
    training = labelled.where(~LR.is_holdout("line_id"))
    assert training.where(F.col("line_id") % 10 == 0).count() == 0


def test_origin_suggestions_cover_names_without_origins(spark):
    d = sf_dir("sf0.01")
    got = LR.origin_from_name(spark, d)
    targets = {r[0] for r in rows_of(LR.names_without_origins(register_lines(spark, d, ())))}
    rows = rows_of(got)
    assert {r[0] for r in rows} == targets
    assert all(1 <= r[1] <= 3 and 0 < r[3] <= 1 and r[2] != "?" for r in rows)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approximate_distinct_names_within_bounds(spark, sf):
    d = sf_dir(sf)
    exact = dict(rows_of(B.distinct_names_per_origin(spark, d)))
    est = dict(rows_of(E.approx_distinct_names_per_origin(spark, d)))
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert abs(est[k] - v) <= max(0.05 * v, 3)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, sf):
    d = sf_dir(sf)
    exact = dict(rows_of(R.count_by_origin(spark, d)))
    total = sum(exact.values())
    got = dict(rows_of(E.approx_top_origins(spark, d)))
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= set(got)
    assert not {k for k, v in exact.items() if v < 0.005 * total} & set(got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)


def test_heavy_hitters_with_few_counters_stay_within_their_bound(spark):
    d = sf_dir("sf0.01")
    exact = dict(rows_of(R.count_by_origin(spark, d)))
    total = sum(exact.values())
    got = dict(rows_of(E.approx_top_origins(spark, d, tracked=600)))
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= set(got)
    assert all(0 <= got[k] - exact[k] <= total * 3.5 / 1024 for k in got)


def test_sampled_percentage_close_to_exact(spark):
    d = sf_dir("sf0.1")
    exact = {g: p for g, _, p in rows_of(R.gender_percentage_exact(spark, d))}
    sampled = dict(rows_of(E.sampled_gender_percentage(spark, d, fraction=0.05, min_expected=5000)))
    assert set(sampled) == set(exact)
    assert all(abs(sampled[g] - exact[g]) <= 3 for g in exact)
    small = dict(rows_of(E.sampled_gender_percentage(spark, sf_dir("sf0.01"))))
    assert small == {g: p for g, _, p in rows_of(R.gender_percentage_exact(spark, sf_dir("sf0.01")))}


def fold(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).lower().strip()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_spelling_variants_match_brute_force(spark, sf):
    d = sf_dir(sf)
    values = [r[0] for r in rows_of(register_lines(spark, d, ()))]
    counts: dict[str, int] = {}
    for v in values:
        name = v.split(";")[0] if v.rstrip(";") else None
        if name is not None:
            counts[name] = counts.get(name, 0) + 1
    groups: dict[str, list[str]] = {}
    for name in counts:
        if fold(name):
            groups.setdefault(fold(name), []).append(name)
    want = sorted((f, n, counts[n]) for f, ns in groups.items() if len(ns) > 1 for n in ns)
    assert sorted(rows_of(B.name_spelling_variants(spark, d))) == want


def landing_files(spark, folder: str, sf: str, parts: int) -> list[str]:
    """Split the inbox into ``parts`` Parquet files by arrival time, each also
    repeating some rows of the previous part (resent copies across files)."""
    inbox = IN.inbox_lines(spark, sf_dir(sf))
    bounds = inbox.select(F.percentile_approx("received_at", [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("received_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("received_at") <= F.lit(edges[i + 1]))
        part = inbox.where(cond)
        if i > 0:
            prev = inbox.where(F.col("received_at") <= F.lit(edges[i])).sample(fraction=0.05, seed=i)
            part = part.unionByName(prev)
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_resumes_without_loss_or_double_counting(spark, scratch):
    paths = landing_files(spark, os.path.join(scratch, "prepared"), "sf0.01", 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    state = os.path.join(scratch, "state")
    for i, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{i:03d}-{f}"))
        if i % 2 == 1:
            ST.run_inbox_report(spark, landing, state, ST.ORIGIN_COUNTS, files_per_batch=1)
    ST.run_inbox_report(spark, landing, state, ST.ORIGIN_COUNTS, files_per_batch=1)
    got = sorted(rows_of(ST.stored_counts(spark, state, ST.ORIGIN_COUNTS)))
    assert got == sorted(rows_of(IN.inbox_count_by_origin(spark, sf_dir("sf0.01"))))
    assert len(os.listdir(os.path.join(state, "progress", "commits"))) >= 4
    quarantined = ST.quarantined(spark, state)
    assert quarantined.count() == quarantined.select("msg_id").distinct().count()
    assert quarantined.count() == IN.inbox_quarantine(spark, sf_dir("sf0.01")).count()
