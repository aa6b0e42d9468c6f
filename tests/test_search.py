"""Nearest-neighbour search against a NumPy brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ragloom.operators import index, ivf, search
from ragloom.plans import jobs


def _data(spark, n_rows=300, n_q=25, dim=16, seed=3):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, dim))
    V = centers[rng.integers(0, 6, n_rows)] + 0.3 * rng.normal(size=(n_rows, dim))
    if n_rows > 22:
        V[10] = V[11]        # exact copies tie on distance
        V[20] = V[21] = V[22]
    V = V.astype(np.float32)
    Q = (centers[rng.integers(0, 6, n_q)] + 0.3 * rng.normal(size=(n_q, dim))).astype(np.float32)
    rows = [(i // 3, f"chunk {i}", [float(x) for x in V[i]]) for i in range(n_rows)]
    idx = spark.createDataFrame(rows, "id long, chunk_exploded string, embeddings array<float>")
    qs = spark.createDataFrame([(q, [float(x) for x in Q[q]]) for q in range(n_q)]
                               + [(999, None), (998, [1.0])],
                               "query_id long, query_vector array<float>")
    return idx, qs, V.astype(np.float64), Q.astype(np.float64), rows


def _brute(V, Q, rows, k, metric="l2", by_note=False):
    out = set()
    for q in range(len(Q)):
        if metric == "l2":
            d = ((V - Q[q]) ** 2).sum(1)
        else:
            d = 1 - (V @ Q[q]) / (np.linalg.norm(V, axis=1) * np.linalg.norm(Q[q]))
        cand = [(round(d[i], 6), rows[i][0], rows[i][1], d[i]) for i in range(len(V))]
        if by_note:
            best = {}
            for r, nid, ch, dist in sorted(cand, key=lambda c: (c[3], c[2])):
                best.setdefault(nid, (r, nid, ch, dist))
            cand = list(best.values())
            cand.sort(key=lambda c: (c[0], c[1]))
        else:
            cand.sort(key=lambda c: (c[0], c[1], c[2]))
        for rank, (r, nid, ch, dist) in enumerate(cand[:k], start=1):
            out.add((q, rank, nid, ch, round(dist, 6)))
    return out


def _got(df):
    return {(r.query_id, r.rank, r.id, r.chunk_exploded, round(r.distance, 6))
            for r in df.collect()}


def test_exact_search_matches_brute_force(spark):
    idx, qs, V, Q, rows = _data(spark)
    for metric in ("l2", "cosine"):
        got = search.nearest(spark, idx.repartition(5), qs, k=5, metric=metric, dim=16,
                             key_cols=["id", "chunk_exploded"], vec="embeddings")
        assert _got(got) == _brute(V, Q, rows, 5, metric)


@pytest.mark.parametrize("group", [None, "id"])
def test_any_blocks_give_the_same_rows(spark, group):
    idx, qs, V, Q, rows = _data(spark)
    got = search.nearest(spark, idx, qs, k=5, dim=16, key_cols=["id", "chunk_exploded"],
                         vec="embeddings", group_col=group, block_questions=4, part_rows=20)
    assert _got(got) == _brute(V, Q, rows, 5, by_note=group is not None)


def test_memory_of_a_task_does_not_grow_with_the_questions(spark):
    idx, qs, *_ = _data(spark, n_q=3)
    many = spark.range(100_000).select(F.col("id").alias("query_id"),
                                       F.array(*[F.lit(1.0)] * 16).cast("array<float>").alias("query_vector"))
    rows = idx.select(F.struct("id").alias("k"), "embeddings")
    _, asked, pairs = search.block_pairs(rows, many, 100_000, [3], None, None, search.BLOCK_QUESTIONS)
    sizes = [r["count"] for r in asked.groupBy("_pair").count().collect()]
    assert len(sizes) == pairs == 21 and max(sizes) < 1.1 * search.BLOCK_QUESTIONS


def test_text_ids_with_odd_characters_keep_their_hits(spark):
    idx, *_ = _data(spark, n_q=1)
    ids = ["a\0", "a", "é", ""]
    qs = spark.createDataFrame([(i, [0.5] * 16) for i in ids], "query_id string, query_vector array<float>")
    got = search.nearest(spark, idx, qs, k=2, dim=16, key_cols=["id", "chunk_exploded"], vec="embeddings")
    assert sorted(r.query_id for r in got.collect()) == sorted(ids * 2)


def test_nearest_distinct_notes(spark):
    idx, qs, V, Q, rows = _data(spark)
    got = search.nearest(spark, idx.repartition(4), qs, k=5, dim=16,
                         key_cols=["id", "chunk_exploded"], vec="embeddings", group_col="id")
    assert _got(got) == _brute(V, Q, rows, 5, by_note=True)


def test_small_index_gives_fewer_rows(spark):
    idx, qs, V, Q, rows = _data(spark, n_rows=3)
    got = search.nearest(spark, idx, qs, k=5, dim=16, key_cols=["id", "chunk_exploded"],
                         vec="embeddings")
    assert got.groupBy("query_id").count().where("count <> 3").count() == 0


def test_ivf_cells_and_full_probe(spark, tmp_path):
    idx, qs, V, Q, rows = _data(spark)
    cents = ivf.train_centroids(spark, idx, "embeddings", cells=8)
    C, sizes = ivf.centroid_matrix(cents)
    assert sizes.sum() == len(rows) and (sizes > 0).all()
    assign = np.argmin(((V[:, None, :] - C[None]) ** 2).sum(2), axis=1)
    for c in range(len(C)):
        assert np.allclose(V[assign == c].mean(0), C[c], atol=1e-4)
        assert (assign == c).sum() == sizes[c]
    stored = ivf.store_by_cell(idx, "embeddings", C, spark, str(tmp_path / "cells"))
    full = search.nearest(spark, stored, qs, k=5, dim=16, key_cols=["id", "chunk_exploded"],
                          vec="embeddings", cell_col="cell", cell_sizes=sizes.tolist(),
                          probes=ivf.nearest_cells("query_vector", C, sizes, len(C), 5, spark))
    assert _got(full) == _brute(V, Q, rows, 5)
    few = search.nearest(spark, stored, qs, k=5, dim=16, key_cols=["id", "chunk_exploded"],
                         vec="embeddings", cell_col="cell", cell_sizes=sizes.tolist(),
                         probes=ivf.nearest_cells("query_vector", C, sizes, 2, 5, spark))
    exact = {(q, i, c) for q, _, i, c, _ in _brute(V, Q, rows, 5)}
    approx = {(q, i, c) for q, _, i, c, _ in _got(few)}
    assert len(exact & approx) / len(exact) >= 0.9
    assert few.groupBy("query_id").count().where(F.col("count") != 5).count() == 0


def test_ivf_keeps_every_cell_when_rows_repeat(spark):
    # Many copies of few vectors: plain Lloyd steps can empty a cell.
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 8))
    picks = np.r_[np.zeros(200, dtype=int), np.arange(12)]
    rows = [(int(i), f"c{i}", [float(x) for x in base[p]]) for i, p in enumerate(picks)]
    idx = spark.createDataFrame(rows, "id long, chunk_exploded string, embeddings array<float>")
    cents = ivf.train_centroids(spark, idx, "embeddings", cells=10)
    C, sizes = ivf.centroid_matrix(cents)
    assert len(C) == 10 and (sizes > 0).all() and sizes.sum() == len(rows)
    few = ivf.train_centroids(spark, idx, "embeddings", cells=40)
    assert few.count() == 12


def test_many_copies_of_one_vector_give_key_ordered_ties(spark):
    # A third of the rows share one vector: ties are ranked by key.
    idx, qs, V, Q, rows = _data(spark, n_rows=240)
    V = V.copy()
    V[::3] = V[0]
    rows = [(r[0], r[1], [float(x) for x in V[i].astype(np.float32)]) for i, r in enumerate(rows)]
    idx = spark.createDataFrame(rows, "id long, chunk_exploded string, embeddings array<float>")
    qs = spark.createDataFrame([(q, [float(x) for x in V[0].astype(np.float32)]) for q in range(3)]
                               + [(3 + q, [float(x) for x in Q[q].astype(np.float32)])
                                  for q in range(5)], "query_id long, query_vector array<float>")
    Qall = np.vstack([np.repeat(V[:1], 3, axis=0), Q[:5]])
    for group in (None, "id"):
        got = search.nearest(spark, idx.repartition(6), qs, k=5, dim=16,
                             key_cols=["id", "chunk_exploded"], vec="embeddings", group_col=group)
        assert _got(got) == _brute(V, Qall, rows, 5, by_note=group is not None)


def test_answers_come_from_a_stored_index(spark, tmp_path):
    unit = lambda i: [float(j == i) for j in range(jobs.DIM)]
    store = index.IndexStore(spark, str(tmp_path / "index"))
    questions = spark.createDataFrame(
        [(1, "seal leaks?", unit(2)), (2, None, unit(1)), (3, "no vector", None)],
        "query_id long, question string, query_vector array<float>")
    with pytest.raises(FileNotFoundError):
        jobs.answer_from_stored_index(spark, questions, store.root)
    notes = [(i, f"chunk {i}", f"fault {i}", f"fix {i}", unit(i)) for i in range(3)]
    store.write(spark.createDataFrame(
        notes, "id long, chunk_exploded string, investigation_notes string, resolution_notes string,"
               " embeddings array<float>"), {})
    got = {r.query_id: r for r in jobs.answer_from_stored_index(spark, questions, store.root).collect()}
    assert {i: r.source_ids for i, r in got.items()} == {1: [2, 0, 1], 2: [], 3: []}
    assert store.latest_version() == 1


def test_deep_searches_measure_few_pairs_at_once():
    rng = np.random.default_rng(5)
    V = rng.normal(size=(2048, 256)).astype(np.float32)
    block = search._BlockSearch(V[:512], 100, "l2", None, ["id"])
    tracemalloc.start()
    for lo in (0, 1024):
        block.add(pd.DataFrame({"id": np.arange(lo, lo + 1024)}), V[lo:lo + 1024])
    best, peak = block.best(), tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    exact = ((V[:8, None].astype(float) - V[None]) ** 2).sum(2)
    for q in range(8):
        top = best[best["_q"] == q].sort_values("distance")["id"].to_list()[:100]
        assert top == np.argsort(exact[q])[:100].tolist()


def test_columns_that_no_question_uses_are_not_multiplied():
    rng = np.random.default_rng(7)
    V = rng.normal(size=(1500, 512)).astype(np.float32)
    Q = np.zeros((600, 512), np.float32)
    for q in range(600):  # 30 kinds of questions with ten columns each
        Q[q, q % 30 * 17:q % 30 * 17 + 10] = rng.normal(size=10)
    order = search._by_support(Q)
    for metric in search.METRICS:
        block = search._BlockSearch(Q[order], 5, metric, None, ["id"])
        assert sum(s.size for s in block.strips) < Q.size / 4
        for lo in (0, 750):
            block.add(pd.DataFrame({"id": np.arange(lo, lo + 750)}), V[lo:lo + 750])
        best = block.best().sort_values(["_q", "distance"])
        for at in range(0, 600, 60):
            q = Q[order[at]].astype(float)
            dots = V.astype(float) @ q
            exact = {"l2": ((V - q) ** 2).sum(1), "dot": -dots,
                     "cosine": -dots / np.linalg.norm(V.astype(float), axis=1)}[metric]
            assert best[best["_q"] == at]["id"].to_list()[:5] == np.argsort(exact)[:5].tolist()


def test_short_questions_are_compared_by_their_own_words():
    rng = np.random.default_rng(5)
    Q, V = np.zeros((600, 512), np.float32), np.zeros((3000, 512), np.float32)
    for M, words in ((Q, 6), (V, 25)):
        for row in M:
            row[rng.zipf(1.3, words) % 512] = rng.choice([-1, 1])
        M /= np.linalg.norm(M, axis=1)[:, None]
    Q = Q[search._by_support(Q)]
    found = search._BlockSearch(Q, 5, "l2", None, ["id"])
    assert sum(values.size for values in found.strips) < Q.size / 8
    for lo in range(0, len(V), search.TILE):
        tile = V[lo:lo + search.TILE]
        found.add(pd.DataFrame({"id": np.arange(lo, lo + len(tile))}), tile)
    best = found.best().sort_values(["_q", "distance"]).groupby("_q").head(5)
    exact = np.sort(((Q[:, None].astype(np.float64) - V[None]) ** 2).sum(2), axis=1)[:, :5]
    assert np.allclose(best["distance"].to_numpy().reshape(-1, 5), exact, atol=1e-9)
