"""Keyword ranking, the two searches together, recurring faults and chunk sizes."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ragloom.functions.embedders import HashingEmbedder
from ragloom.operators import keywords
from ragloom.plans import jobs
from ragloom.plans.recurrence import recurring_faults
from tests.conftest import data_dir, rows_of_spark


def _words(text):
    return re.findall(r"\w+", (text or "").lower())


def _bm25(rows, question, k):
    """The k best (score, row number) of a question, computed row by row."""
    texts = [_words(t) for _, t in rows]
    mean, found = sum(map(len, texts)) / len(texts), []
    for (no, _), words in zip(rows, texts):
        times = Counter(words)
        score = sum(math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) * 2.2 * times[w]
                    / (times[w] + 0.3 + 0.9 * len(words) / mean)
                    for w in set(_words(question)) & set(words) for n in [sum(w in t for t in texts)])
        found += [(-round(score, 6), no)] if set(_words(question)) & set(words) else []
    return [(no, -score) for score, no in sorted(found)[:k]]


def test_keyword_hits_equal_a_row_by_row_ranking_however_blocks_are_cut(spark):
    rng = np.random.default_rng(7)
    # Made-up texts: "the" is in all, half of the rows are copies of one text.
    rows = [(i, "the pump PMP-7 leaks" if i % 2 else "the " + " ".join(f"w{w}" for w in rng.zipf(1.5, 9) % 40))
            for i in range(300)] + [(300, ""), (301, None)]
    asked = [(i, f"The w{i} w{i + 1}, w{i}!") for i in range(20)] + [(90, "pmp pump"), (91, "..."), (92, None), (93, "zebra")]
    index = spark.createDataFrame(rows, "row_no long, text string")
    questions = spark.createDataFrame(asked, "query_id long, question string")
    want = Counter((q, rank, no, round(score, 6)) for q, text in asked for rank, (no, score) in enumerate(_bm25(rows, text, 12), 1))
    for cut in ({}, {"block_questions": 5, "part_rows": 20}):
        assert rows_of_spark(keywords.keyword_hits(spark, index, questions, k=12, text="text", **cut)) == want
    assert not keywords.keyword_hits(spark, index.limit(0), questions, text="text").count()


def test_each_search_stands_in_for_the_other(spark):
    index = spark.createDataFrame([(1, "valve V-12 stuck", [1.0, 0.0]), (2, "pump noise", [0.0, 1.0])],
                                  "id long, text string, v array<float>")
    asked = spark.createDataFrame([(1, "V-12?", None), (2, "--", [0.0, 1.0]), (3, None, None), (4, "valve", [0.0, 1.0])],
                                  "query_id long, question string, query_vector array<float>")
    hits = keywords.hybrid_search(spark, index, asked, k=2, dim=2, key_cols=["id"], vec="v", text="text").collect()
    got = {(r.query_id, r["rank"]): (r.id, r.vector_rank, r.keyword_rank) for r in hits}
    assert got == {(1, 1): (1, None, 1), (2, 1): (2, 1, None), (2, 2): (1, 2, None),
                   (4, 1): (1, 2, 1), (4, 2): (2, 1, None)}


def test_a_fault_recurs_only_soon_after_an_alike_note_of_its_asset(spark):
    day = lambda d, s=0: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=d, seconds=s)
    notes = [(1, "A", day(0), "seal leaks badly"), (2, "A", day(90), "Badly leaks, SEAL seal!"), (3, "A", day(180, 1), "seal leaks badly"),
             (4, "B", day(1), "seal leaks badly"), (5, "B", day(1), "seal leaks badly"), (6, "B", day(3), "seal leaks today"),
             (7, "B", day(4), "motor hums"), (8, None, day(5), "motor hums"), (9, "B", day(5), "..."), (10, "B", day(6), None)]
    df = spark.createDataFrame(notes, "id long, asset_tag string, logged_at timestamp, investigation_notes string")
    got = {r.id: (r.earlier_id, r.similarity, r.days) for r in recurring_faults(spark, df).collect()}
    assert got == {2: (1, 1.0, 90), 6: (4, 0.5, 2)}
    assert not recurring_faults(spark, df.limit(0)).count()


def test_recurring_faults_are_the_same_however_notes_are_sliced(spark):
    rng = np.random.default_rng(3)
    # Made-up notes: two assets, one with most notes, and times that repeat.
    notes = [(i, "A" if i % 5 else "B", int(rng.integers(200)), " ".join(f"w{w}" for w in rng.integers(9, size=4))) for i in range(300)]
    df = spark.createDataFrame(notes, "id long, asset_tag string, day long, investigation_notes string") \
        .withColumn("logged_at", F.timestamp_seconds(F.col("day") * 86400))
    want = {}
    for i, asset, day, text in notes:
        alike = [(-d, j, len(set(text.split()) & set(t.split())) / len(set(text.split()) | set(t.split())))
                 for j, a, d, t in notes if a == asset and 0 < day - d <= 90]
        best = min((x for x in alike if x[2] >= 0.5), default=None)
        if best:
            want[i] = (best[1], best[2], day + best[0])
    for size in (7, 1000):
        got = {r.id: (r.earlier_id, r.similarity, r.days) for r in recurring_faults(spark, df, slice_notes=size).collect()}
        assert got == want and len(got) > 100


def test_chunk_sizes_are_compared_on_the_same_questions(spark):
    folder, e = data_dir("sf0.001"), HashingEmbedder(64)
    got = {r.chunk_size: r for r in jobs.chunk_size_trial(spark, folder, (20, 500), embedder=e).collect()}
    model = e.load()
    notes = spark.read.parquet(f"{folder}/note_chunks.parquet").select("id", "investigation_notes").distinct()
    judged = spark.read.parquet(f"{folder}/judged_questions.parquet").select("question", "relevant_id").dropna().collect()
    for size, row in got.items():
        chunks = jobs.chunking.explode_chunks(notes, "investigation_notes", ["id"], size=size, overlap=size // 10,
                                              short_tokens=size // 2).select("id", F.col("chunk_exploded")).collect()
        vectors = [(c, np.array(v, dtype=float)) for c, v in zip(chunks, model.embed([c[1] for c in chunks])) if np.any(v)]
        ranks = []
        for question, relevant in judged:
            q = np.array(model.embed([question])[0], dtype=float)
            best = sorted((round(float(((v - q) ** 2).sum()), 6), *c) for c, v in vectors)[:5] if q.any() else []
            ranks.append(next((i for i, hit in enumerate(best, 1) if hit[1] == relevant), None))
        assert (row.chunks, row.questions, row.found) == (len(chunks), len(judged), sum(r is not None for r in ranks))
        assert math.isclose(row.mean_reciprocal_rank, sum(1 / r for r in ranks if r) / len(ranks))
    assert got[20].chunks > got[500].chunks
