"""Stored indexes, kept answers, fact records and answer scores, on made-up models."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from ragloom.functions.chat import ExtractiveChat, SentenceFacts, response_body
from ragloom.functions.embedders import HashingEmbedder
from ragloom.operators.generation import parse_chat_reply
from ragloom.operators.index import IndexStore
from ragloom.plans import jobs
from ragloom.plans.facts import extract_facts
from ragloom.session import new_work_dir
from tests.conftest import data_dir
from tests.test_histories import Recorder
from tests.test_index import CountingEmbedder


def test_second_run_answers_from_the_stored_index(spark, tmp_path):
    texts = spark.sparkContext.accumulator(0)
    embedder = CountingEmbedder(texts, dim=32)
    run = lambda: sorted(map(tuple, jobs.retrieval_qa(spark, data_dir("odd"), folder=str(tmp_path),
                                                      embedder=embedder).collect()), key=str)
    first, after_build = run(), texts.value
    store = IndexStore(spark, f"{tmp_path}/index")
    version = store.latest_version()
    assert run() == first
    questions = duckdb.sql(f"select count(distinct question) from '{data_dir('odd')}/asked_questions.parquet'")
    assert texts.value - after_build == questions.fetchall()[0][0] and store.latest_version() == version
    with pytest.raises(ValueError, match="was made by embedder"):
        jobs.retrieval_qa(spark, data_dir("odd"), folder=str(tmp_path), embedder=HashingEmbedder(32, "other"))


def test_text_search_embeds_with_the_model_of_the_index(spark):
    store = IndexStore(spark, new_work_dir(spark, "text-index"))
    unit = lambda text: HashingEmbedder(16, "b").embed([text])[0].tolist()
    rows = [(i, t, unit(t)) for i, t in enumerate(["pump leaks", "belt slips", "valve stuck"])]
    store.write(spark.createDataFrame(rows, "id long, chunk_exploded string, vector array<float>"), {"embedder_id": "b-16"})
    questions = spark.createDataFrame([(1, "belt slips"), (2, None), (3, "?!")], "query_id long, question string")
    known = [HashingEmbedder(16, "a"), HashingEmbedder(16, "b")]
    got = jobs.search_text_index(spark, store, questions, known).collect()
    assert {r.query_id for r in got} == {1} and [r.id for r in got if r.rank == 1] == [1]
    with pytest.raises(ValueError):
        jobs.search_text_index(spark, store, questions, known[:1])


def test_questions_with_the_same_text_are_searched_once(spark, monkeypatch):
    e = HashingEmbedder(64)
    notes = ["pump leaks", "belt slips", "valve stuck", "pump hums", "belt torn", "pump hot", "pump stuck"]
    idx = spark.createDataFrame([(i, t, 0, e.embed([t])[0].tolist(), f"fix {i}") for i, t in enumerate(notes)],
                                "id long, chunk_exploded string, chunk_no int, vector array<float>, resolution_notes string")
    asked = [(1, "pump leaks"), (2, "belt slips"), (3, "pump leaks"), (4, None), (5, "?!"), (6, "pump leaks")]
    searched, nearest = [], jobs.search.nearest

    def counted(spark, index, questions, **options):
        searched.append(questions.where("query_vector is not null").count())
        return nearest(spark, index, questions, **options)

    monkeypatch.setattr(jobs.search, "nearest", counted)
    hits = defaultdict(list)
    for r in jobs.note_hits(spark, spark.createDataFrame(asked, "query_id long, question string"), idx, e).orderBy("rank").collect():
        hits[r.query_id].append((r.rank, r.id, r.resolution_notes))
    assert searched == [2] and set(hits) == {1, 2, 3, 6}
    assert hits[1] == hits[3] == hits[6] and [h[0] for h in hits[1]] == [1, 2, 3, 4, 5]
    assert hits[1][0] == (1, 0, "fix 0") and hits[2][0] == (1, 1, "fix 1")


def test_repeated_names_are_valid_json(spark):
    bodies = ['{"id": 1, "id": 2, "choices": [{"message": {"content": "a", "content": "b"}}]}', '{"id": 1} x']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [tuple(r) for r in rows.select(*parse_chat_reply("body")).collect()] == [("b", None), (None, "bad_json")]


def test_refreshed_answers_equal_a_fresh_run(spark, tmp_path):
    class Echo(Recorder):
        def complete(self, requests):
            super().complete(requests)
            return ExtractiveChat().complete(requests)

    folder = data_dir("odd")
    model = Echo(tmp_path / "sent")
    got = {r.query_id: r for r in jobs.answers_refresh(spark, folder, model).collect()}
    index = IndexStore(spark, f"{tmp_path}/fresh/index")
    e = jobs.default_embedder()
    jobs.notes_plan.sync_notes_index(spark, index, jobs.notes_merge_changes(spark, folder), e)
    want = {r.query_id: r for r in jobs.retrieval_qa(spark, folder, folder=f"{tmp_path}/fresh").collect()}
    assert {i: tuple(r)[:5] for i, r in got.items()} == {i: tuple(r) for i, r in want.items()}
    renewed = sum(r.renewed for r in got.values())
    assert 0 < renewed < len(got) and len(model.sent()) == len(got) + renewed


def test_facts_are_checked_and_asked_once(spark, tmp_path):
    replies = {
        "good": '[{"fault": "leak", "cause": null, "more": 1}, {"component": "é", "fault": "x"}]', "none": "[]",
        "object": '{"fault": "leak"}', "number": '[{"fault": 3}]', "text": "leak", "mixed": '[{"fault": "a"}, "b"]'}

    class Lister(Recorder):
        def complete(self, requests):
            super().complete(requests)
            return [response_body(replies[self.text(r)]) for r in requests]

    texts = [*replies, "BROKEN", " ", "", "good"]
    chunks = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "id long, chunk_no int, chunk_exploded string")
    run = lambda m: {texts[r.id]: (r.facts and [tuple(f) for f in r.facts] if r.facts is not None else None, r.error)
                     for r in extract_facts(spark, chunks, m, str(tmp_path / "ledger"), backoff_seconds=0).collect()}
    got = run(Lister(tmp_path / "first", fails_on="BROKEN"))
    assert got["good"] == ([(None, "leak", None), ("é", "x", None)], None)
    assert got["none"] == got[" "] == got[""] == ([], None)
    assert all(got[t] == (None, "bad_reply") for t in ("object", "number", "text", "mixed"))
    assert got["BROKEN"][0] is None and "overloaded" in got["BROKEN"][1]
    again = Lister(tmp_path / "again", fails_on="BROKEN")
    assert run(again) == got
    assert sorted(map(Recorder.text, again.sent())) == ["mixed", "number", "object", "text"]
    assert json.loads(SentenceFacts()._answer("<<<\nA b. C!\n>>>"))[1]["fault"] == "C!"


def test_answer_scores_equal_plain_counting(spark):
    con, folder = duckdb.connect(), data_dir("sf0.01")
    words = lambda t: Counter(re.findall(r"[^\W_]+", (t or "").lower()))
    reference = {q: words(r) for q, r in con.sql(
        f"select question_id, reference_answer from '{folder}/judged_questions.parquet'").fetchall() if words(r)}
    scores = defaultdict(list)
    for q, endpoint, answer in con.sql(f"select question_id, endpoint, answer from '{folder}/answer_log.parquet'").fetchall():
        if q in reference:
            a, b = words(answer), reference[q]
            scores[endpoint].append((q, 2 * (a & b).total() / (a.total() + b.total())))
    got = {r.endpoint: (r.answers, r.questions, pytest.approx(r.mean_score))
           for r in jobs.answer_quality_report(spark, folder).collect()}
    assert got == {e: (len(s), len({q for q, _ in s}), sum(x for _, x in s) / len(s)) for e, s in scores.items()}
