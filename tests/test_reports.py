"""Reports on answers and search, token counts, and streams over table folders."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor

from ragloom.operators.generation import parse_chat_reply
from ragloom.plans import jobs
from ragloom.streaming.jobs import run_available, stream_table
from tests.conftest import data_dir


def test_grounding_counts_words_of_the_context(spark, tmp_path):
    rows = [(1, "The pump, the PUMP!", ["a pump", None]), (2, "x", None), (3, None, ["x"]), (4, "ab", ["a", "b"])]
    spark.createDataFrame(rows, "answer_id long, answer string, context array<string>") \
        .write.parquet(str(tmp_path / "answer_log.parquet"))
    got = {r.answer_id: (r.words, r.grounded, r.share) for r in jobs.answer_grounding_report(spark, str(tmp_path)).collect()}
    assert got == {1: (4, 2, 0.5), 2: (1, 0, 0.0), 3: (0, 0, None), 4: (1, 0, 0.0)}


def test_subword_counts_equal_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    count = lambda t: None if t is None else len(model.encode(t)) + 1
    folder = data_dir("odd")
    notes = spark.read.parquet(f"{folder}/fault_notes.parquet").select("id", "investigation_notes", "resolution_notes")
    want = sorted((r[0], count(r[1]) or 0, count(r[2]) or 0) for r in notes.collect())
    got = jobs.subword_token_count(spark, folder, path).collect()
    assert sorted((r[0], r[1] or 0, r[2] or 0) for r in got) == want
    with pytest.raises(OSError):
        jobs.subword_token_count(spark, folder, "/no/such/model")


def test_quality_report_has_a_row_per_judged_question(spark):
    rows = jobs.search_quality_report(spark, data_dir("sf0.001")).collect()
    assert rows and len({r.question_id for r in rows}) == len(rows)
    for r in rows:
        assert r.reciprocal_rank == (1 / r.found_rank if r.found_rank else 0)
    assert any(r.found_rank for r in rows)


def test_text_behind_a_json_reply_is_bad_json(spark):
    reply = '{"choices": [{"message": {"content": "ok"}}]}'
    bodies = [reply, f" {reply}\n", f"{reply}<html>502</html>", f"{reply},{reply}", f"{reply}]", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r.problem for r in df.select("i", *parse_chat_reply("body")).orderBy("i").collect()]
    assert got == [None, None] + ["bad_json"] * 4


@pytest.mark.parametrize("parts", [None, 3])
def test_stream_reads_a_table_file_or_folder_once(spark, tmp_path, parts):
    source = os.path.join(data_dir("sf0.001"), "note_changes.parquet")
    folder = data_dir("sf0.001") if parts is None else str(tmp_path / "tables")
    if parts:
        spark.read.parquet(source).repartition(parts).write.parquet(f"{folder}/note_changes.parquet")
    seen = []
    for _ in range(2):  # the second run finds nothing new
        run_available(stream_table(spark, folder, "note_changes"), lambda b, _: seen.append(b.count()),
                      str(tmp_path / "state"))
    assert sum(seen) == spark.read.parquet(source).count()
