"""Prompts, chat requests, model calls with failures, replies, requests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ragloom.functions.chat import ExtractiveChat, response_body
from ragloom.operators.generation import (chat_complete, chat_request, parse_chat_reply,
                                          render_template, reply_content, stuff_context)
from ragloom.plans.facts import parse_facts
from ragloom.plans.serving import score_requests


def test_render_template_is_verbatim(spark):
    df = spark.createDataFrame([(1, "why {context}?", "50% {question} \"q\"\n"),
                                (2, None, None)], "k int, q string, c string")
    t = "Q: {question}\nC: {context}\nAgain: {question}"
    got = dict(df.select("k", render_template(t, {"question": "q", "context": "c"})
                         .alias("p")).collect())
    assert got[1] == 'Q: why {context}?\nC: 50% {question} "q"\n\nAgain: why {context}?'
    assert got[2] == "Q: \nC: \nAgain: "


def test_stuff_context_skips_nulls_only(spark):
    df = spark.createDataFrame([(["a", None, "", "b"],), ([None],)], "h array<string>")
    assert [r[0] for r in df.select(stuff_context("h")).collect()] == ["a\n\n\n\nb", ""]


def test_chat_request_round_trips(spark):
    text = 'quote " back \\ tab \t nul \x01 é 漢 {x}'
    df = spark.createDataFrame([(text,)], "p string")
    plain, capped = df.select(chat_request("p"), chat_request("p", 128)).first()
    assert json.loads(plain) == {"messages": [{"role": "user", "content": text}]}
    assert json.loads(capped) == {"messages": [{"role": "user", "content": text}],
                                  "max_tokens": 128}


class FlakyChat(ExtractiveChat):
    """Made-up model for the test: fails on requests mentioning FAIL, and
    fails every call whose batch holds more than two requests."""

    def complete(self, requests):
        if len(requests) > 2 or any("FAIL" in r for r in requests):
            raise RuntimeError("model unavailable")
        return [response_body("echo " + json.loads(r)["messages"][0]["content"])
                for r in requests]


def test_chat_complete_keeps_one_row_per_request(spark):
    prompts = [(i, f"prompt {i}" + (" FAIL" if i % 4 == 0 else "")) for i in range(11)]
    df = spark.createDataFrame(prompts, "query_id long, p string") \
        .select("query_id", chat_request("p").alias("request"))
    out = {r.query_id: r for r in chat_complete(df.repartition(3), FlakyChat(),
                                                batch_size=5, max_retries=1).collect()}
    assert sorted(out) == list(range(11))
    for i, p in prompts:
        if i % 4 == 0:
            assert out[i].response is None and out[i].error
        else:
            assert out[i].error is None
            assert json.loads(out[i].response)["choices"][0]["message"]["content"] == "echo " + p


def test_parse_chat_reply_problems(spark):
    # Made-up replies of a chat endpoint for the test.
    rows = [(1, 200, response_body("hi")), (2, 429, '{"error": {"code": "RATE_LIMIT"}}'),
            (3, 500, None), (4, 200, '{"choices": [{"message": {"content": "cut'),
            (5, 200, '{"choices": []}'), (6, 200, '{"choices": [{"message": {"content": null}}]}'),
            (7, 200, '{"choices": [{"message": {"content": "one"}}, {"message": {"content": "two"}}]}'),
            (8, 200, '{"object": "x"}')]
    df = spark.createDataFrame(rows, "reply_id long, status_code int, body string")
    c, p = parse_chat_reply("body", "status_code")
    got = {r.reply_id: (r.content, r.problem) for r in df.select("reply_id", c, p).collect()}
    assert got == {1: ("hi", None), 2: (None, "http_error"), 3: (None, "http_error"),
                   4: (None, "bad_json"), 5: (None, "no_choice"), 6: (None, "null_content"),
                   7: ("one", None), 8: (None, "no_choice")}


def test_score_requests_rows_and_errors(spark):
    # Made-up request log for the test; 4 retries 3 with a later body.
    rows = [(1, "c", 10, '{"dataframe_split": {"columns": ["query"], "data": [["a"], ["b"]]}}'),
            (2, "c", 11, '{"dataframe_split": {"data": [["caf\\u00e9"], [5], [null], ["café", "x"], []]}}'),
            (3, "c", 12, '{"dataframe_split": {"data": []}}'),
            (3, "c", 13, '{"dataframe_split": {"data": [["late retry"]]}}'),
            (4, "c", 14, '{"inputs": [["a"]]}'), (5, "c", 15, None), (6, "c", 16, '{"dataframe')]
    df = spark.createDataFrame(rows, "request_id long, client_id string, t long, body string") \
        .withColumn("received_at", F.timestamp_seconds("t"))
    calls = []

    def answer_fn(texts):
        calls.append(texts.count())
        return texts.select("qkey", F.upper("question").alias("answer"))

    got = {r.request_id: tuple(r)[1:] for r in score_requests(spark, df, answer_fn).collect()}
    assert got[1] == (2, ["A", "B"], None)
    assert got[2] == (5, ["CAFÉ", None, None, "CAFÉ", None], None)
    assert got[3] == (0, [], None)
    assert got[4] == got[5] == got[6] == (None, None, "bad_request")
    assert calls == [3]


def test_replies_are_parsed_once_a_row(spark):
    facts = parse_facts(reply_content("response"))
    assert str(facts).count("try_parse_json") == 6  # three for the reply, three for its content
