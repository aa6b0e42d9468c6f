"""Question answering over search hits: context, prompt, model, answer.

For a table of questions and their hits, each question gets exactly one
output row, with or without hits and even when the model fails: the hits
are grouped per question in rank order, stuffed into one context, written
into a prompt template and sent as one chat request. Requests and replies
are persisted before they are joined back, so model calls are never
repeated by a later action or a task retry of a downstream stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.generation import (MAX_IN_FLIGHT, chat_complete, chat_request, reply_content,
                                          render_template, stuff_context)
from ragloom.session import materialize


def hit_lists(hits: DataFrame, columns: dict[str, str], key: str = "query_id",
              order: str = "rank") -> DataFrame:
    """One row per question: an array per requested hit column, in rank order.

    ``columns`` maps an output name to a hit column.
    """
    entries = F.sort_array(F.collect_list(F.struct(
        F.col(order).alias("_o"), *[F.col(c).alias(n) for n, c in columns.items()])))
    g = hits.groupBy(key).agg(entries.alias("_h"))
    return g.select(key, *[F.transform("_h", _field(n)).alias(n) for n in columns])


def _field(name: str):
    return lambda e: e[name]


def prepare(spark: SparkSession, questions: DataFrame, hits: DataFrame, *, template: str,
            context_col: str, sources: dict[str, str], key: str = "query_id",
            question_col: str = "question", max_tokens: int | None = None) -> DataFrame:
    """(key, question, *sources, request): one written row per question.

    ``sources`` maps output array columns to hit columns (for example
    ``{"source_ids": "id"}``); they are empty arrays for questions without
    hits. The context is the hits' ``context_col`` values in rank order,
    nulls skipped, joined by blank lines.
    """
    lists = hit_lists(hits, {"_ctx": context_col, **sources}, key=key)
    q = questions.select(key, question_col).join(lists, key, "left")
    prompt = render_template(template, {"question": F.col(question_col),
                                        "context": stuff_context("_ctx")})
    src_cols = []
    for name, c in sources.items():
        empty = F.array().cast(f"array<{hits.schema[c].dataType.simpleString()}>")
        src_cols.append(F.coalesce(F.col(name), empty).alias(name))
    return materialize(q.select(key, question_col, *src_cols, chat_request(prompt, max_tokens).alias("request")),
                       spark, "qa-requests")


def answer(spark: SparkSession, questions: DataFrame, hits: DataFrame, *, model, sources: dict[str, str],
           key: str = "query_id", question_col: str = "question", batch_size: int = 16,
           max_in_flight: int = MAX_IN_FLIGHT, **options) -> DataFrame:
    """(key, question, answer, *sources, error): one row per question.

    ``sources`` and ``options`` are those of ``prepare``.
    """
    prepared = prepare(spark, questions, hits, sources=sources, key=key, question_col=question_col, **options)
    replies = materialize(chat_complete(prepared, model, key=key,
                                        batch_size=batch_size,
                                        max_in_flight=max_in_flight),
                          spark, "qa-replies")
    return (prepared.join(replies, key, "left")
                    .select(key, question_col,
                            reply_content("response").alias("answer"),
                            *sources.keys(),
                            "error"))
