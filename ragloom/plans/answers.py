"""A table of answers that follows the notes it was drawn from.

Each run brings the notes index level, searches it for every question and asks
the chat model only where the request differs from the stored one or its last
call failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.chat import QA_TEMPLATE
from ragloom.operators.generation import chat_complete, reply_content
from ragloom.operators.index import IndexStore
from ragloom.operators.segments import SegmentedTable
from ragloom.plans import qa
from ragloom.plans.notes import sync_notes_index
from ragloom.session import materialize

COLUMNS = ["query_id", "question", "answer", "source_ids", "error", "renewed"]


def refresh_answers(spark: SparkSession, questions: DataFrame, notes: DataFrame, embedder, model,
                    root: str, search) -> DataFrame:
    """(query_id, question, answer, source_ids, error, renewed), one row per question.

    ``notes`` are the current notes, ``search(questions, index)`` finds their
    hits with resolution_notes, and index and answers are stored under ``root``.
    ``renewed`` says whether this run asked the model.
    """
    index = sync_notes_index(spark, IndexStore(spark, f"{root}/index"), notes, embedder)
    prepared = qa.prepare(spark, questions, search(questions, index), template=QA_TEMPLATE,
                          context_col="resolution_notes", sources={"source_ids": "id"})
    table = SegmentedTable(spark, f"{root}/answers", ["query_id"])
    if not table.exists():
        table.replace(prepared.limit(0).select("query_id", "question", F.lit("").alias("answer"), "source_ids",
                                               F.lit("").alias("error"), F.lit(True).alias("renewed"), "request"), {})
    kept = table.read().where(F.col("error").isNull()).select("query_id", "request", "answer")
    same = ["query_id", "request"]
    asked = prepared.join(kept.select(*same), same, "left_anti")
    replies = materialize(chat_complete(asked, model).select(
        "query_id", reply_content("response").alias("answer"), "error", F.lit(True).alias("renewed")), spark, "replies")
    old = prepared.join(kept, same).select("query_id", "answer", F.lit(None).cast("string").alias("error"),
                                           F.lit(False).alias("renewed"))
    rows = prepared.join(replies.union(old), "query_id").select(*COLUMNS, "request")
    table.replace(rows, {})
    return table.read().select(*COLUMNS)
