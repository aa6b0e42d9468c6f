"""Scoring a log of serving requests in the tabular split format.

A request body looks like ``{"dataframe_split": {"columns": [...],
"data": [[question], ...]}}``. Client retries repeat a request id; each id
is answered once, from its earliest received row. Every distinct question
text in the log is answered once by the notes question-answering chain,
then the answers are put back in each request's row order. Bodies that are
not JSON or lack a ``dataframe_split.data`` array become error rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.generation import strict_json

BAD_REQUEST = "bad_request"


def earliest_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: the body of its earliest received row."""
    best = requests.groupBy("request_id").agg(
        F.min(F.struct("received_at", "body")).alias("_b"))
    return best.select("request_id", F.col("_b.body").alias("body"))


def request_rows(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests with n_rows and validity, one row per data row).

    A data row's question is its first cell when that cell is a JSON
    string (escaped non-ASCII decodes to the same text); other rows have a
    null question.
    """
    v = strict_json(F.col("body"))
    data = F.try_variant_get(v, "$.dataframe_split.data", "array<variant>")
    parsed = requests.select("request_id", data.alias("_data"))
    heads = parsed.select("request_id", F.size("_data").cast("int").alias("n_rows"),
                          F.col("_data").isNotNull().alias("valid"))
    heads = heads.withColumn("n_rows", F.when(F.col("valid"), F.col("n_rows")))
    cell = F.try_variant_get(F.col("_row"), "$[0]", "variant")
    question = F.when(F.schema_of_variant(cell) == "STRING",
                      F.try_variant_get(F.col("_row"), "$[0]", "string"))
    rows = (parsed.where(F.col("_data").isNotNull())
                  .select("request_id", F.posexplode("_data").alias("pos", "_row"))
                  .select("request_id", "pos", question.alias("question")))
    return heads, rows


def score_requests(spark: SparkSession, requests: DataFrame, answer_fn) -> DataFrame:
    """(request_id, n_rows, predictions, error): one row per request id.

    ``answer_fn(questions)`` takes a DataFrame (qkey, question) of distinct
    question texts and returns one (qkey, answer) row per text.
    """
    heads, rows = request_rows(earliest_requests(requests))
    texts = (rows.where(F.col("question").isNotNull()).select("question").distinct()
                 .select(F.col("question").alias("qkey"), "question"))
    answers = answer_fn(texts).select("qkey", "answer")
    scored = rows.join(answers, rows["question"] == answers["qkey"], "left") \
                 .select("request_id", "pos", F.when(F.col("question").isNotNull(),
                                                     F.col("answer")).alias("answer"))
    preds = scored.groupBy("request_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "answer"))),
                    lambda s: s["answer"]).alias("_p"))
    out = heads.join(preds, "request_id", "left")
    return out.select(
        "request_id", "n_rows",
        F.when(F.col("valid"), F.coalesce("_p", F.array().cast("array<string>")))
         .alias("predictions"),
        F.when(~F.col("valid"), F.lit(BAD_REQUEST)).alias("error"))
