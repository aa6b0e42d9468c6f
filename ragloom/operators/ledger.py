"""Model replies that outlive the run that paid for them.

A ledger is a stored table of replies keyed by the hash of model and request.
Requests are sent a batch at a time, and every batch is stored before the next
one starts. So a run that is stopped loses at most one batch, and a later run
sends only requests without a valid reply. Equal requests are sent once. Batches
grow with very large runs, so that storing them does not take most of the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.generation import chat_complete
from ragloom.operators.segments import SegmentedTable
from ragloom.session import materialize, new_work_dir

BATCH_REQUESTS = 50_000
MOST_BATCHES = 32


def complete_once(spark: SparkSession, requests: DataFrame, model, root: str, key: list[str],
                  request_col: str = "request", is_valid: Column | None = None,
                  batch_requests: int = BATCH_REQUESTS, most_batches: int = MOST_BATCHES, **options) -> DataFrame:
    """(*key, response, error), one row per request, like ``chat_complete``.

    Replies are stored under ``root``. Failed calls are stored too, and sent
    again by the next run, as are replies for which ``is_valid``, a condition on
    the column ``response``, is not true. ``options`` go to ``chat_complete``.
    """
    name = getattr(model, "id", type(model).__name__)
    hashed = materialize(requests.select(*key, request_col, F.sha2(F.concat_ws("\n", F.lit(name), request_col), 256)
                                         .alias("request_hash")), spark, "hashed-requests")
    ledger = SegmentedTable(spark, root, ["request_hash"])
    if not ledger.exists():
        ledger.replace(spark.createDataFrame([], "request_hash string, response string, error string"), {})
    good = F.col("response").isNotNull() if is_valid is None else F.coalesce(is_valid, F.lit(False))
    todo = hashed.where(F.col(request_col).isNotNull()).join(ledger.read().where(good), "request_hash", "left_anti") \
        .groupBy("request_hash").agg(F.first(request_col).alias(request_col))
    todo = materialize(todo, spark, "open-requests")
    batches = min(todo.count() // batch_requests + 1, most_batches)
    # A folder for each batch, so that none reads the requests of the others.
    path = new_work_dir(spark, "request-batches")
    todo.withColumn("batch", F.pmod(F.xxhash64("request_hash"), F.lit(batches))).repartition("batch") \
        .write.partitionBy("batch").parquet(path)
    dealt = spark.read.schema(todo.schema.add("batch", "long")).parquet(path)
    for i in range(batches):
        batch = dealt.where(F.col("batch") == i)
        ledger.update(chat_complete(batch, model, key="request_hash", request_col=request_col, **options))
    missing = F.when(F.col(request_col).isNull(), F.lit("null request"))
    return hashed.join(ledger.read(), "request_hash", "left") \
        .select(*key, F.when(missing.isNull(), F.col("response")).alias("response"),
                F.coalesce(missing, F.col("error")).alias("error"))
