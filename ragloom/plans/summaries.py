"""Summaries of long chunks, made once ahead of querying.

Chunks longer than the short-text limit get one summary request each. The
summaries table is versioned beside the chunk table and keyed by chunk id
and text hash, so a rerun only asks the model about chunks that are new,
changed, or failed last time; summaries of chunks that disappeared drop
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.chat import CHUNK_SUMMARY_TEMPLATE
from ragloom.functions.text import word_count
from ragloom.operators.chunking import SHORT_TEXT_TOKENS
from ragloom.operators.generation import (chat_complete, chat_request, reply_content,
                                          render_template)
from ragloom.operators.index import IndexStore
from ragloom.session import materialize

OUT_COLS = ["chunk_id", "text_hash", "id", "chunk_no", "summary", "error"]


def summarise_long_chunks(spark: SparkSession, chunks: DataFrame, model, root: str,
                          min_tokens: int = SHORT_TEXT_TOKENS,
                          template: str = CHUNK_SUMMARY_TEMPLATE) -> DataFrame:
    """(id, chunk_no, summary, error) for every chunk over ``min_tokens``."""
    store = IndexStore(spark, root)
    long = (chunks.where(word_count("chunk_exploded") > min_tokens)
                  .select("chunk_id", "id", "chunk_no", "chunk_exploded",
                          F.sha2("chunk_exploded", 256).alias("text_hash")))
    keys = ["chunk_id", "text_hash"]
    if store.exists():
        done = store.read().where(F.col("summary").isNotNull()) \
                    .join(long.select(*keys), keys, "left_semi")
    else:
        done = None
    todo = long if done is None else long.join(done.select(*keys), keys, "left_anti")
    reqs = materialize(todo.select(*keys, "id", "chunk_no", chat_request(
        render_template(template, {"context": "chunk_exploded"})).alias("request")),
        spark, "summary-requests")
    replies = chat_complete(reqs, model, key="chunk_id")
    fresh = reqs.join(replies, "chunk_id").select(
        *keys, "id", "chunk_no", reply_content("response").alias("summary"), "error")
    table = fresh if done is None else done.select(*OUT_COLS).unionByName(fresh)
    v = store.write(table, {"key": ["chunk_id"], "min_tokens": min_tokens,
                            "model_id": getattr(model, "id", "unknown")})
    return store.read(v).select("id", "chunk_no", "summary", "error")
