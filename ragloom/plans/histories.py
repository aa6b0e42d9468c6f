"""Summaries of groups of texts of any size, by rounds of model calls.

The texts of a group are packed into requests of a fixed token budget. If that
takes several requests, their replies are packed and summarised in turn, until
one reply is left. Each round shortens a group about twentyfold. Packing works on
running token sums inside slices of a group, so a group with a third of all texts
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragloom.functions.text import strip_ws, truncate_words, word_count
from ragloom.operators.chunking import CHUNK_SIZE, split_column
from ragloom.operators.generation import chat_complete, chat_request, render_template, reply_content, stuff_context
from ragloom.session import materialize

REQUEST_TOKENS = 2_500  # five chunks
SLICE_TEXTS = 20_000
REPLY_TOKENS = 100


def pack_texts(texts: DataFrame, group: str, longest: int, budget: int, slice_texts: int = SLICE_TEXTS) -> DataFrame:
    """(group, part, context): all texts of a group, joined to contexts of at
    most ``budget`` tokens.

    ``texts`` has the columns group, pos (unique in its group) and text, with
    at most ``longest`` tokens each. A context starts with the first text that
    begins at or after a multiple of ``budget - longest`` tokens, so it never
    runs over.
    """
    sizes = texts.groupBy(group).agg((F.count(F.lit(1)) / slice_texts).cast("int").alias("_slices"))
    placed = texts.join(sizes, group).withColumn("_slice", F.pmod(F.xxhash64("pos"), F.col("_slices") + 1))
    before = Window.partitionBy(group, "_slice").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(word_count("text")).over(before), F.lit(0))
    placed = placed.withColumn("_bin", F.floor(begin / (budget - longest)))
    entries = F.array_sort(F.collect_list(F.struct("pos", "text")))
    return placed.groupBy(group, "_slice", "_bin").agg(entries.alias("_texts")) \
        .select(group, F.struct("_slice", "_bin").alias("part"),
                stuff_context(F.transform("_texts", lambda t: t["text"])).alias("context"))


def summarise_groups(spark: SparkSession, texts: DataFrame, group: str, template: str, model,
                     budget: int = REQUEST_TOKENS, slice_texts: int = SLICE_TEXTS, **options) -> DataFrame:
    """(group, summary, error): one summary of all texts of each group.

    ``texts`` has the columns group, pos (unique in its group) and text. All of
    every text reaches the model: longer ones than a chunk are divided. No
    request exceeds ``budget`` tokens, instructions included. If a call of a group
    fails, its summary is null and ``error`` says why; others are not affected.
    """
    room = budget - len(template.split())
    pieces = F.when(word_count("text") > CHUNK_SIZE, split_column(
        F.when(word_count("text") > CHUNK_SIZE, F.col("text")), CHUNK_SIZE, 0)).otherwise(F.array("text"))
    level = texts.select(group, "pos", F.posexplode(pieces).alias("piece", "text")) \
        .select(group, F.struct("pos", "piece").alias("pos"), "text")
    done, longest = None, CHUNK_SIZE
    while True:
        requests = materialize(pack_texts(level, group, longest, room, slice_texts).select(
            group, "part", chat_request(render_template(template, {"context": "context"})).alias("request")),
            spark, "summary-requests")
        replies = materialize(chat_complete(requests, model, key=[group, "part"], **options)
                              .select(group, "part", reply_content("response").alias("text"), "error"),
                              spark, "summary-replies")
        state = replies.groupBy(group).agg(F.count(F.lit(1)).alias("parts"), F.min("error").alias("error"),
                                           F.min("text").alias("text"))
        over = (F.col("parts") == 1) | F.col("error").isNotNull()
        ready = state.where(over).select(group, F.when(F.col("error").isNull(), F.col("text")).alias("summary"), "error")
        done = ready if done is None else done.union(ready)
        rest = state.where(~over).select(group)
        if rest.isEmpty():
            return done
        level = replies.join(rest, group, "left_semi").select(
            group, F.col("part").alias("pos"), F.coalesce(truncate_words("text", REPLY_TOKENS), F.lit("")).alias("text"))
        longest = REPLY_TOKENS


def asset_histories(notes: DataFrame) -> DataFrame:
    """(asset_tag, pos, text): the fault and fix texts of every asset's notes,
    without notes that lack a tag or a fault text."""
    filled = lambda c: F.length(strip_ws(c)) > 0
    notes = notes.where(F.col("asset_tag").isNotNull() & filled("investigation_notes"))
    both = F.array(F.col("investigation_notes"), F.when(filled("resolution_notes"), F.col("resolution_notes")))
    return notes.select("asset_tag", "id", F.posexplode(both).alias("part", "text")).where("text is not null") \
        .select("asset_tag", F.struct("id", "part").alias("pos"), "text")
