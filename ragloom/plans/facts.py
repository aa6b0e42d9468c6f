"""Free-text notes as records of component, fault and cause.

Every chunk goes to a chat model that lists its faults as JSON. Replies are
checked before they are used and kept in a ledger, so a later run sends only
texts without a valid reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.chat import FACTS_TEMPLATE
from ragloom.functions.text import strip_ws
from ragloom.operators.generation import chat_request, once, render_template, reply_content, strict_json
from ragloom.operators.ledger import complete_once

MEMBERS = ["component", "fault", "cause"]
BAD_REPLY = "bad_reply"
_FACTS = "array<struct<" + ",".join(f"{m}:string" for m in MEMBERS) + ">>"


def parse_facts(content: Column) -> Column:
    """The records in a reply, or null unless it is a JSON array of objects in
    which every member is a string, null or missing. Other members are dropped."""
    items = F.try_variant_get(strict_json(content), "$", "array<variant>")

    def valid(item: Column) -> Column:
        out = F.schema_of_variant(item).startswith("OBJECT")
        for m in MEMBERS:
            value = F.try_variant_get(item, f"$.{m}", "variant")
            out &= value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
        return out

    record = lambda item: F.struct(*[F.try_variant_get(item, f"$.{m}", "string").alias(m) for m in MEMBERS])
    return once(items, lambda found: F.when(F.forall(found, lambda i: F.coalesce(valid(i), F.lit(False))),
                                            F.transform(found, record)))


def extract_facts(spark: SparkSession, chunks: DataFrame, model, root: str, **options) -> DataFrame:
    """(id, chunk_no, facts, error) for every chunk; replies are kept under ``root``.

    Blank chunks are not sent and have no facts. A failed call or an invalid
    reply gives null facts and an error. ``options`` go to ``complete_once``.
    """
    key = ["id", "chunk_no"]
    blank = F.length(strip_ws("chunk_exploded")) == 0
    requests = chunks.where(~blank).select(*key, chat_request(
        render_template(FACTS_TEMPLATE, {"context": "chunk_exploded"})).alias("request"))
    replies = complete_once(spark, requests, model, root, key,
                            is_valid=parse_facts(reply_content("response")).isNotNull(), **options)
    facts = parse_facts(reply_content("response"))
    found = replies.select(*key, facts.alias("facts"), F.when(F.col("error").isNotNull(), F.col("error"))
                           .when(facts.isNull(), F.lit(BAD_REPLY)).alias("error"))
    empty = chunks.where(blank).select(*key, F.array().cast(_FACTS).alias("facts"),
                                       F.lit(None).cast("string").alias("error"))
    return found.union(empty)
