"""Prompts, chat requests, model calls and reply parsing.

Everything but the model call is a JVM-side expression: contexts are
``array_join``, templates are ``concat`` of literal parts and columns,
requests are ``to_json`` and replies are parsed through the variant type.
The model runs in ``mapInPandas`` with bounded batches, retries and an
error column, so one failing request never fails the job.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTEXT_SEPARATOR = "\n\n"
MAX_IN_FLIGHT = 16
_SLOT = re.compile(r"\{(\w+)\}")

HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
NO_CHOICE = "no_choice"
NULL_CONTENT = "null_content"
NO_DATA = "no_data"
WRONG_DIMENSION = "wrong_dimension"


def stuff_context(hits: Column | str) -> Column:
    """Non-null elements of a hit list, in order, joined by a blank line.

    Elements are not altered; an all-null list gives the empty string.
    """
    h = F.col(hits) if isinstance(hits, str) else hits
    return F.array_join(F.filter(h, lambda x: x.isNotNull()), CONTEXT_SEPARATOR)


def render_template(template: str, values: dict[str, Column | str]) -> Column:
    """Fill every ``{slot}`` of ``template`` with its column, verbatim.

    Null values fill as the empty string. Values are never re-scanned for
    slots, and braces, quotes and percent signs inside them stay as they
    are. Unknown slots raise.
    """
    parts: list[Column] = []
    pos = 0
    for m in _SLOT.finditer(template):
        name = m.group(1)
        if name not in values:
            raise KeyError(f"template slot {{{name}}} has no value")
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        v = values[name]
        v = F.col(v) if isinstance(v, str) else v
        parts.append(F.coalesce(v.cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def chat_request(prompt: Column | str, max_tokens: int | None = None) -> Column:
    """JSON chat request: one user message holding the prompt verbatim."""
    p = F.col(prompt) if isinstance(prompt, str) else prompt
    msg = F.array(F.struct(F.lit("user").alias("role"), p.alias("content")))
    fields = [msg.alias("messages")]
    if max_tokens is not None:
        fields.append(F.lit(int(max_tokens)).alias("max_tokens"))
    return F.to_json(F.struct(*fields))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often it is used.

    A repeated expression is otherwise computed at every place, and nested
    ones multiply.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def strict_json(body: Column) -> Column:
    """``body`` as a variant, or null unless all of it is one JSON value.

    The parser stops after the first value, so text behind it would pass. Such
    text breaks the value's use as the only element of a list or object. Of
    names that repeat within an object, which is valid, the last counts; the
    session's parser is set to accept them.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def parsed(text: Column) -> Column:
        element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
        member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
        alone = F.size(F.try_variant_get(element, "$", "array<variant>")) == 1
        return F.when(alone & member.isNotNull(), F.try_parse_json(text))

    return once(body, parsed)


def _call_with_retries(model, requests: list[str], retries: int, backoff: float):
    err = None
    for attempt in range(retries + 1):
        try:
            out = model.complete(requests)
            if len(out) != len(requests):
                raise ValueError("model returned %d replies for %d requests"
                                 % (len(out), len(requests)))
            return list(out), None
        except Exception as e:  # the model is caller code; any failure is retried
            err = f"{type(e).__name__}: {e}" or "model call failed"
            if attempt < retries and backoff > 0:
                time.sleep(backoff * (2 ** attempt))
    return None, err


def chat_complete(requests: DataFrame, model, key: str | list[str] = "query_id",
                  request_col: str = "request", batch_size: int = 16,
                  max_retries: int = 2, backoff_seconds: float = 0.2,
                  max_in_flight: int = MAX_IN_FLIGHT) -> DataFrame:
    """Run ``model`` on every request: (*key, response, error), one row each.

    Requests go to the model in batches of at most ``batch_size``; a failed
    batch is retried, then split into single requests, each retried, so a
    response only ever depends on its own request. A request that still
    fails gets a null response and a non-empty error. Retries wait
    ``backoff_seconds``, doubled each time. At most ``max_in_flight`` tasks
    call the model at once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    schema = T.StructType([requests.schema[k] for k in keys] +
                          [T.StructField("response", T.StringType()),
                           T.StructField("error", T.StringType())])
    src = requests.select(*keys, request_col).repartition(max_in_flight)

    def run(batches):
        m = model.load()
        for pdf in batches:
            reqs = pdf[request_col].tolist()
            resp: list = [None] * len(reqs)
            errs: list = [None] * len(reqs)
            for lo in range(0, len(reqs), batch_size):
                idx = list(range(lo, min(lo + batch_size, len(reqs))))
                live = [i for i in idx if reqs[i] is not None]
                for i in idx:
                    if reqs[i] is None:
                        errs[i] = "null request"
                if not live:
                    continue
                out, err = _call_with_retries(m, [reqs[i] for i in live],
                                              max_retries, backoff_seconds)
                if out is not None:
                    for i, r in zip(live, out):
                        resp[i] = r
                    continue
                for i in live:
                    one, err1 = _call_with_retries(m, [reqs[i]], max_retries,
                                                   backoff_seconds)
                    if one is not None:
                        resp[i] = one[0]
                    else:
                        errs[i] = err1 or err or "model call failed"
            out_pdf = pdf[keys].copy()
            out_pdf["response"] = resp
            out_pdf["error"] = errs
            yield out_pdf

    return src.mapInPandas(run, schema)


def parse_chat_reply(body: Column | str, status: Column | str | None = None):
    """(content, problem) columns of a raw chat reply.

    problem is the first of http_error, bad_json, no_choice, null_content
    that applies, else null; content is the first choice's message content
    exactly as decoded, null whenever problem is set.
    """
    b = F.col(body) if isinstance(body, str) else body
    status = F.col(status) if isinstance(status, str) else status

    def checked(v: Column) -> Column:
        choices = F.try_variant_get(v, "$.choices", "array<variant>")
        content = F.try_variant_get(v, "$.choices[0].message.content", "string")
        problem = F.when(F.lit(False) if status is None else status != 200, F.lit(HTTP_ERROR))
        problem = (problem.when(v.isNull(), F.lit(BAD_JSON))
                          .when(choices.isNull() | (F.size(choices) == 0), F.lit(NO_CHOICE))
                          .when(content.isNull(), F.lit(NULL_CONTENT)))
        return F.struct(content.alias("content"), problem.alias("problem"))

    reply = once(strict_json(b), checked)
    content = once(reply, lambda r: F.when(r["problem"].isNull(), r["content"]))
    return content.alias("content"), reply["problem"].alias("problem")


def parse_embedding_reply(body: Column | str, status: Column | str, dim: int):
    """(vector, problem) columns of a raw embedding reply."""
    b = F.col(body) if isinstance(body, str) else body
    s = F.col(status) if isinstance(status, str) else status
    v = strict_json(b)
    data = F.try_variant_get(v, "$.data", "array<variant>")
    emb = F.try_variant_get(v, "$.data[0].embedding", "array<float>")
    problem = (F.when(s != 200, F.lit(HTTP_ERROR))
                .when(v.isNull(), F.lit(BAD_JSON))
                .when(data.isNull() | (F.size(data) == 0) | emb.isNull(), F.lit(NO_DATA))
                .when(F.size(emb) != dim, F.lit(WRONG_DIMENSION)))
    return F.when(problem.isNull(), emb).alias("vector"), problem.alias("problem")


def reply_content(response: Column | str) -> Column:
    """First choice's content of a model reply (null if it has none)."""
    content, problem = parse_chat_reply(response)
    return content
