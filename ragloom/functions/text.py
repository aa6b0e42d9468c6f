"""Column functions over note text: tokens, stripping, truncation.

A word token is a maximal run of characters that are not Unicode
White_Space. The word functions are JVM-side expressions, so they stay
inside whole-stage code generation and need no Python worker; subword
tokens are counted by the embedding model's own tokenizer in pandas UDFs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ragloom.session import ship_package

# The Unicode White_Space characters: tab, LF, VT, FF, CR, space, NEL,
# no-break space, ogham space mark, en quad through hair space (U+2000 to
# U+200A), line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex classes for the same set (used inside Spark expressions).
JAVA_WS = r"\p{IsWhite_Space}"
JAVA_TOKEN = r"[^\p{IsWhite_Space}]+"

# Python regex for a word token, for code that runs in Python workers.
PY_TOKEN = re.compile("[^" + re.escape(WHITE_SPACE) + "]+")

SHORT_CHARS = 32  # of texts whose subword counts are remembered
SHORT_TEXTS = 1 << 16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text: Column | str) -> Column:
    """Number of word tokens; null for null text, 0 for empty or blank."""
    return F.regexp_count(_col(text), F.lit(JAVA_TOKEN)).cast("bigint")


def strip_ws(text: Column | str) -> Column:
    """Remove leading and trailing Unicode White_Space; null stays null."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def plain_words(text: Column | str) -> Column:
    """The lower-cased runs of letters, combining marks and numbers of a text,
    in order and repeated; none for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def truncate_words(text: Column | str, max_tokens: int) -> Column:
    """Cut text just after the end of its ``max_tokens``-th word token.

    Texts with at most ``max_tokens`` tokens come back unchanged, trailing
    white space included; the kept part keeps its original spacing.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    t = _col(text)
    # Possessive quantifiers keep the match linear in the text length.
    head = rf"\A(?:{JAVA_WS}*+[^{JAVA_WS}]++){{{max_tokens}}}"
    return F.when(word_count(t) <= max_tokens, t).otherwise(
        F.regexp_extract(t, head, 0))


def py_word_spans(text: str) -> list[tuple[int, int]]:
    """(start, end) character offsets of every word token of ``text``."""
    return [m.span() for m in PY_TOKEN.finditer(text)]


def py_strip(text: str) -> str:
    return text.strip(WHITE_SPACE)


def subword_model(spark: SparkSession, model_file: str):
    """A broadcast sentencepiece model and the function that opens it.

    The file is read on the driver, so a missing or broken one fails at once.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    SentencePieceProcessor(model_proto=model)
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def subword_counter(model: bytes):
    """A function from a text to its number of subword tokens, start token included.

    Words repeat, so the counts of short texts are remembered.
    """
    tokenizer = SentencePieceProcessor(model_proto=model)
    count = lambda text: len(tokenizer.encode(text)) + 1
    short = lru_cache(SHORT_TEXTS)(count)
    return lambda text: short(text) if len(text) <= SHORT_CHARS else count(text)


def subword_count(spark: SparkSession, model_file: str):
    """A function that turns a text column into its number of subword tokens,
    with one for the start token; null stays null."""
    shared = subword_model(spark, model_file)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = subword_counter(shared.value)
        for texts in batches:
            yield pd.Series([None if t is None else tokens(t) for t in texts], dtype="Int64")

    return count
