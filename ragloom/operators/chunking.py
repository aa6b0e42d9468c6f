"""Chunking operators: turn note texts and manual pages into chunk rows.

The splitter runs in an Arrow-batched pandas UDF; the UDF call is written
inline inside ``posexplode`` so Spark plans it once. Short texts are gated
by a JVM-side token count and never reach Python: the UDF receives null
for them and returns at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions.counted_splitter import split_counted
from ragloom.functions.splitter import pack_pages, split_text
from ragloom.functions.text import subword_counter, subword_model, word_count

CHUNK_SIZE = 500
CHUNK_OVERLAP = 50
SHORT_TEXT_TOKENS = 250  # half the chunk size: such texts stay whole

_PAGE_CHUNK = T.ArrayType(T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("first_page", T.IntegerType()),
    T.StructField("last_page", T.IntegerType()),
]))


def split_column(text: Column | str, size: int = CHUNK_SIZE,
                 overlap: int = CHUNK_OVERLAP) -> Column:
    """array<string> of the chunks of each text (see ``split_text``)."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _split(s: pd.Series) -> pd.Series:
        return s.map(lambda t: None if t is None else split_text(t, size, overlap))

    return _split(F.col(text) if isinstance(text, str) else text)


def note_chunks_column(text: Column | str, size: int = CHUNK_SIZE,
                       overlap: int = CHUNK_OVERLAP,
                       short_tokens: int = SHORT_TEXT_TOKENS) -> Column:
    """Chunks of a note text: short texts stay whole and unstripped.

    Null gives null (so no chunk after exploding); a text of at most
    ``short_tokens`` tokens gives itself, empty and blank texts included;
    longer texts are stripped and split.
    """
    t = F.col(text) if isinstance(text, str) else text
    # Written so that the words of a text are counted once, and only where there
    # is room for so many: words are at least one character and one space apart.
    long = (F.length(t) > 2 * short_tokens) & (word_count(t) > short_tokens)
    split = split_column(F.when(long, t), size, overlap)
    return F.coalesce(split, F.when(t.isNotNull(), F.array(t)))


def subword_chunks(spark: SparkSession, model_file: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                   short_tokens: int = SHORT_TEXT_TOKENS):
    """A function from a text column to its chunks, as in ``note_chunks_column``
    but with limits in the tokens of a sentencepiece model, start token included."""
    shared = subword_model(spark, model_file)

    @F.pandas_udf("array<string>")
    def chunks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = subword_counter(shared.value)
        whole = lambda t: count(t) <= short_tokens
        for texts in batches:
            yield texts.map(lambda t: None if t is None else [t] if whole(t) else split_counted(t, count, size, overlap))

    return chunks


def explode_chunks(df: DataFrame, text_col: str, keep: list[str],
                   chunk_col: str = "chunk_exploded", size: int = CHUNK_SIZE,
                   overlap: int = CHUNK_OVERLAP,
                   short_tokens: int = SHORT_TEXT_TOKENS, chunker=None) -> DataFrame:
    """One row per chunk of ``text_col``, carrying the ``keep`` columns.

    ``chunk_no`` counts from 0 in chunk order. Null texts give no rows;
    empty-string chunks (short empty texts) stay. ``chunker`` maps the text
    column to an array of chunks; by default limits count words.
    """
    chunks = chunker(F.col(text_col)) if chunker else note_chunks_column(text_col, size, overlap, short_tokens)
    return (df.select(*keep, F.posexplode(chunks).alias("chunk_no", chunk_col))
              .withColumn("chunk_no", F.col("chunk_no").cast("int"))
              .where(F.col(chunk_col).isNotNull()))


def chunk_size_report(df: DataFrame, key: str, text_col: str,
                      short_tokens: int = SHORT_TEXT_TOKENS) -> DataFrame:
    """Per text with chunks: how it was chunked, for reviewing chunk sizes.

    Columns: key, source_tokens (tokens of the text), split (whether it was
    longer than ``short_tokens`` and so stripped and split), chunks, and the
    token counts of its smallest and largest chunk. The group-by combines
    map-side and a group never holds more than one text's chunks.
    """
    sized = df.select(key, text_col, word_count(text_col).alias("source_tokens"))
    rows = explode_chunks(sized, text_col, keep=[key, "source_tokens"])
    n = word_count("chunk_exploded")
    return (rows.groupBy(key, "source_tokens")
                .agg(F.count(F.lit(1)).cast("int").alias("chunks"),
                     F.min(n).alias("min_chunk_tokens"), F.max(n).alias("max_chunk_tokens"))
                .select(key, "source_tokens", (F.col("source_tokens") > short_tokens)
                        .alias("split"), "chunks", "min_chunk_tokens", "max_chunk_tokens"))


def split_rows(df: DataFrame, key: str, text_col: str, out_col: str = "chunk",
               size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Split every text (no short-text gate): (key, chunk_no, chunk)."""
    return (df.select(key, F.posexplode(split_column(text_col, size, overlap))
                      .alias("chunk_no", out_col))
              .withColumn("chunk_no", F.col("chunk_no").cast("int")))


def drop_null_chunks(df: DataFrame, chunk_col: str = "chunk_exploded") -> DataFrame:
    """Drop rows whose chunk text is null; empty and blank chunks stay."""
    return df.where(F.col(chunk_col).isNotNull())


def chunk_id(*key_cols: Column | str) -> Column:
    """A stable chunk key that depends only on the given key values.

    The values are joined with a separator that cannot occur inside a
    rendered number, and string parts are length-prefixed, so different
    key tuples can never render the same id.
    """
    parts = []
    for c in key_cols:
        col = F.col(c) if isinstance(c, str) else c
        s = col.cast("string")
        parts.append(F.concat(F.length(s).cast("string"), F.lit(":"), s))
    return F.concat_ws("#", *parts)


def with_chunk_id(df: DataFrame, *key_cols: str, out: str = "chunk_id") -> DataFrame:
    return df.withColumn(out, chunk_id(*key_cols))


def page_chunks_column(pages: Column | str, pack_limit: int = SHORT_TEXT_TOKENS,
                       size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """array<struct<text, first_page, last_page>> of packed page chunks."""

    @F.pandas_udf(_PAGE_CHUNK)
    def _pack(s: pd.Series) -> pd.Series:
        def one(pg):
            if pg is None:
                return None
            return [{"text": t, "first_page": a, "last_page": b}
                    for t, a, b in pack_pages(list(pg), pack_limit, size, overlap)]
        return s.map(one)

    return _pack(F.col(pages) if isinstance(pages, str) else pages)


def chunk_pages(df: DataFrame, keep: list[str], content_col: str = "content",
                pack_limit: int = SHORT_TEXT_TOKENS, size: int = CHUNK_SIZE,
                overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """One row per packed chunk of each document's page array.

    Columns: ``keep``, chunk_no (from 0), chunk_exploded, first_page,
    last_page (1-based positions in the page array).
    """
    packed = page_chunks_column(content_col, pack_limit, size, overlap)
    return (df.select(*keep, F.posexplode(packed).alias("chunk_no", "c"))
              .select(*keep, F.col("chunk_no").cast("int").alias("chunk_no"),
                      F.col("c.text").alias("chunk_exploded"),
                      F.col("c.first_page").alias("first_page"),
                      F.col("c.last_page").alias("last_page")))
