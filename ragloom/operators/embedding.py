"""Embedding operators: add model vectors to text rows on executors.

The model is called from an iterator Arrow UDF, loaded once per task and
fed Arrow batches cut into bounded model batches. Null texts are never sent
to the model. ``embed_distinct`` embeds each distinct text once and joins
the vectors back, so repeated chunk texts cost one model call in total.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions.embedders import clean_vector
from ragloom.session import spread

VECTOR = T.ArrayType(T.FloatType())


def vector_array(vectors: list[np.ndarray | None]) -> pa.Array:
    """Vectors as one Arrow list array, copied whole instead of number by number."""
    ends = np.cumsum([0] + [0 if v is None else len(v) for v in vectors], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.float32), *[v for v in vectors if v is not None]])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=pa.array([v is None for v in vectors], pa.bool_()))


def embed_column(text: Column | str, embedder, batch_size: int = 256) -> Column:
    """array<float> of ``embedder``'s vector for each text.

    Null text gives null and is not sent; all-zero or missing results give
    null. Vectors depend only on their own text, never on batching.
    """

    @F.arrow_udf(VECTOR)
    def _embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = embedder.load()
        for texts in batches:
            # A model batch is passed on before the next one, so that a task
            # holds the vectors of one, however many texts arrive together.
            for lo in range(0, len(texts), batch_size):
                part = texts.slice(lo, batch_size).to_pylist()
                asked = [t for t in part if t is not None]
                vecs = model.embed(asked) if asked else []
                if len(vecs) != len(asked):
                    raise ValueError("embedder returned %d vectors for %d texts"
                                     % (len(vecs), len(asked)))
                found = iter(vecs)
                yield vector_array([None if t is None else clean_vector(next(found)) for t in part])

    return _embed(F.col(text) if isinstance(text, str) else text)


def embed_distinct(df: DataFrame, text_col: str, embedder, out_col: str = "vector",
                   batch_size: int = 256) -> DataFrame:
    """Add ``out_col`` = embedder(text_col), embedding each distinct text once.

    Rows are kept one for one, repeated rows included. The distinct step
    combines repeats map-side, so a text repeated in a third of all rows
    costs one shuffled row per task; the distinct texts are then spread
    over every core for the model calls.
    """
    distinct = df.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    texts = (spread(distinct, df.sparkSession)
             .select(text_col, embed_column(text_col, embedder, batch_size).alias(out_col)))
    return df.join(texts, text_col, "left")
