"""Proposals for open faults: how the most similar faults were resolved.

A search of the index against itself. The rows of notes without a resolution
are the questions, the rows of resolved notes the candidates, and a note is as
near as its nearest pair of rows. Rows are sorted by the nearest of a few
pivots, so that most pairs of distant tiles are never compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragloom.functions.text import strip_ws
from ragloom.operators.ivf import assign_cell
from ragloom.operators.search import DISTANCE_DECIMALS, nearest

PIVOTS = 64


def propose_resolutions(spark: SparkSession, index: DataFrame, dim: int, k: int = 5, vec: str = "embeddings",
                        text_col: str = "chunk_exploded") -> DataFrame:
    """(id, rank, similar_id, distance, resolution_notes) for every open note.

    ``index`` is a notes index keyed by (id, ``text_col``). A note is open if
    ``resolution_notes`` is null or blank on all its rows. Each open note gets
    the ``k`` nearest notes with a resolution, by (squared distance rounded to
    6 decimals, id), and of each its nearest resolved row.
    """
    filled = F.coalesce(F.length(strip_ws("resolution_notes")), F.lit(0)) > 0
    open_ids = index.groupBy("id").agg(F.max(filled).alias("_filled")).where(~F.col("_filled")).select("id")
    asked = index.join(open_ids, "id", "left_semi").select(F.struct("id", text_col).alias("row"), vec)
    pivots = [r[0] for r in index.orderBy(F.xxhash64("id", text_col)).select(vec).limit(PIVOTS).collect()]
    place = (lambda v: assign_cell(v, np.array(pivots), spark)) if pivots else None
    resolved = index.where(filled)
    hits = nearest(spark, resolved, asked, k=k, dim=dim, key_cols=["id", text_col], vec=vec, qid="row", qvec=vec,
                   group_col="id", round_groups=True, place=place)
    # The k nearest notes of an open note are among those of its rows.
    best = F.min(F.struct(F.round("distance", DISTANCE_DECIMALS).alias("by"), text_col, "distance")).alias("b")
    pairs = hits.groupBy(F.col("query_id.id").alias("id"), F.col("id").alias("similar_id")).agg(best)
    order = Window.partitionBy("id").orderBy("b.by", "similar_id")
    top = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("id", "rank", "similar_id", F.col(f"b.{text_col}").alias(text_col), F.col("b.distance").alias("distance"))
    notes = resolved.select(F.col("id").alias("similar_id"), text_col, "resolution_notes")
    return top.join(notes, ["similar_id", text_col]).select("id", "rank", "similar_id", "distance", "resolution_notes")
