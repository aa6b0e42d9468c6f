"""Inverted-file (IVF) vector index: k-means cells that route search.

Training uses MLlib ``KMeans`` (k-means|| initialisation, Lloyd steps),
then finishes with Lloyd steps of its own until every centroid equals the
mean of the vectors assigned to it, so the stored cells are a fixed point:
sizes sum to the row count, no cell is empty, and every row sits in the
cell of its nearest centroid. A cell that runs empty is re-seeded with the
row farthest from its own centroid, so the cell count stays at
min(cells, distinct vectors). Each step is a pandas-UDF assignment plus a
``Summarizer.mean`` per cell, which combines map-side; only the centroid
table (cells x dimension, bounded by the cell count) reaches the driver.

Search then compares a question only with rows of its ``nprobe`` nearest
cells (Jégou et al., 2011). The depth is a fixed setting, stored with the index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CELLS = 48
# How many of the cells nearest to a question are searched. The questions lie
# almost at right angles to every chunk, so their nearest chunks are spread over
# many cells and a shallow search would miss them.
DEFAULT_NPROBE = 40


def assign_cell(vec: str, centroids: np.ndarray, spark: SparkSession):
    """Column: id of the nearest centroid (squared L2; ties to the lower id)."""
    bc = spark.sparkContext.broadcast(np.asarray(centroids, dtype=np.float64))

    @F.pandas_udf(T.IntegerType())
    def _assign(s: pd.Series) -> pd.Series:
        C = bc.value
        csq = np.einsum("ij,ij->i", C, C)
        out = np.full(len(s), -1, dtype=np.int64)
        ok = np.fromiter((v is not None and len(v) == C.shape[1] for v in s),
                         dtype=bool, count=len(s))
        if ok.any():
            V = np.stack([np.asarray(v, dtype=np.float32) for v in s[ok]]).astype(np.float64)
            D = csq[None, :] - 2.0 * (V @ C.T)  # |v|^2 is the same for every cell
            out[ok] = np.argmin(D, axis=1)
        return pd.Series(out, dtype="Int32").where(out >= 0, None)

    return _assign(F.col(vec))


def _cell_means(vectors: DataFrame, vec: str, centroids: np.ndarray,
                spark: SparkSession) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cell ids, means, sizes) of the assignment to ``centroids``."""
    a = vectors.select(assign_cell(vec, centroids, spark).alias("cell"),
                       array_to_vector(F.col(vec)).alias("v"))
    rows = (a.groupBy("cell")
             .agg(vector_to_array(Summarizer.mean(F.col("v"))).alias("mean"),
                  F.count(F.lit(1)).alias("size"))
             .orderBy("cell").collect())
    ids = np.asarray([r["cell"] for r in rows], dtype=np.int64)
    means = np.asarray([r["mean"] for r in rows], dtype=np.float64)
    sizes = np.asarray([r["size"] for r in rows], dtype=np.int64)
    return ids, means, sizes


def _farthest_row(vectors: DataFrame, vec: str, centroids: np.ndarray,
                  spark: SparkSession) -> np.ndarray | None:
    """The vector farthest from its nearest centroid (one row reaches the driver)."""
    bc = spark.sparkContext.broadcast(np.asarray(centroids, dtype=np.float64))

    @F.pandas_udf(T.DoubleType())
    def _gap(s: pd.Series) -> pd.Series:
        C = bc.value
        csq = np.einsum("ij,ij->i", C, C)
        V = np.stack([np.asarray(v, dtype=np.float32) for v in s]).astype(np.float64)
        vsq = np.einsum("ij,ij->i", V, V)
        return pd.Series(np.maximum((vsq[:, None] + csq[None, :] - 2.0 * (V @ C.T)).min(1), 0.0))

    row = vectors.select(F.max_by(F.col(vec), _gap(F.col(vec))).alias("v")).first()
    return None if row is None or row["v"] is None else np.asarray(row["v"], dtype=np.float64)


def train_centroids(spark: SparkSession, vectors: DataFrame, vec: str, *,
                    cells: int = DEFAULT_CELLS, seed: int = 17, max_iter: int = 40,
                    refine_iter: int = 100, tol: float = 1e-7) -> DataFrame:
    """(cell_id, centroid array<double>, size) for the given vectors.

    Uses ``cells`` cells, or fewer when there are fewer distinct vectors;
    no cell is empty. Cell numbering and the local optimum reached depend
    on ``seed``.
    """
    # Kept in executor memory (spilling to disk) across the refinement
    # passes; a lost block is recomputed from the index files.
    v = vectors.select(vec).where(F.col(vec).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _train(spark, v, vec, cells, seed, max_iter, refine_iter, tol)
    finally:
        v.unpersist()


def _train(spark, v, vec, cells, seed, max_iter, refine_iter, tol) -> DataFrame:
    n_distinct = v.distinct().count()
    schema = "cell_id int, centroid array<double>, size bigint"
    if n_distinct == 0:
        return spark.createDataFrame([], schema)
    k = min(cells, n_distinct)
    if k == 1:
        centroids = np.asarray(v.first()[0], dtype=np.float64)[None, :]
    else:
        # MLlib stops once centres move less than its tolerance; the
        # refinement below then makes them exact means, so no pass of the
        # index is spent polishing what the refinement redoes anyway.
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-4,
                       featuresCol="features").fit(
            v.select(array_to_vector(F.col(vec)).alias("features")))
        centroids = np.asarray([c for c in model.clusterCenters()], dtype=np.float64)
    for _ in range(refine_iter):
        ids, means, sizes = _cell_means(v, vec, centroids, spark)
        if len(ids) < k:
            # Keep k cells: an empty cell restarts at the worst-served row.
            far = _farthest_row(v, vec, means, spark)
            centroids = np.vstack([means, far[None, :]])
            continue
        moved = float(np.max(np.abs(means - centroids[ids]))) > tol
        centroids = means
        if not moved:
            break
    ids, means, sizes = _cell_means(v, vec, centroids, spark)
    rows = [(int(i), [float(x) for x in m], int(s))
            for i, (m, s) in enumerate(zip(means, sizes))]
    return spark.createDataFrame(rows, schema)


def centroid_matrix(centroids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(matrix ordered by cell_id, sizes) of a centroid table (bounded size)."""
    rows = centroids.orderBy("cell_id").collect()
    mat = np.asarray([r["centroid"] for r in rows], dtype=np.float64)
    sizes = np.asarray([r["size"] for r in rows], dtype=np.int64)
    return mat, sizes


def nearest_cells(vec: str, centroids: np.ndarray, sizes: np.ndarray, nprobe: int, k: int,
                  spark: SparkSession):
    """Column: the cells a question searches, as an array of ids.

    They are its ``nprobe`` nearest cells, and more in distance order until
    they hold at least ``k`` rows, so a question gets k hits whenever it can.
    """
    bc = spark.sparkContext.broadcast((np.asarray(centroids, np.float64), np.asarray(sizes)))

    @F.pandas_udf("array<int>")
    def _cells(s: pd.Series) -> pd.Series:
        C, n = bc.value
        Q = np.stack([np.asarray(v, dtype=np.float32) for v in s]).astype(np.float64)
        order = np.argsort(np.einsum("ij,ij->i", C, C)[None, :] - 2.0 * (Q @ C.T), axis=1, kind="stable")
        reached = np.cumsum(n[order], axis=1)
        depth = np.maximum(nprobe, (reached < k).sum(1) + 1)
        return pd.Series([o[:d].astype(np.int32) for o, d in zip(order, depth)])

    return _cells(F.col(vec))


def store_by_cell(index: DataFrame, vec: str, centroids: np.ndarray,
                  spark: SparkSession, path: str) -> DataFrame:
    """Write index rows with their cell, partitioned by cell, and read back.

    Partition folders per cell let a search that probes few cells skip the
    files of all others.
    """
    (index.withColumn("cell", assign_cell(vec, centroids, spark))
          .write.mode("error").partitionBy("cell").parquet(path))
    return spark.read.parquet(path)
