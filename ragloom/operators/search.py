"""Nearest-neighbour search of question vectors against a vector index.

Questions and index rows are dealt into numbered blocks, and every pair of
blocks meets in one task: a task holds one block of questions and streams its
part of the index past them, a tile of rows at a time. So neither side passes
through the driver, and a task's memory depends on the block size alone, not on
the number of questions or rows. NumPy scores a tile with a float32 matrix
product, whose proven error bound is the margin for candidates, and then takes
the exact double-precision distance of the few survivors. Questions with the same
non-zero columns are multiplied together and by those columns only, which makes
short texts with vectors of mostly zeros cheap. Each task returns its
best rows per question, and a ``row_number() <= k`` window (with a partial limit
before the shuffle) merges them.

An index with more questions than one block is copied once per block of
questions, and each question once per part of the index. With cells (an
inverted-file index, see ``ivf``), a question goes only to the parts of the cells
it probes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.session import ship_package

DEFAULT_K = 5
DISTANCE_DECIMALS = 6
METRICS = ("l2", "cosine", "dot")
BLOCK_QUESTIONS = 16_384  # held by one task: 64 MB at 1,024 dimensions
PART_ROWS = 262_144  # index rows streamed by one task
TILE = 1024  # index rows compared at once, and questions that one ball covers
STRIP = 16  # questions with few non-zero columns in one matrix product, which leaves out the others
PAIRS = 256  # measured exactly at once, so that they stay in the processor's cache
HELD_ROWS = 1_000_000  # candidates beyond the best of each question that a task may hold


def eligible_questions(questions: DataFrame, qid: str, vec: str, dim: int) -> DataFrame:
    """Questions that can be searched: a non-null vector of length ``dim``."""
    return questions.where(F.col(vec).isNotNull() & (F.size(vec) == dim))


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """The vectors of a list column as the rows of a float32 matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False).reshape(-1, dim)


def _exact(metric: str, Q: np.ndarray, V: np.ndarray) -> np.ndarray:
    """Row-wise distance between paired rows of Q and V, in double."""
    if metric == "l2":
        d = np.subtract(Q, V, dtype=np.float64)
        return np.einsum("ij,ij->i", d, d)
    Q, V = Q.astype(np.float64), V.astype(np.float64)
    dots = np.einsum("ij,ij->i", Q, V)
    if metric == "dot":
        return -dots
    qn = np.sqrt(np.einsum("ij,ij->i", Q, Q))
    vn = np.sqrt(np.einsum("ij,ij->i", V, V))
    return 1.0 - dots / (qn * vn)


def _exact_pairs(metric: str, Q: np.ndarray, q: np.ndarray, V: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Exact distances between the questions ``q`` and the rows ``row``, paired."""
    out = np.empty(len(q))
    for lo in range(0, len(q), PAIRS):
        part = slice(lo, lo + PAIRS)
        out[part] = _exact(metric, Q[q[part]], V[row[part]])
    return out


# Unit round-off of float32; times the vector length it bounds the error of a
# float32 dot product relative to |q| |v| (Higham, 2002, section 3.1).
_F32_EPS = float(np.finfo(np.float32).eps) / 2


def _by_support(Q: np.ndarray) -> np.ndarray:
    """An order of the questions in which neighbours use the same columns.

    Columns are compared from the most to the least used one.
    """
    used = Q != 0
    bits = np.packbits(used[:, np.argsort(-used.sum(0), kind="stable")], axis=1)
    return np.argsort(np.ascontiguousarray(bits).view(f"S{bits.shape[1]}").ravel(), kind="stable")


def _by_column(V: np.ndarray) -> np.ndarray:
    """The transposed matrix, copied a few rows at a time, which caches hold."""
    out = np.empty(V.shape[::-1], V.dtype)
    for lo in range(0, len(V), 8):
        out[:, lo:lo + 8] = V[lo:lo + 8].T
    return out


def _kth(S: np.ndarray, k: int, groups: np.ndarray | None) -> np.ndarray:
    """Per question the k-th largest score, or minus infinity for fewer columns.

    With ``groups`` (one group id per row), a group's score is that of its
    closest row, and the k-th best group counts.
    """
    if groups is not None:
        order = np.argsort(groups, kind="stable")
        g = groups[order]
        S = np.maximum.reduceat(S[:, order], np.flatnonzero(np.r_[True, g[1:] != g[:-1]]), axis=1)
    n = S.shape[1]
    return np.partition(S, n - k, axis=1)[:, n - k] if n >= k else np.full(len(S), -np.inf)


def _trim(cand: pd.DataFrame, k: int, slack: float, group_col: str | None,
          tie_cols: list[str], round_groups: bool) -> tuple[pd.DataFrame, pd.Series]:
    """Per question, the candidates that can still reach the top k, and the
    k-th best distance where there are k.

    Rows with equal distances are ranked by key everywhere, so of each set
    of equal distances only the k smallest keys can reach the top k: a
    vector copied into a third of all rows adds k candidates per task,
    not a third of the index.
    """
    if group_col is not None:
        by = cand["distance"].round(DISTANCE_DECIMALS) if round_groups else cand["distance"]
        cand = (cand.assign(_by=by).sort_values(["_q", group_col, "_by", *tie_cols])
                    .drop_duplicates(["_q", group_col]).drop(columns="_by"))
        order = [group_col]
    else:
        order = tie_cols
        # Most rows are too far whatever their keys; sorting numbers alone is cheap.
        by = np.lexsort((cand["distance"].to_numpy(), cand["_q"].to_numpy()))
        q, distance = cand["_q"].to_numpy()[by], cand["distance"].to_numpy()[by]
        last = np.searchsorted(q, q) + k - 1
        full = last < len(q)
        full[full] = q[last[full]] == q[full]
        cand = cand.iloc[by[~full | (distance <= distance[np.minimum(last, len(q) - 1)] + slack)]]
    cand = cand.sort_values(["_q", "distance", *order])
    cand = cand[cand.groupby(["_q", "distance"]).cumcount() < k]
    rank = cand.groupby("_q").cumcount()
    kth = cand[rank == k - 1].set_index("_q")["distance"]
    limit = cand["_q"].map(kth).fillna(np.inf)
    return cand[cand["distance"] <= limit + slack], kth


def _ball(V: np.ndarray, vsq: np.ndarray) -> tuple[np.ndarray, float]:
    """(centre, radius) of a ball around all rows, rounded outwards.

    ``vsq`` are the rows' squared lengths; the products are of float32.
    """
    center = V.mean(0)
    csq = float(np.dot(center.astype(np.float64), center))
    off = 4 * len(center) * _F32_EPS * np.sqrt(vsq.max() * csq)
    return center, float(np.sqrt(max(0.0, (vsq - 2.0 * (V @ center)).max() + csq + off))) * (1 + 1e-9)


class _BlockSearch:
    """The best index rows so far for each question of a block."""

    slack = 10.0 ** -DISTANCE_DECIMALS * 2

    def __init__(self, Q: np.ndarray, k: int, metric: str, group_col: str | None, tie_cols: list[str],
                 round_groups: bool = False):
        self.Q, self.k, self.metric = Q, k, metric
        self.group_col, self.tie_cols, self.round_groups = group_col, tie_cols, round_groups
        self.qsq = np.einsum("ij,ij->i", Q, Q, dtype=np.float64)
        self.limit = np.full(len(Q), np.inf)
        self.found: list[pd.DataFrame] = []
        self.pending = self.skipped = 0
        self.top = np.full((len(Q), k), np.inf)  # the k least distances so far, in any order
        self.balls = [_ball(Q[lo:lo + TILE], self.qsq[lo:lo + TILE]) for lo in range(0, len(Q), TILE)] \
            if metric == "l2" else None
        # Where questions are zero, nothing is multiplied. Vectors without many zeros stay together.
        self.size = STRIP if 4 * np.count_nonzero(Q) < Q.size else TILE
        parts = [Q[lo:lo + self.size] for lo in range(0, len(Q), self.size)]
        self.used = [np.flatnonzero(part.any(0)) for part in parts]
        self.strips = [part if used.size == part.shape[1] else np.ascontiguousarray(part[:, used])
                       for part, used in zip(parts, self.used)]

    def add(self, keys: pd.DataFrame, V: np.ndarray) -> None:
        """Compare a tile of index rows with all questions."""
        vsq = np.einsum("ij,ij->i", V, V, dtype=np.float64)
        if self.metric == "cosine":
            keys, V, vsq = keys[vsq > 0], V[vsq > 0], vsq[vsq > 0]
        if not len(V):
            return
        groups = pd.factorize(keys[self.group_col])[0] if self.group_col else None
        center, radius = _ball(V, vsq) if self.balls else (None, 0.0)
        pairs, columns = [], None
        for lo in range(0, len(self.Q), TILE):
            if self.balls:
                near, reach = self.balls[lo // TILE]
                gap = max(0.0, float(np.linalg.norm(near - center)) - reach - radius)
                if gap ** 2 > self.limit[lo:lo + TILE].max() + self.slack:
                    self.skipped += 1  # no row can be near enough to any question
                    continue
            columns = _by_column(V) if columns is None else columns
            pairs.append(self._near(lo, columns, vsq, groups))
        q, row = map(np.concatenate, zip(*pairs)) if pairs else ((), ())
        if len(q):
            cand = keys.iloc[row].reset_index(drop=True)
            cand.insert(0, "_q", q)
            cand["distance"] = _exact_pairs(self.metric, self.Q, q, V, row)
            self.found.append(cand)
            self.pending += len(cand)
            if groups is None:
                self._tighten(q, cand["distance"].to_numpy())
        best = self.k * len(self.Q)
        if self.pending > best + min(3 * best + 10_000, HELD_ROWS):
            self.best()

    def _near(self, lo: int, columns: np.ndarray, vsq: np.ndarray,
              groups: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """(question, row) of the pairs that may reach the top k, for the
        ``TILE`` questions from ``lo`` and the rows whose columns are given.

        A score is a float32 dot product, shifted or scaled by the row, so that a
        question's distance is ``start - slope * score`` within ``err``. A margin of
        twice that error keeps every row of the exact top k. Most questions have no
        near row in a tile; their largest score tells, so only the others are looked through.
        """
        block = slice(lo, lo + TILE)
        dim, n_rows = columns.shape
        S = np.empty((len(self.qsq[block]), n_rows), np.float32)
        for at in range(0, len(S), self.size):
            strip, used = self.strips[(lo + at) // self.size], self.used[(lo + at) // self.size]
            np.matmul(strip, columns if used.size == dim else columns.take(used, axis=0), out=S[at:at + self.size])
        gamma = dim * _F32_EPS / (1 - dim * _F32_EPS) + 4 * _F32_EPS
        qsq, limit = self.qsq[block], self.limit[block]
        reach = np.sqrt(qsq * vsq.max())
        if self.metric == "l2":
            S -= (vsq / 2).astype(np.float32)
            start, slope, err = qsq, 2.0, 2.0 * gamma * (reach + vsq.max() / 2)
        elif self.metric == "dot":
            start, slope, err = 0.0, 1.0, gamma * reach
        else:
            S *= (1 / np.sqrt(vsq)).astype(np.float32)
            start, slope, err = 1.0, 1 / np.sqrt(qsq), gamma

        most = S.max(1)

        def close() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            near = limit + self.slack + 2.0 * err + 1e-9 * np.maximum(1.0, np.abs(limit))
            least = np.nextafter(((start - near) / slope).astype(np.float32), np.float32(-np.inf))
            some = np.flatnonzero(most >= least)
            return some, S[some] >= least[some, None], near

        some, found, near = close()
        if np.count_nonzero(found) > 2 * self.k * len(S):
            limit = np.minimum(limit, start - slope * _kth(S, self.k, groups).astype(np.float64))
            some, found, near = close()
            self.limit[block] = np.minimum(self.limit[block], near)  # k rows are at least as near
        at = np.flatnonzero(found)
        return some[at // n_rows] + lo, at % n_rows

    def _tighten(self, q: np.ndarray, distance: np.ndarray) -> None:
        """Lower the limits of the questions that found nearer rows."""
        by = np.lexsort((distance, q))
        q, distance = q[by], distance[by]
        asked, first, at = np.unique(q, return_index=True, return_inverse=True)
        rank = np.arange(len(q)) - first[at]
        new = np.full((len(asked), self.k), np.inf)
        new[at[rank < self.k], rank[rank < self.k]] = distance[rank < self.k]
        top = np.partition(np.hstack([self.top[asked], new]), self.k - 1, axis=1)[:, :self.k]
        self.top[asked] = top
        self.limit[asked] = np.minimum(self.limit[asked], top.max(1))

    def best(self) -> pd.DataFrame:
        """Keep only candidates that can still win, and return them."""
        cand, kth = _trim(pd.concat(self.found, ignore_index=True), self.k, self.slack, self.group_col, self.tie_cols,
                          self.round_groups)
        self.limit[kth.index.to_numpy()] = kth.to_numpy()
        self.found, self.pending = [cand], 0
        return cand


def block_pairs(index: DataFrame, questions: DataFrame, n_questions: int, parts: list[int],
                 cell_col: str | None, probes_col: str | None, block_questions: int) -> tuple[DataFrame, DataFrame, int]:
    """Both sides with a column ``_pair``, the number of the block pair (and
    task) in which they meet, and the count of pairs.

    ``parts`` says into how many parts each cell of the index is dealt.
    """
    blocks = n_questions // block_questions + 1
    first = np.concatenate([[0], np.cumsum(parts)]).tolist()
    of = lambda values, cell: F.element_at(F.array(*map(F.lit, values)), cell + 1)
    dealt = lambda rows, n: F.pmod(F.xxhash64(*rows.columns[:1]), F.lit(n) if isinstance(n, int) else n).cast("int")
    pair = lambda part, block: (part * blocks + block).cast("int").alias("_pair")
    cell = F.col(cell_col) if cell_col else F.lit(0)
    row_part = of(first, cell) + dealt(index, of(parts, cell))
    rows = index.withColumn("_part", row_part) \
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .withColumn("_pair", pair(F.col("_part"), F.col("_block")))
    probes = F.col(probes_col) if probes_col else F.array(F.lit(0))
    all_parts = F.flatten(F.transform(probes, lambda c: F.sequence(of(first, c), of(first, c + 1) - 1)))
    asked = questions.withColumn("_block", dealt(questions, blocks)).withColumn("_part", F.explode(all_parts)) \
        .withColumn("_pair", pair(F.col("_part"), F.col("_block")))
    return rows, asked, first[-1] * blocks


def nearest(spark: SparkSession, index: DataFrame, questions: DataFrame, *,
            k: int = DEFAULT_K, metric: str = "l2", dim: int,
            key_cols: list[str], vec: str, qid: str = "query_id",
            qvec: str = "query_vector", group_col: str | None = None,
            cell_col: str | None = None, probes: Column | None = None,
            cell_sizes: list[int] | None = None, round_groups: bool = False,
            place: Callable[[str], Column] | None = None,
            block_questions: int = BLOCK_QUESTIONS, part_rows: int = PART_ROWS) -> DataFrame:
    """Top-k index rows per question: (query_id, rank, *key_cols, distance).

    ``query_id`` keeps the type of the question key ``qid``, which is unique.
    Ranking is by (distance rounded to 6 decimals, *key_cols) ascending; a
    question gets fewer than k rows only if it can reach fewer.

    With ``group_col`` (one of ``key_cols``) the result holds the k nearest
    distinct groups instead: each scored by its closest row (ties to the
    smallest remaining key columns), ranked by (rounded distance, group). With
    ``round_groups``, distances within a group also tie when rounded.

    ``place`` maps a vector column to a number that near vectors share. Both
    sides are then sorted by it inside a task, and whole tiles that cannot hold
    a near row are skipped (squared Euclidean distance only).

    With ``cell_col``, an int column of the index, a question meets only the
    rows of the cells that ``probes`` lists for it; ``cell_sizes`` has the
    number of rows of each cell.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    ship_package(spark)
    asked = eligible_questions(questions, qid, qvec, dim)
    if metric == "cosine":
        asked = asked.where(F.aggregate(qvec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x) > 0)
    asked = asked.select(F.col(qid).alias("query_id"), F.col(qvec).cast("array<float>").alias("_v"),
                         *([probes.alias("_probes")] if cell_col else []))
    cells = [F.col(cell_col).alias("_cell")] if cell_col else []
    rows = index.where(F.col(vec).isNotNull() & (F.size(vec) == dim)) \
        .select(F.struct(*key_cols).alias("_key"), F.col(vec).cast("array<float>").alias("_v"), *cells)
    if cell_sizes is None:
        parts = [max(spark.sparkContext.defaultParallelism, index.count() // part_rows + 1)]
    else:
        parts = [n // part_rows + 1 for n in cell_sizes]
    rows, asked, n_pairs = block_pairs(rows, asked, asked.count(), parts, "_cell" if cell_col else None,
                                        "_probes" if cell_col else None, block_questions)
    pairs = asked.select("_pair", "query_id", F.lit(None).cast(rows.schema["_key"].dataType).alias("_key"), "_v") \
        .union(rows.select("_pair", F.lit(None).cast(asked.schema["query_id"].dataType), "_key", "_v"))
    # A task sees its questions first, then the index rows.
    placed = place is not None
    if placed:
        pairs = pairs.withColumn("_place", place("_v"))
    pairs = pairs.withColumn("_row", F.col("_key").isNotNull()) \
        .repartitionById(n_pairs, F.col("_pair")).sortWithinPartitions("_row", *(["_place"] if placed else [])).drop("_pair", "_place")
    tie_cols = [c for c in key_cols if c != group_col]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, order, search = [], [], None, None
        for batch in batches:
            n_asked = batch.num_rows - (batch.column("_row").true_count or 0)
            if n_asked:
                ids.append(batch.column("query_id").slice(0, n_asked))
                vectors.append(_matrix(batch.column("_v").slice(0, n_asked), dim))
            if not ids:
                return  # index rows that no question of this block looks for
            for lo in range(n_asked, batch.num_rows, TILE):
                if search is None:
                    Q = np.concatenate(vectors)
                    order = np.arange(len(Q)) if placed else _by_support(Q)
                    search, vectors = _BlockSearch(Q[order], k, metric, group_col, tie_cols, round_groups), []
                tile = batch.slice(lo, TILE)
                keys = pa.Table.from_arrays(tile.column("_key").flatten(), key_cols)
                search.add(keys.to_pandas(), _matrix(tile.column("_v"), dim))
        if search is None or not search.found:
            return
        best = search.best()
        named = pa.chunked_array(ids).combine_chunks()
        out = [named.take(pa.array(order[best["_q"].to_numpy()]))]
        out += [pa.array(best[c], from_pandas=True) for c in [*key_cols, "distance"]]
        yield pa.RecordBatch.from_arrays(out, ["query_id", *key_cols, "distance"])

    schema = T.StructType([asked.schema["query_id"], *index.select(*key_cols).schema.fields,
                           T.StructField("distance", T.DoubleType())])
    cand = pairs.mapInArrow(compare, schema)
    order_cols = key_cols
    if group_col is not None:
        by = F.round("distance", DISTANCE_DECIMALS) if round_groups else F.col("distance")
        best = F.min(F.struct(by.alias("by"), *tie_cols, "distance")).alias("_b")
        cand = (cand.groupBy("query_id", group_col).agg(best)
                    .select("query_id", group_col, *[F.col(f"_b.{c}").alias(c) for c in tie_cols],
                            F.col("_b.distance").alias("distance")))
        order_cols = [group_col]
    w = Window.partitionBy("query_id").orderBy(
        F.round("distance", DISTANCE_DECIMALS), *[F.col(c) for c in order_cols])
    return (cand.withColumn("rank", F.row_number().over(w))
                .where(F.col("rank") <= k)
                .select("query_id", F.col("rank").cast("int").alias("rank"),
                        *key_cols, "distance"))


def with_columns(hits: DataFrame, index: DataFrame, key_cols: list[str],
                 columns: list[str]) -> DataFrame:
    """Fetch the requested index columns for every hit (after top-k).

    The index key is unique, so each hit matches exactly one row.
    """
    extra = [c for c in columns if c not in key_cols]
    payload = index.select(*key_cols, *extra)
    return hits.join(payload, key_cols, "left")


def collect_column(rows: DataFrame, column: str, order: str = "rank",
                   key: str = "query_id", out: str = "hits") -> DataFrame:
    """One row per key: ``column`` values in ``order`` order, nulls kept."""
    agg = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"),
                                               F.col(column).alias("v"))))
    return rows.groupBy(key).agg(F.transform(agg, lambda s: s["v"]).alias(out))
