"""How toxic a text is, as a grade from 0 (not) to 3 (severe).

A cumulative-link ordinal regression: one weighted sum of sparse text
features decides between all grades, and ordered thresholds part them. Its
expected grade is the severity. Features are whole words and their
beginnings, so inflected insults count like their stem; only those that
labelled toxic texts use clearly more often than others are weighed.

Labels say only toxic or not, so for training a toxic text's grade is the
third it falls into by how many of those features it holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.words import Words, text_blocks, words_of
from ragloom.session import materialize, ship_package

GRADES = 4
STEMS = (4, 5, 6)  # bytes of a word's beginning
CLEAR = 4.0  # standard errors by which a feature must favour toxic texts


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text) once for each pair: words without the marks around
    them, and their beginnings."""
    begin, end, text_of = words.plain()
    found = [words.pieces(begin, end)]
    texts = [text_of]
    for k, n in enumerate(STEMS):
        long = end - begin > n
        found.append(words.pieces(begin[long], begin[long] + n) + np.uint64(k + 1))
        texts.append(text_of[long])
    feature, text = np.concatenate(found).view(np.int64), np.concatenate(texts)
    order = np.lexsort((feature, text))
    feature, text = feature[order], text[order]
    new = np.ones(len(feature), bool)
    new[1:] = (feature[1:] != feature[:-1]) | (text[1:] != text[:-1])
    return feature[new], text[new]


class Scale:
    """Features with their weights, and the ordered thresholds of the grades."""

    def __init__(self, features: np.ndarray):
        self.features = np.sort(features)
        self.weights = np.zeros(len(features))
        self.thresholds = np.arange(GRADES - 1, dtype=float) + 1

    def matches(self, feature: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.features):
            return feature[:0], text[:0]
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        known = self.features[at] == feature
        return at[known], text[known]

    def above(self, at: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        """For each text the probabilities of at least grade 1, 2 and 3."""
        total = np.bincount(text, self.weights[at], minlength=n_texts)
        return 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -50, 50)))

    def fit(self, at: np.ndarray, text: np.ndarray, grade: np.ndarray, steps: int = 800, rate: float = 0.1) -> None:
        """Gradient steps on the likelihood of the grades, with a small pull
        of the weights towards zero."""
        n = len(grade)
        share = 1 / n
        gaps = np.array([1.0] + [0.0] * (GRADES - 2))  # first threshold, then logs of the distances
        squares_w, squares_g = np.full(len(self.weights), 1e-8), np.full(len(gaps), 1e-8)
        for _ in range(steps):
            self.thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
            up = np.column_stack([np.ones(n), self.above(at, text, n), np.zeros(n)])
            row = np.arange(n)
            chance = np.maximum(up[row, grade] - up[row, grade + 1], 1e-9)
            slope = up * (1 - up)
            by_total = share * (slope[row, grade] - slope[row, grade + 1]) / chance
            by_limit = np.zeros((n, GRADES + 1))
            by_limit[row, grade] = -share * slope[row, grade] / chance
            by_limit[row, grade + 1] += share * slope[row, grade + 1] / chance
            limit = by_limit[:, 1:-1].sum(0)
            later = np.cumsum(limit[::-1])[::-1]
            move = np.concatenate([later[:1], later[1:] * np.exp(gaps[1:])])
            pull = np.bincount(at, by_total[text], minlength=len(self.weights)) - 1e-5 * self.weights
            squares_w += pull ** 2
            squares_g += move ** 2
            self.weights += rate * pull / np.sqrt(squares_w)
            gaps += rate * move / np.sqrt(squares_g)
        self.thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


def _sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """(row, text, toxic) of up to ``per_label`` toxic and as many other texts."""
    order = F.xxhash64("id")
    picked = [labels.where(F.col("toxic") == v).orderBy(order, "id").limit(per_label) for v in (0, 1)]
    return docs.join(F.broadcast(picked[0].union(picked[1])), "id").where("text is not null") \
        .select(F.xxhash64("id").alias("row"), "text", "toxic")


def _excess(a: Column, b: Column, n_toxic: int, n_other: int) -> Column:
    """Standard errors by which a feature of ``a`` toxic and ``b`` other texts
    favours toxic ones: the signed root of the likelihood-ratio statistic. It
    is exact enough for rare words, whose bar so depends on the share of toxic
    texts in the sample but not on the sample's size."""
    n, held = n_toxic + n_other, a + b
    part = lambda seen, size, of: F.when(seen > 0, seen * F.log(seen * n / (size * of))).otherwise(0.0)
    ratio = part(a, n_toxic, held) + part(b, n_other, held) \
        + part(n_toxic - a, n_toxic, n - held) + part(n_other - b, n_other, n - held)
    return F.signum(a * n_other - b * n_toxic) * F.sqrt(2 * F.greatest(ratio, F.lit(0.0)))


def fit_scale(docs: DataFrame, labels: DataFrame, per_label: int = 5000) -> Scale:
    """Learn from columns id, text and id, toxic (0 or 1)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            feature, text = _word_features(words_of(batch.column("text").to_pylist()))
            take = lambda name: batch.column(name).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([take("row"), take("toxic"), pa.array(feature)],
                                             ["row", "toxic", "feature"])

    sample = materialize(_sample(docs, labels, per_label), docs.sparkSession, "labelled")
    pairs = sample.mapInArrow(run, "row long, toxic int, feature long")
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return Scale(np.zeros(0, np.int64))
    chosen = pairs.groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")) \
        .where(_excess(F.col("a"), F.col("b"), n[1], n[0]) > CLEAR).select("feature")
    scale = Scale(np.array([r.feature for r in chosen.collect()], np.int64))
    if not len(scale.features):
        return scale
    known = scale.features.tolist()
    marks = docs.sparkSession.createDataFrame([(f, i) for i, f in enumerate(known)], "feature long, at int")
    rows = sample.select("row", "toxic").toArrow().to_pandas()
    held = pairs.join(F.broadcast(marks), "feature").select("row", "at").toArrow().to_pandas()
    text = np.searchsorted(np.sort(rows["row"].to_numpy()), held["row"].to_numpy())
    toxic = rows.sort_values("row")["toxic"].to_numpy()
    amount = np.bincount(text, minlength=len(toxic))
    limits = np.quantile(amount[toxic == 1], [1 / 3, 2 / 3])
    scale.fit(held["at"].to_numpy(), text, np.where(toxic == 1, 1 + (amount[:, None] > limits).sum(1), 0))
    return scale


def grade_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   toxic_col: str = "toxic", per_label: int = 5000, threshold: float = 0.3) -> DataFrame:
    """One row per document: id, severity, toxic_probability and is_toxic.

    ``severity`` is the expected grade (0 to 3) and ``toxic_probability`` that
    of at least grade 1. The scale is learned from at most ``per_label`` toxic
    and as many other labelled texts; rows of ``labels`` with nulls are
    ignored. Null and empty texts have no features and count as not toxic,
    as does everything when labels of one kind are missing. Rows that repeat
    an id are graded each; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic")) \
        .where("id is not null").dropDuplicates(["id"])
    shared = spark.sparkContext.broadcast(fit_scale(texts, known, per_label))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = shared.value
        for batch in text_blocks(batches, "text"):
            at, text = scale.matches(*_word_features(words_of(batch.column("text").to_pylist())))
            up = scale.above(at, text, batch.num_rows)
            up[np.bincount(text, minlength=batch.num_rows) == 0] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(up.sum(1)), pa.array(up[:, 0]), pa.array(up[:, 0] >= threshold)],
                ["id", "severity", "toxic_probability", "is_toxic"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, severity double, toxic_probability double, is_toxic boolean") \
        .withColumnRenamed("id", id_col)
