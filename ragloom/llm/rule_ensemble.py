"""Text quality from a sparse set of readable rules.

Shallow decision trees are grown on statistics of labelled texts. Every path
from a tree's root to a node is a rule, a conjunction of conditions such as
``capitals > 0.6 and distinct_words <= 0.4``. A logistic regression with lasso
penalty weighs all rules and leaves most with weight zero; the others become
one Spark column expression over the statistics, so scoring needs no model
object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.words import text_blocks, window_hashes, words_of
from ragloom.session import materialize, ship_package

STATISTICS = [
    "words", "letters_per_word", "marks", "exclamations", "digits", "capitals",
    "doubled_words", "distinct_words", "top_word", "repeated_windows", "repeated_lines", "words_per_line",
]
PLAIN_MARKS = b".,;:'\"!?-()"  # ordinary punctuation; other ASCII marks count as ``marks``


def _repeats(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, how many values equal an earlier one, and how often the most frequent occurs."""
    if not len(hashes):
        return np.zeros(n_texts, int), np.zeros(n_texts, int)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]))
    often = np.zeros(n_texts, int)
    np.maximum.at(often, text[first], np.diff(first, append=len(hashes)))
    return np.bincount(text, minlength=n_texts) - np.bincount(text[first], minlength=n_texts), often


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row per statistic of STATISTICS, one column per text.

    Apart from the number of words they are shares and averages; a text without
    words has only zeros.
    """
    words = words_of(texts, lower=False)
    data, text, n_texts, n = words.data, words.text_of, len(texts), words.counts
    count = lambda flags: np.add.reduceat(flags, words.offsets[:-1], dtype=np.int64)
    between = lambda low, high: count((data >= ord(low)) & (data <= ord(high)))
    upper, lower, digits = between("A", "Z"), between("a", "z"), between("0", "9")
    graphic = (data > 32) & (data < 127)
    marks = count(graphic & ~np.isin(data, np.frombuffer(PLAIN_MARKS, np.uint8))) - upper - lower - digits
    chars = count((data > 32) & ((data & 0xC0) != 0x80))
    doubled = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1]))
    repeated, often = _repeats(words.hashes, text, n_texts)
    inside = text[:-2] == text[2:]
    windows, _ = _repeats(window_hashes(words.hashes, 3)[inside[:max(0, len(text) - 2)]], text[:-2][inside], n_texts)
    breaks = np.flatnonzero(data == 10)
    begins = np.concatenate([[0], breaks[:-1] + 1])
    filled = breaks > begins
    line_text = np.searchsorted(words.offsets, begins[filled], "right") - 1
    same_lines, _ = _repeats(words.pieces(begins[filled], breaks[filled]), line_text, n_texts)
    lines = np.maximum(np.bincount(line_text, minlength=n_texts), 1)
    some = np.maximum(n, 1)
    out = np.stack([
        n, chars / some, marks / some, between("!", "!") / some, digits / np.maximum(chars, 1),
        upper / np.maximum(upper + lower, 1), np.bincount(text[doubled], minlength=n_texts) / some,
        1 - repeated / some, often / some, windows / some, same_lines / lines, n / lines])
    out[:, n == 0] = 0
    return out


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column for each statistic in place of the text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_col):
            found = text_statistics(batch.column(text_col).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, found)],
                                             [*kept, *STATISTICS])

    kept = [c for c in docs.columns if c != text_col]
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.mapInArrow(run, ", ".join(fields + [f"{s} double" for s in STATISTICS]))


Condition = tuple[str, bool, float]  # statistic, whether it is above the limit, limit


@dataclass
class RuleEnsemble:
    """Weighed rules; without any, ``intercept`` alone gives the score."""

    intercept: float
    weights: dict[frozenset[Condition], float] = field(default_factory=dict)

    def score(self) -> Column:
        """The probability of a good text, over the columns of ``with_statistics``."""
        terms = [F.when(holds(rule), F.lit(w)).otherwise(0.0) for rule, w in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def holds(rule: frozenset[Condition]) -> Column:
    """Whether all conditions of a rule are met."""
    return reduce(and_, [F.col(s) > limit if above else F.col(s) <= limit for s, above, limit in sorted(rule)])


def tree_rules(forest) -> list[frozenset[Condition]]:
    """Every distinct path from a root to another node, with only the tightest
    limits on each statistic."""
    def walk(node, limits: dict[tuple[str, bool], float]) -> Iterator[frozenset[Condition]]:
        if limits:
            yield frozenset((s, above, limit) for (s, above), limit in limits.items())
        if node.subtreeDepth():
            name, limit = STATISTICS[node.split().featureIndex()], node.split().threshold()
            yield from walk(node.leftChild(), {**limits, (name, False): limit})
            yield from walk(node.rightChild(), {**limits, (name, True): limit})

    return sorted({rule for tree in forest.trees for rule in walk(tree._java_obj.rootNode(), {})}, key=sorted)


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, trees: int = 20, depth: int = 3,
              penalty: float = 0.001) -> RuleEnsemble:
    """Learn from columns id, text and id, label (0 or 1), at most ``max_labelled``
    of them, chosen by a hash of the id."""
    picked = labels.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    rows = materialize(with_statistics(docs.join(F.broadcast(picked), "id").select("text", "label")),
                       docs.sparkSession, "labelled")
    n = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = n.get(1, 0), n.get(0, 0)
    if not good or not bad:
        return RuleEnsemble(float(np.log((good + 1) / (bad + 1))))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=7) \
        .fit(rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = tree_rules(forest)
    if not rules:
        return RuleEnsemble(float(np.log(good / bad)))
    flags = F.array(*[holds(r).cast("double") for r in rules])
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False) \
        .fit(rows.select("label", array_to_vector(flags).alias("features")))
    return RuleEnsemble(lasso.intercept, {r: w for r, w in zip(rules, lasso.coefficients.toArray().tolist()) if w})


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", threshold: float = 0.3, max_labelled: int = 20_000) -> DataFrame:
    """One row per document: id, score, predicted and its statistics.

    ``score`` is the probability that the text is good (label 1), and
    ``predicted`` is 1 where it reaches ``threshold``. At most ``max_labelled``
    labelled texts are learned from; rows of ``labels`` with nulls are ignored,
    and of repeated ids one counts. With labels of one kind or none, every text
    gets their smoothed share. Null and empty texts have zero in all
    statistics and are scored by that; very long texts are read whole.
    Repeated rows are scored each; other columns are ignored; an empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .dropna().groupBy("id").agg(F.min("label").alias("label"))
    rules = fit_rules(texts, known, max_labelled)
    return with_statistics(texts).withColumn("score", rules.score()).select(
        F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *STATISTICS)
