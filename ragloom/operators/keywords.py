"""Keyword search, and search by meaning and by keywords together.

Keywords are ranked by BM25: a word counts for more the fewer rows hold it, and
less the longer the row. As in ``search``, questions and index rows are dealt
into blocks and each pair of blocks meets in one task, which adds up scores word
by word and keeps the best rows of each question. So a word that every row and
every question holds never multiplies into joined rows.

Both searches rank by a row number that follows the order of the index key, so
texts are neither shuffled nor compared again, and ties go by key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragloom.functions.text import plain_words
from ragloom.operators.search import PART_ROWS, block_pairs, nearest
from ragloom.session import materialize, ship_package

DEPTH = 100  # rows that each list ranks
FUSION = 60  # a row at position p of a list scores 1 / (FUSION + p)
SATURATION, LENGTH_SHARE = 1.2, 0.75  # BM25's k1 and b
SCORE_DECIMALS = 6
BLOCK_QUESTIONS = 4096
TILE = 1024  # rows scored at once: 32 MB of scores for a full block of questions
SALTS = 16


class _BlockScores:
    """The best rows so far for each question of a block."""

    def __init__(self, terms: pa.ListArray, k: int, mean_words: float):
        flat = terms.flatten()
        coded = flat.field("word").dictionary_encode()
        code = coded.indices.to_numpy()
        order = np.argsort(code, kind="stable")
        self.vocabulary = coded.dictionary
        self.first = np.searchsorted(code[order], np.arange(len(self.vocabulary) + 1))
        self.asking = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())[order]
        self.weight = flat.field("weight").to_numpy()[order]
        self.mean_words = mean_words
        self.score = np.full((len(terms), k), -1.0)  # descending; -1 where there is no row yet
        self.row = np.full((len(terms), k), -1)

    def add(self, numbers: np.ndarray, words: pa.ListArray) -> None:
        """Score a tile of rows, which follow all earlier rows in key order."""
        length = pc.list_value_length(words).to_numpy()
        code = pc.fill_null(pc.index_in(words.flatten(), value_set=self.vocabulary), -1).to_numpy()
        row = np.repeat(np.arange(len(words)), length)[code >= 0]
        found, times = np.unique(code[code >= 0].astype(np.int64) * len(words) + row, return_counts=True)
        word, row = np.divmod(found, len(words))
        damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length[row] / self.mean_words)
        share = (SATURATION + 1) * times / (times + damping)
        scores = np.zeros((len(self.score), len(words)))
        ends = np.flatnonzero(np.r_[word[1:] != word[:-1], True]) + 1 if len(word) else []
        start = 0
        for end in ends:
            lo, hi = self.first[word[start]:word[start] + 2]
            scores[np.ix_(self.asking[lo:hi], row[start:end])] += self.weight[lo] * share[start:end]
            start = end
        scores = np.where(scores > 0, scores.round(SCORE_DECIMALS), -1.0)
        better = np.flatnonzero(scores.max(axis=1) > self.score[:, -1])
        both = np.hstack([self.score[better], scores[better]])
        rows = np.hstack([self.row[better], np.broadcast_to(numbers, (len(better), len(numbers)))])
        best = np.argsort(-both, axis=1, kind="stable")[:, :self.score.shape[1]]
        self.score[better] = np.take_along_axis(both, best, axis=1)
        self.row[better] = np.take_along_axis(rows, best, axis=1)


def _weighted_questions(words: DataFrame, n_rows: int, questions: DataFrame, qid: str, question: str) -> DataFrame:
    """(query_id, terms): each question's distinct words that rows hold, with weights.

    Counts are copied ``SALTS`` times, so that a word of a third of all
    questions is joined in as many tasks.
    """
    asked = questions.select(F.col(qid).alias("query_id"), F.explode(F.array_distinct(plain_words(question))).alias("word"))
    held = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    held = held.join(asked.select("word").distinct(), "word", "left_semi") \
        .select("word", F.log(1 + (n_rows - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"),
                F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return asked.withColumn("salt", F.pmod(F.xxhash64("query_id"), F.lit(SALTS)).cast("int")).join(held, ["word", "salt"]) \
        .groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("terms"))


def keyword_hits(spark: SparkSession, rows: DataFrame, questions: DataFrame, *, k: int = DEPTH, text: str,
                 qid: str = "query_id", question: str = "question", block_questions: int = BLOCK_QUESTIONS,
                 part_rows: int = PART_ROWS) -> DataFrame:
    """(query_id, rank, row_no, score): the ``k`` best rows that share a word with a question.

    ``rows`` has a unique ``row_no`` and the column ``text``. Scores are compared
    at 6 decimals, ties go to the smaller ``row_no``. Words are those of
    ``plain_words``; null or wordless questions and rows give no hits.
    """
    ship_package(spark)
    words = rows.select("row_no", plain_words(text).alias("words"))
    n_rows, mean_words = words.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    asked = materialize(_weighted_questions(words, n_rows, questions, qid, question), spark, "question-words")
    parts = [max(spark.sparkContext.defaultParallelism, n_rows // part_rows + 1)]
    held, asked, n_pairs = block_pairs(words, asked, asked.count(), parts, None, None, block_questions)
    no = lambda column, side: F.lit(None).cast(side.schema[column].dataType).alias(column)
    pairs = asked.select("_pair", "query_id", "terms", no("row_no", held), no("words", held)) \
        .union(held.select("_pair", no("query_id", asked), no("terms", asked), "row_no", "words")) \
        .repartitionById(n_pairs, F.col("_pair")).sortWithinPartitions(F.col("row_no").asc_nulls_first()).drop("_pair")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, best = [], [], None
        for batch in batches:
            n_asked = batch.column("row_no").null_count
            if n_asked:
                ids.append(batch.column("query_id").slice(0, n_asked))
                terms.append(batch.column("terms").slice(0, n_asked))
            if not ids:
                return  # rows that no question of this block looks for
            for lo in range(n_asked, batch.num_rows, TILE):
                best = best or _BlockScores(pa.concat_arrays(terms), k, mean_words)
                tile = batch.slice(lo, TILE)
                best.add(tile.column("row_no").to_numpy(), tile.column("words"))
        if best:
            asking, place = np.nonzero(best.score >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids).take(pa.array(asking)), pa.array(best.row[asking, place]),
                 pa.array(best.score[asking, place])], ["query_id", "row_no", "score"])

    id_type = asked.schema["query_id"].dataType.simpleString()
    found = pairs.mapInArrow(score, f"query_id {id_type}, row_no long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "row_no")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "row_no", "score")


def hybrid_search(spark: SparkSession, index: DataFrame, questions: DataFrame, *, k: int = 5, dim: int,
                  key_cols: list[str], vec: str, text: str) -> DataFrame:
    """(query_id, rank, *key_cols, vector_rank, keyword_rank, score): the ``k``
    best index rows per question by nearness and by shared words together.

    Each search ranks up to 100 rows, and a row scores 1 / (60 + position) in each
    list that holds it. A question without a usable vector is searched by words
    alone, one without words by its vector alone. Ties go by ``key_cols``.
    """
    numbered = materialize(index.select(*dict.fromkeys([*key_cols, vec, text])).orderBy(*key_cols)
                           .withColumn("row_no", F.monotonically_increasing_id()), spark, "numbered-index")
    near = nearest(spark, numbered, questions, k=DEPTH, dim=dim, key_cols=["row_no"], vec=vec,
                   block_questions=2 * BLOCK_QUESTIONS) \
        .select("query_id", "row_no", F.col("rank").alias("vector_rank"))
    worded = keyword_hits(spark, numbered, questions, text=text) \
        .select("query_id", "row_no", F.col("rank").alias("keyword_rank"))
    points = lambda place: F.coalesce(1 / (FUSION + F.col(place)), F.lit(0.0))
    both = near.join(worded, ["query_id", "row_no"], "full_outer") \
        .withColumn("score", points("vector_rank") + points("keyword_rank"))
    order = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "row_no")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .join(numbered.select("row_no", *key_cols), "row_no") \
        .select("query_id", "rank", *key_cols, "vector_rank", "keyword_rank", "score")
