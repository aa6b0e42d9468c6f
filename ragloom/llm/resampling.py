"""Draw documents so that their words are spread like those of a target.

Importance resampling on hashed features: runs of words fall into buckets, and
a bucket that the target uses more than the corpus has a positive gain. A
document's weight is the sum of the gains of its features, read from one array.
Random noise with a Gumbel distribution is added to the weights, and the
highest scores are drawn, which samples without replacement in proportion to
the exponential of the weight. The noise depends only on seed and id, so a
rerun draws the same documents. ``radix_rank`` finds the final ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm.checksums import crc32_ranges
from ragloom.llm.radix_rank import radix_rank
from ragloom.llm.words import text_blocks, words_of
from ragloom.session import materialize, ship_package

BUCKETS = 10_000
SCALE = 1000  # gains, weights and scores are whole thousandths


def feature_buckets(texts: list[str | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, text) of every run of 1 to ``longest`` words, and the words per text.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z as a-z; a run's words are joined by one space.
    """
    words = words_of(texts)
    begin, end, text = words.plain()
    sums = crc32_ranges(words.data, begin, end)  # of the run that starts at each word
    found, of = [sums % buckets], [text]
    space = np.frombuffer(b" ", np.uint8)
    for k in range(1, longest):
        first = np.flatnonzero(text[:-k] == text[k:])
        spaced = crc32_ranges(space, np.zeros(len(first), int), np.ones(len(first), int), sums[first])
        sums[first] = crc32_ranges(words.data, begin[first + k], end[first + k], spaced)
        found.append(sums[first] % buckets)
        of.append(text[first])
    return np.concatenate(found), np.concatenate(of), np.bincount(text, minlength=len(texts))


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task adds up its texts, and Spark adds up the tasks; the driver gets
    one row per bucket.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_blocks(batches, text_col):
            total += np.bincount(feature_buckets(batch.column(0).to_pylist(), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in counts.collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and corpus,
    every bucket counted once more than found."""
    buckets = len(corpus)
    own, other = int(corpus.sum()) + buckets, int(target.sum()) + buckets
    return np.array([math.floor(SCALE * math.log((t + 1) * own / ((s + 1) * other)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def rank_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                     longest: int = 1, buckets: int = BUCKETS, seed: int = 2024,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_features, weight, score and rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    highest score first, ties to the smaller id, and ranked from 1; the rank of
    all others is null. ``target`` needs only ``text_col``. Null and empty
    texts have no features and weight 0, and are never drawn unless
    ``min_words`` is 0. Very long texts are read whole. Repeated rows are
    ranked each, null ids last among equals; ids are integers. Other columns
    are ignored. Without documents the result is empty, and without a target
    all gains come from the corpus alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts, "text", longest, buckets),
                         bucket_counts(target.select(F.col(text_col).alias("text")), "text", longest, buckets))
    shared = spark.sparkContext.broadcast(gains)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            bucket, text, n_words = feature_buckets(batch.column("text").to_pylist(), longest, buckets)
            # Sums of whole numbers far below 2**53 are exact in doubles.
            weight = np.bincount(text, shared.value[bucket], minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.bincount(text, minlength=batch.num_rows)), pa.array(n_words),
                 pa.array(weight)], ["id", "n_features", "n_words", "weight"])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2 ** 32
    noise = F.floor(-SCALE * F.log(-F.log(chance)))
    scored = materialize(texts.mapInArrow(run, "id long, n_features long, n_words long, weight long")
                         .withColumn("score", F.col("weight") + noise), spark, "weighed")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = percent * able.count() // 100
    ranked = radix_rank(able.withColumn("_down", -F.col("score"))
                        .withColumn("_id", F.coalesce("id", F.lit(2 ** 63 - 1))), ["_down", "_id"])
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")) \
        .union(rest.select(*columns, "rank")).withColumnRenamed("id", id_col)


def draw_like_target(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The drawn documents themselves, with all their columns.

    Options are those of ``rank_like_target``. Of rows that share an id, all
    stay if one is drawn; rows without an id never do.
    """
    drawn = rank_like_target(docs, target, id_col=id_col, **options).where("rank is not null").select(id_col)
    return docs.join(drawn, id_col, "left_semi")
