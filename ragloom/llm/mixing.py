"""Repeat documents so that sources reach target weights in a training mix.

Each source has a mean repetition rate. A document's hash is a uniform
number, and inverting the Poisson distribution of its source's rate at that
number gives how often the document appears. The expected size of every
source is exact, no source is read twice, and a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.session import materialize

PART_RATE = 16.0  # larger rates are sums of parts, whose tables stay short
PART_TERMS = 96  # beyond this a Poisson of rate 16 has less than 1e-35 left


def tempered_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                   temperature: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """(source, rate): rates that give a source of share p a weight of
    p ** temperature, at ``epochs`` times the input's size in characters."""
    sizes = materialize(docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1).alias("size")), docs.sparkSession, "sources")
    tempered = F.pow("size", F.lit(temperature))
    total, weights = sizes.agg(F.sum("size"), F.sum(tempered)).first()
    return sizes.select("source", (epochs * tempered / F.lit(weights) * F.lit(total) / F.col("size")).alias("rate"))


def _uniform(*of: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def repeat_to_rates(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id",
                    source_col: str = "source", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Every document as often as its hash and its source's rate say, in
    random order over all partitions, with its number in ``copy`` (from 1).

    ``rates`` has columns source and rate, one row per source; a source it
    lacks, or whose rate is null or not positive, gives no rows. A null source
    is a source like others. Rows that repeat an id are repeated equally
    often. A column ``copy`` of the input is replaced; others are kept.
    """
    rate = F.greatest(F.col("rate"), F.lit(0.0))
    parts = F.greatest(F.ceil(rate / PART_RATE), F.lit(1)).cast("int")
    # Cumulative probabilities of 0, 1, 2, ... at the rate of one part.
    start = F.struct(F.exp(-F.col("__part")).alias("p"), F.array(F.exp(-F.col("__part"))).alias("sums"))
    table = F.aggregate(F.sequence(F.lit(1), F.lit(PART_TERMS)), start, lambda s, k: F.struct(
        (s["p"] * F.col("__part") / k).alias("p"),
        F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * F.col("__part") / k)).alias("sums")))
    rates = rates.where("rate > 0").select(
        F.col("source").alias("__source"), parts.alias("__parts"), (rate / parts).alias("__part")) \
        .withColumn("__sums", table["sums"])
    draw = lambda part: F.size(F.filter("__sums", lambda s: s <= _uniform(F.col(id_col), F.lit(seed), part)))
    times = F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda n, part: n + draw(part))
    others = [c for c in docs.columns if c != "copy"]
    copies = docs.join(rates, F.col(source_col).eqNullSafe(F.col("__source"))) \
        .withColumn("__times", times).where("__times > 0") \
        .select(*others, F.explode(F.sequence(F.lit(1), F.col("__times"))).alias("copy"))
    order = F.xxhash64(F.lit(seed), id_col, text_col, "copy")
    return copies.withColumn("__order", order).repartition("__order") \
        .sortWithinPartitions("__order").drop("__order")
