"""Places of rows in a global order, by a distributed radix sort.

Keys are integers cut into digits. Each pass is a stable counting sort by one
digit, from the last to the first: rows are counted per digit and block, running
sums over these counts say where each block's rows with that digit begin, and a
row's new place is that beginning plus its rank inside the block. Counts and
rows are spread by (digit, block), and a block has at most 2**20 rows, so no
task ever sorts more, however often a key repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.session import materialize

DIGIT_BITS = 14
BLOCK_BITS = 20


def digits(key: str, low: int, high: int) -> Iterator[Column]:
    """The digits of ``key``, last first, for values from ``low`` to ``high``.

    All but the first are plain bits. The first is counted from the one of
    ``low``, so negative keys come first and nothing overflows.
    """
    shift = 0
    while (high >> shift) - (low >> shift) >= 1 << DIGIT_BITS:
        yield F.shiftright(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        shift += DIGIT_BITS
    if high >> shift > low >> shift:
        yield F.shiftright(key, shift) - F.lit(low >> shift)


def _counting_sort(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with ``_place`` in the stable order of ``digit``."""
    cell = ["_digit", "_block"]
    rows = rows.withColumn("_digit", digit).withColumn("_block", F.shiftright("_place", BLOCK_BITS))
    counts = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = lambda window: F.coalesce(
        F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = counts.groupBy("_digit").agg(F.sum("_rows").alias("_rows"))  # at most 2**14 rows
    begins = totals.select("_digit", earlier(Window.orderBy("_digit")).alias("_smaller"))
    begins = counts.withColumn("_before", earlier(Window.partitionBy("_digit").orderBy("_block"))) \
        .join(F.broadcast(begins), "_digit").select(*cell, (F.col("_smaller") + F.col("_before")).alias("_begin"))
    nth = F.row_number().over(Window.partitionBy(*cell).orderBy("_place")) - 1
    return rows.withColumn("_nth", nth).join(begins, cell) \
        .withColumn("_place", F.col("_begin") + F.col("_nth")).drop(*cell, "_begin", "_nth")


def radix_rank(rows: DataFrame, keys: list[str], out: str = "rank") -> DataFrame:
    """``rows`` with their place, from 1, in ascending order of ``keys``.

    Keys are long columns without nulls. Rows with equal keys get consecutive
    places in any order. Every pass is written to the shared work folder.
    """
    spark = rows.sparkSession
    rows = materialize(rows.withColumn("_place", F.monotonically_increasing_id()), spark, "unsorted")
    ends = rows.agg(*[end(k).alias(f"{name}_{k}") for k in keys for name, end in (("low", F.min), ("high", F.max))]).first()
    passes = [d for k in reversed(keys) if ends[f"low_{k}"] is not None
              for d in digits(k, ends[f"low_{k}"], ends[f"high_{k}"])]
    for digit in passes or [F.lit(0)]:  # one pass at least, to number the rows
        rows = materialize(_counting_sort(rows, digit), spark, "sorted")
    return rows.withColumn(out, F.col("_place") + 1).drop("_place")
