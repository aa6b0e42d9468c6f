"""Notes in which the names of people are replaced by stable pseudonyms.

A finder reads every distinct text once. The names it finds are kept in a table
of their own, apart from the notes, with a random pseudonym each, so nobody can
work out a name from its pseudonym, and later runs use the same ones. All notes
are then searched for all names, since a finder may miss a name in one note that
it finds in another. Names reach the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.names import NameIndex, replace_spans
from ragloom.operators.segments import SegmentedTable
from ragloom.session import materialize, ship_package, spread

BLOCK_NAMES = 200_000  # names that a task holds at once
SPANS = "array<struct<start:int,end:int,alias:string>>"


def find_names(spark: SparkSession, texts: DataFrame, finder) -> DataFrame:
    """The distinct names (column ``name``) in the column ``text``."""
    ship_package(spark)

    @F.pandas_udf("array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names_in = finder.load()
        for batch in batches:
            yield batch.map(lambda t: list(names_in(t)))

    distinct = spread(texts.select("text").where(F.col("text").isNotNull()).distinct(), spark)
    return distinct.select(F.explode(found("text")).alias("name")).where(F.length("name") > 0).distinct()


def keep_pseudonyms(spark: SparkSession, names: DataFrame, folder: str) -> DataFrame:
    """(name, alias) of all names ever found, stored in ``folder``.

    Names that differ only in case share an alias.
    """
    people = SegmentedTable(spark, f"{folder}/people", ["person"])
    spellings = SegmentedTable(spark, f"{folder}/spellings", ["name"])
    if not people.exists():
        people.replace(spark.createDataFrame([], "person string, alias string"), {})
    if not spellings.exists():
        spellings.replace(spark.createDataFrame([], "name string, person string"), {})
    names = materialize(names.withColumn("person", F.lower("name")), spark, "found-names")
    new = names.select("person").distinct().join(people.read(), "person", "left_anti")
    people.update(new.withColumn("alias", F.concat(F.lit("Person-"), F.replace(F.expr("uuid()"), F.lit("-"), F.lit("")))))
    spellings.update(names.join(spellings.read(), "name", "left_anti").select("name", "person"))
    return spellings.read().join(people.read(), "person").select("name", "alias")


def _spans_column(spark: SparkSession, names: DataFrame):
    """A function from a text column to the places of ``names`` in it."""
    shared = spark.sparkContext.broadcast([tuple(r) for r in names.collect()])

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = NameIndex(shared.value)
        for batch in batches:
            yield batch.map(lambda t: [] if t is None else [dict(zip(("start", "end", "alias"), s)) for s in index.spans(t)])

    return spans


def replace_names(spark: SparkSession, notes: DataFrame, columns: list[str], aliases: DataFrame,
                  block_names: int = BLOCK_NAMES) -> DataFrame:
    """``notes`` with every whole occurrence of a name (name, alias) in
    ``columns`` replaced by its alias; all else stays as it is."""
    ship_package(spark)

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else replace_spans(t, [(s["start"], s["end"], s["alias"]) for s in found])
                          for t, found in zip(texts, spans)], dtype=object)

    aliases = materialize(aliases, spark, "aliases")
    blocks = 2 * aliases.count() // block_names + 1  # half full on average, since names are dealt by hash
    rows = notes.select("*", *[F.array().cast(SPANS).alias(f"_{c}") for c in columns])
    for i in range(blocks):
        spans = _spans_column(spark, aliases.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == i))
        rows = rows.withColumns({f"_{c}": F.concat(f"_{c}", spans(c)) for c in columns})
        if i < blocks - 1:  # no task holds two blocks of names
            rows = materialize(rows, spark, "name-places")
    return rows.select(*[replaced(c, f"_{c}").alias(c) if c in columns else F.col(c) for c in notes.columns])


def notes_without_names(spark: SparkSession, notes: DataFrame, columns: list[str], finder, path: str,
                        folder: str) -> DataFrame:
    """Write ``notes`` without names to ``path``; names are kept in ``folder``."""
    texts = notes.select(F.explode(F.array(*columns)).alias("text"))
    aliases = keep_pseudonyms(spark, find_names(spark, texts, finder), folder)
    replace_names(spark, notes, columns, aliases).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
