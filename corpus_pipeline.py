"""From raw documents to a sharded training mix, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on what the one
before it kept. ``run`` writes every stage's result to the shared work folder
and reads it back, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragloom.llm.decontaminate import drop_contaminated
from ragloom.llm.jobs import SHARDS
from ragloom.llm.mixing import repeat_to_rates, tempered_rates
from ragloom.llm.near_duplicates import drop_near_duplicates
from ragloom.llm.quality_votes import drop_low_quality
from ragloom.llm.shard_table import assign_shards
from ragloom.session import materialize
from ragloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the weighed quality rules reject."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies (5-word shingles, 0.8)."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return repeat_to_rates(docs, tempered_rates(docs)).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard each document belongs to."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
