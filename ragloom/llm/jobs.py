"""Corpus jobs: each applies one operator to the whole ``documents`` table.

Every job takes a session and the folder of tables, and returns one row per
document unless its docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.llm.decontaminate import find_benchmark_text
from ragloom.llm.language_crf import detect_languages
from ragloom.llm.license_scan import find_licenses
from ragloom.llm.maxent_lm import score_texts
from ragloom.llm.mixing import repeat_to_rates, tempered_rates
from ragloom.llm.near_duplicates import near_duplicate_groups
from ragloom.llm.packed_tokens import read_documents, write_tokens
from ragloom.llm.quality_votes import COUNTS, judge_quality
from ragloom.llm.resampling import rank_like_target
from ragloom.llm.rule_ensemble import score_quality
from ragloom.llm.severity import grade_toxicity
from ragloom.llm.shard_table import assign_shards
from ragloom.session import new_work_dir
from ragloom.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(128)]


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a language model finds every document; a tenth of them,
    chosen by a checksum of the id, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, folder, "documents"), held_out)


def language_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them, chosen by a checksum
    of the id, is not learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = detect_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runs")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses named or quoted in every document, and where."""
    return find_licenses(read_table(spark, folder, "documents"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones."""
    return grade_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids bit-packed and report them as read back."""
    path = new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_documents(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix: small sources repeated and large ones thinned out,
    in random order; one row per copy of a document."""
    docs = read_table(spark, folder, "documents")
    return repeat_to_rates(docs, tempered_rates(docs))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind it."""
    return judge_quality(read_table(spark, folder, "documents")) \
        .select("doc_id", *COUNTS, "base_failed", "kept", "quality")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages, and a digest of whose."""
    found = find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
                        "contaminated", "spans")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).select("doc_id", "shard")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies each document belongs to, on 4-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is by rules learned from labelled ones; a fifth
    of the labels, chosen by a checksum of the id, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents whose words are spread most like the
    benchmark's, in the order they are drawn, and the scores of all."""
    return rank_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
