"""Faults that came back: notes that resemble an earlier note of the same asset.

Notes are alike if they share at least half of their distinct words. Of all
earlier notes that are alike only the latest counts, so pairs are never listed:
an asset's notes are cut in time order into slices of bounded size, and each
slice meets itself and the slices up to 90 days before it, each pair in a task of
its own. There, notes look back in time, a tile after the other, until they have
found one. What a task returns is one row per note at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragloom.functions.text import plain_words
from ragloom.session import materialize, ship_package

DAY = 24 * 3600 * 1_000_000  # microseconds
HOUR = DAY // 24
SLICE_NOTES = 16_384
TILE = 512  # notes compared at once with as many earlier ones
TILE_WORDS = 8192  # words counted at once: 16 MB for each side of a tile


def _slices(notes: DataFrame, slice_notes: int) -> DataFrame:
    """(asset_tag, hour, slice): hours with notes, in order, dealt into slices
    of about ``slice_notes`` notes."""
    hours = notes.groupBy("asset_tag", F.floor(F.col("at") / HOUR).alias("hour")).count()
    so_far = F.sum("count").over(Window.partitionBy("asset_tag").orderBy("hour"))
    return hours.select("asset_tag", "hour", F.floor((so_far - F.col("count")) / slice_notes).alias("slice"))


def _met_slices(notes: DataFrame, within: int) -> DataFrame:
    """(asset_tag, slice, meets): every slice with itself and the slices of its
    asset that end at most ``within`` before it starts."""
    spans = notes.groupBy("asset_tag", "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    before = spans.select("asset_tag", F.col("slice").alias("earlier"), F.col("last").alias("end"))
    near = (F.col("earlier") <= F.col("slice")) & (F.col("first") - F.col("end") <= within)
    return spans.join(before, "asset_tag").where(near).select("asset_tag", "slice", "earlier")


class _WordSets:
    """Sets of words, as runs of numbers in one array."""

    def __init__(self, words: pa.ListArray, codes: np.ndarray):
        self.sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        self.codes = codes

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row's place in ``rows``, word number) for every word of the sets ``rows``."""
        sizes = self.sizes[rows]
        of = np.repeat(np.arange(len(rows)), sizes)
        at = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self.ends[rows] - sizes, sizes)
        return of, self.codes[at]


def _common_words(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """How many words each set of ``a`` has in common with each set of ``b``."""
    both, common = np.intersect1d(a[1], b[1]), np.zeros(shape, np.float32)
    for lo in range(0, len(both), TILE_WORDS):
        counted, sides = both[lo:lo + TILE_WORDS], []
        for (row, word), n in zip((a, b), shape):
            at = np.minimum(np.searchsorted(counted, word), len(counted) - 1)
            known = counted[at] == word
            side = np.zeros((n, len(counted)), np.float32)
            side[row[known], at[known]] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    return common


def _latest_alike(table: pa.Table, within: int) -> pa.Table:
    """For the notes of one slice, the latest alike note of the slice they meet."""
    table = table.combine_chunks()
    at, ids = table["at"].to_numpy(), table["id"].to_numpy()
    words = table["words"].combine_chunks()
    if isinstance(words, pa.ChunkedArray):
        words = words.chunk(0)
    sets = _WordSets(words, words.flatten().dictionary_encode().indices.to_numpy())
    asks, seen = (np.flatnonzero(table[c].to_numpy()) for c in ("asks", "seen"))
    asks = asks[np.argsort(at[asks], kind="stable")]
    seen = seen[np.lexsort((-ids[seen], at[seen]))]  # of notes logged at once, the smallest id comes last
    found, earlier, share = [], [], []
    for lo in range(0, len(asks), TILE):
        left = asks[lo:lo + TILE]
        end = int(np.searchsorted(at[seen], at[left[-1]]))
        while end and len(left) and at[seen[end - 1]] >= at[left[0]] - within:
            tile = seen[max(0, end - TILE):end]
            end -= len(tile)
            common = _common_words(sets.take(left), sets.take(tile), (len(left), len(tile)))
            union = sets.sizes[left][:, None] + sets.sizes[tile][None, :] - common
            gap = at[left][:, None] - at[tile][None, :]
            alike = (2 * common >= union) & (gap > 0) & (gap <= within)
            hit = alike.any(axis=1)
            last = len(tile) - 1 - np.argmax(alike[hit, ::-1], axis=1)
            found.append(left[hit])
            earlier.append(tile[last])
            share.append(common[hit, last].astype(np.float64) / union[hit, last])
            left = left[~hit]
    found, earlier = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (found, earlier))
    return pa.table({"id": ids[found], "asset_tag": table["asset_tag"].take(pa.array(found)), "earlier_id": ids[earlier],
                     "similarity": np.concatenate([np.zeros(0), *share]), "earlier_at": at[earlier],
                     "gap": at[found] - at[earlier]})


def recurring_faults(spark: SparkSession, notes: DataFrame, days: int = 90, slice_notes: int = SLICE_NOTES) -> DataFrame:
    """(id, asset_tag, earlier_id, similarity, days) for every note that recurs.

    ``notes`` has one row per id. A note recurs if an alike note of its asset was
    logged up to ``days`` times 24 hours before it; ``earlier_id`` is the latest
    of those (ties: the smallest id). Notes without an asset or words take no part.
    """
    ship_package(spark)
    within = days * DAY
    words = F.array_distinct(plain_words("investigation_notes"))
    notes = notes.select("id", "asset_tag", F.unix_micros("logged_at").alias("at"), words.alias("words")) \
        .dropna(subset=["id", "asset_tag", "at"]).where(F.size("words") > 0)
    notes = materialize(notes, spark, "worded-notes")
    notes = notes.withColumn("hour", F.floor(F.col("at") / HOUR)) \
        .join(_slices(notes, slice_notes), ["asset_tag", "hour"]).drop("hour")
    met = materialize(_met_slices(notes.select("asset_tag", "slice", "at"), within), spark, "met-slices")
    # A slice takes part in its own pairs as the one that asks, in others as the one looked at.
    own, other = F.struct("slice", "earlier"), F.col("slice") == F.col("earlier")
    roles = met.select("asset_tag", "slice", own.alias("pair"), F.lit(True).alias("asks"), other.alias("seen")) \
        .union(met.where(~other).select("asset_tag", "earlier", own, F.lit(False), F.lit(True)))
    found = notes.join(roles, ["asset_tag", "slice"]).groupBy("asset_tag", "pair").applyInArrow(
        lambda table: _latest_alike(table, within),
        "id long, asset_tag string, earlier_id long, similarity double, earlier_at long, gap long")
    latest = F.max(F.struct("earlier_at", (-F.col("earlier_id")).alias("minus_id"), "similarity", "gap")).alias("b")
    return found.groupBy("id", "asset_tag").agg(latest).select(
        "id", "asset_tag", (-F.col("b.minus_id")).alias("earlier_id"), "b.similarity",
        F.floor(F.col("b.gap") / DAY).cast("int").alias("days"))
