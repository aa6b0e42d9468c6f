"""Keyed upkeep of the notes source: latest versions, diffs, change feeds.

Every operator here is an aggregate or a join on the note key, so it
shuffles once by key. The "latest row per key" steps are written as
``min``/``max`` over a struct rather than a window, which lets Spark combine
partially before the shuffle: a key repeated many times (a hot asset, a
replayed change) costs one row per key per map task, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOTE_COLS = ["investigation_notes", "resolution_notes"]


def latest_per_key(df: DataFrame, key: str, version_col: str,
                   tie_cols: list[str]) -> DataFrame:
    """One row per ``key``: the greatest ``version_col``; ties go to the
    smallest ``tie_cols`` tuple (nulls first, strings by code point).

    Exact repeats collapse to one row. Values are copied unchanged.
    """
    payload = [c for c in df.columns if c not in (key,)]
    order = F.struct(
        (-F.unix_micros(F.col(version_col))).alias("_neg_version")
        if dict(df.dtypes)[version_col].startswith("timestamp")
        else (-F.col(version_col)).alias("_neg_version"),
        *[F.col(c) for c in tie_cols])
    best = (df.groupBy(key)
              .agg(F.min(F.struct(order.alias("_o"),
                                  F.struct(*payload).alias("_p"))).alias("_b")))
    return best.select(key, *[F.col(f"_b._p.{c}").alias(c) for c in payload]) \
               .select(*df.columns)


def notes_latest(notes: DataFrame) -> DataFrame:
    """Current version of each note: latest ``ingested_at`` per ``id``."""
    ties = ["investigation_notes", "resolution_notes", "asset_tag",
            "site_code", "work_order", "logged_at"]
    return latest_per_key(notes, "id", "ingested_at",
                          [c for c in ties if c in notes.columns])


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "id",
                  cols: list[str] = NOTE_COLS) -> DataFrame:
    """Rows inserted, updated and deleted between two keyed snapshots.

    Each snapshot must hold one row per key. A null equals only a null;
    text compares exactly. Note columns hold the new values (null for
    deletes). Unchanged keys give no row.
    """
    o = old.select(key, *[F.col(c).alias(f"_old_{c}") for c in cols]) \
           .withColumn("_in_old", F.lit(True))
    n = new.select(key, *cols).withColumn("_in_new", F.lit(True))
    j = o.join(n, key, "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (F.when(F.col("_in_old").isNull(), F.lit("insert"))
               .when(F.col("_in_new").isNull(), F.lit("delete"))
               .when(~same, F.lit("update")))
    return (j.select(key, change.alias("change_type"), *cols)
             .where(F.col("change_type").isNotNull()))


def compact_changes(changes: DataFrame, key: str = "id",
                    seq: str = "change_seq") -> DataFrame:
    """The last change per key by sequence number.

    Replayed rows share a sequence number and are identical, so they count
    once; ``changed_at`` does not decide order.
    """
    rest = [c for c in changes.columns if c not in (key, seq)]
    best = changes.groupBy(key).agg(
        F.max(F.struct(F.col(seq), *[F.col(c) for c in rest])).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in [seq] + rest])


def apply_changes(current: DataFrame, changes: DataFrame, key: str = "id",
                  cols: list[str] = NOTE_COLS, seq: str = "change_seq",
                  type_col: str = "change_type") -> DataFrame:
    """Upsert and delete a change feed into a keyed table.

    Inserts and updates set ``cols`` of their key, adding it if absent;
    deletes remove it. Because each change overwrites the whole row, the
    result depends only on the last change per key, which makes the merge
    idempotent under replays and split batches.
    """
    last = compact_changes(changes.select(key, seq, type_col, *cols), key, seq)
    kept = current.select(key, *cols).join(last.select(key), key, "left_anti")
    upserts = last.where(F.col(type_col) != "delete").select(key, *cols)
    return kept.unionByName(upserts)
