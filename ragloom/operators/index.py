"""Vector index tables: validation, build, storage and sync.

An index is a keyed table with a vector column of fixed dimension and payload
columns, stored as a ``SegmentedTable`` with its settings (key, vector column,
dimension, embedder id). An index built from texts also stores the chunks that
embed to null; readers of the index do not see them, its quarantine lists them.

Upkeep never re-embeds a chunk text the index already holds a vector for under
the same embedder; only a different embedder forces a full rebuild. A sync
compares keys and row signatures, not vectors, and writes only what changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.embedding import embed_distinct
from ragloom.operators.segments import SegmentedTable
from ragloom.session import materialize, path_exists

NULL_VECTOR = "null_vector"
WRONG_DIMENSION = "wrong_dimension"
ZERO_VECTOR = "zero_vector"
DUPLICATE_KEY = "duplicate_key"


def rejection_reason(vec: str, dim: int, shared: str | None = None):
    """First failing test of a row: null, wrong length, all zero, shared key."""
    v = F.col(vec)
    r = (F.when(v.isNull(), F.lit(NULL_VECTOR))
          .when(F.size(v) != dim, F.lit(WRONG_DIMENSION))
          .when(F.forall(v, lambda x: x == 0), F.lit(ZERO_VECTOR)))
    if shared is not None:
        r = r.when(F.col(shared), F.lit(DUPLICATE_KEY))
    return r


def with_shared_keys(df: DataFrame, key_cols: list[str], out: str = "_shared") -> DataFrame:
    """The distinct rows, and whether another one has the same key.

    Whole rows are shuffled once, to collapse repeats. Shared keys are found by
    the smallest and largest row hash per key, which combine map-side, so a key
    of a third of all rows costs one small row per task. They are written first:
    Spark then knows how few they are. Rows with a null in their key are left out.
    """
    row = F.struct(F.xxhash64(*df.columns).alias("h"), F.hash(*df.columns).alias("g"))
    spread = df.select(*key_cols, row.alias("_row")).groupBy(*key_cols) \
        .agg(F.min("_row").alias("least"), F.max("_row").alias("most"))
    shared = materialize(spread.where(F.col("least") != F.col("most")).select(*key_cols, F.lit(True).alias(out)),
                         df.sparkSession, "shared-keys")
    return df.dropna(subset=key_cols).dropDuplicates().join(shared, key_cols, "left") \
        .withColumn(out, F.coalesce(out, F.lit(False)))


def validate_vectors(df: DataFrame, key_cols: list[str], vec: str, dim: int) -> DataFrame:
    """Distinct rows with a ``reason`` column (null when the row is valid)."""
    d = with_shared_keys(df, key_cols)
    return d.withColumn("reason", rejection_reason(vec, dim, "_shared")).drop("_shared")


def validation_report(df: DataFrame, key_cols: list[str], vec: str, dim: int) -> DataFrame:
    """One row per distinct failing row: key columns and reason."""
    return (validate_vectors(df, key_cols, vec, dim)
            .where(F.col("reason").isNotNull())
            .select(*key_cols, "reason"))


class IndexStore(SegmentedTable):
    """The versions of one index under ``root``."""

    def read(self, version: int | None = None) -> DataFrame:
        """The index rows: those with a vector, without columns kept for upkeep."""
        rows, settings = super().read(version), self.settings(version)
        if "columns" not in settings:
            return rows
        return rows.where(F.col(settings["vector"]).isNotNull()).select(*settings["columns"])

    def everything(self) -> DataFrame:
        """All stored chunks, those without a vector included."""
        return super().read()

    def write(self, rows: DataFrame, settings: dict,
              quarantine: DataFrame | None = None) -> int:
        """Replace the index by ``rows``; return the new version's number."""
        v = (self.latest_version() or 0) + 1
        if quarantine is not None:
            quarantine.write.mode("overwrite").parquet(f"{self.root}/quarantine/v{v:06d}")
        self.key = settings.get("key")
        return self.replace(rows, settings)

    def quarantine(self, version: int | None = None) -> DataFrame | None:
        """Rows that were kept out of the index, with the reason."""
        settings = self.settings(version)
        if "columns" in settings:
            rows = super().read(version)
            return rows.where(F.col(settings["vector"]).isNull()).drop(settings["vector"]) \
                .withColumn("reason", F.lit(NULL_VECTOR))
        v = self.latest_version() if version is None else version
        p = f"{self.root}/quarantine/v{v:06d}"
        return self.spark.read.parquet(p) if path_exists(self.spark, p) else None


def build_from_vectors(df: DataFrame, key_cols: list[str], vec: str, dim: int):
    """Split rows into (index rows, quarantine rows with reason).

    Exact repeats collapse to one row; invalid rows (see
    ``validate_vectors``) never reach the index. Rows are checked once and
    written, so that index and quarantine come from the same pass.
    """
    checked = materialize(validate_vectors(df, key_cols, vec, dim), df.sparkSession, "checked-vectors")
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad


def build_from_text(df: DataFrame, key_cols: list[str], text_col: str, embedder,
                    payload: list[str], vec: str = "vector"):
    """Index rows embedded by the index's own model, plus a quarantine.

    Exact repeated rows collapse; keys held by two distinct rows are
    quarantined as duplicate_key. Rows whose text embeds to null are left
    out. Each row records the embedder id and the SHA-256 of its text.
    """
    cols = list(dict.fromkeys(key_cols + [text_col] + payload))
    d = with_shared_keys(df.select(*cols), key_cols)
    dup = d.where("_shared").drop("_shared") \
           .withColumn("reason", F.lit(DUPLICATE_KEY))
    ok = d.where("NOT _shared").drop("_shared")
    # Written first: a filter on the vectors would call the model a second time.
    emb = materialize(embed_distinct(ok, text_col, embedder, out_col=vec), df.sparkSession, "embedded")
    rows = (emb.where(F.col(vec).isNotNull())
               .withColumn("embedder_id", F.lit(embedder.id))
               .withColumn("text_hash", F.sha2(F.col(text_col), 256))
               .select(*cols, "embedder_id", "text_hash", vec))
    return rows, dup


def row_signature(cols: list[str]):
    """SHA-256 of a row's values in ``cols``: equal exactly when all are equal."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def within_scope(rows: DataFrame, scope: DataFrame | None) -> DataFrame:
    """The rows that match a row of ``scope`` in its columns; all without one."""
    return rows if scope is None else rows.join(scope, scope.columns, "left_semi")


def sync_index(spark: SparkSession, store: IndexStore, chunks: DataFrame, embedder,
               index_cols: list[str], key: list[str], extra_cols: list[str] | None = None,
               text_col: str = "chunk_exploded", vec: str = "vector",
               scope: DataFrame | None = None) -> DataFrame:
    """Create or sync the index in ``store`` from a chunk table.

    The index then equals a fresh build from ``chunks``: one row per chunk
    whose vector is not null; chunks whose text embeds to null are in the
    quarantine, with ``extra_cols``. Returns the index rows.

    One join of keys and row signatures finds new, changed and vanished chunks.
    Only these are written, and only texts without a stored vector are embedded,
    each once; without a difference nothing is written. A different embedder, or
    no index yet, computes every chunk. With ``scope`` (owners of chunks, such as
    note ids), ``chunks`` has only their chunks, and all others stay as they are.
    """
    stored = list(dict.fromkeys([c for c in index_cols if c not in (vec, "embedder_id")] + (extra_cols or [])))
    new = chunks.select(*stored)
    if store.settings().get("embedder_id") != embedder.id:
        store.write(_embed_rows(new, None, embedder, text_col, vec),
                    {"key": key, "vector": vec, "dim": embedder.dim, "embedder_id": embedder.id,
                     "text_column": text_col, "columns": index_cols})
        return store.read()
    everything = store.everything()
    signed = lambda rows, side: rows.select(*key, row_signature(stored).alias("_sig"), F.lit(True).alias(side))
    diff = signed(within_scope(everything, scope), "_old").join(signed(new, "_new"), [*key, "_sig"], "full_outer") \
        .where(F.col("_old").isNull() | F.col("_new").isNull()).select(*key, F.col("_new").isNull().alias("gone"))
    diff = materialize(diff, spark, "index-diff")
    if not diff.isEmpty():
        fresh = new.join(diff.where(~F.col("gone")).select(*key), key, "left_semi")
        store.update(_embed_rows(fresh, everything, embedder, text_col, vec), gone=diff.where("gone"))
    return store.read()


def _embed_rows(fresh: DataFrame, stored: DataFrame | None, embedder, text_col: str, vec: str) -> DataFrame:
    """``fresh`` chunk rows with ``vec`` and ``embedder_id``.

    Texts that ``stored`` rows hold, with a vector or known to have none, are
    not sent to the model again; they are found by filtering with the fresh
    texts, and Spark picks the join by their size.
    """
    if stored is None:
        rows = embed_distinct(fresh, text_col, embedder, out_col=vec)
    else:
        texts = fresh.select(text_col).where(F.col(text_col).isNotNull()).distinct()
        known = stored.select(text_col, vec).join(texts, text_col, "left_semi").dropDuplicates([text_col])
        missing = texts.join(known.select(text_col), text_col, "left_anti")
        vectors = known.unionByName(embed_distinct(missing, text_col, embedder, out_col=vec))
        rows = fresh.join(vectors, text_col, "left")
    return rows.withColumn("embedder_id", F.lit(embedder.id))


def recorded_embedder(store: IndexStore, known: list):
    """The one of the ``known`` embedders that made the stored index.

    Questions must be embedded by the same model as the index; if it is not
    among them, the search fails instead of comparing unrelated vectors.
    """
    wanted = store.settings().get("embedder_id")
    for embedder in known:
        if embedder.id == wanted:
            return embedder
    raise ValueError(f"the index was made by embedder {wanted!r}, not by any of {[e.id for e in known]}")


def upsert_delete(store: IndexStore, upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Apply upserts, then deletes, to a stored index that has no source table.

    An upsert replaces the row with its key or adds it; deleting an absent key
    is ignored. Upserts with a null, zero or wrongly sized vector are not applied
    but returned, with the reason. Only the request's rows are written, and
    applying the same request again gives the same index.
    """
    settings = store.settings()
    key = settings["key"]
    checked = upserts.withColumn("reason", rejection_reason(settings["vector"], settings["dim"]))
    valid = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(key)
    store.update(valid.join(deletes, key, "left_anti").select(*upserts.columns), gone=deletes)
    return checked.where(F.col("reason").isNotNull())
