"""Notes to vector index: deduplicate, chunk, embed, store, create or sync.

One repeatable job. The first run over an index folder builds the index;
later runs sync it: chunk texts the index already holds a vector for (under
the same embedder) are not embedded again, and only changed notes are written.

Index rows: id, chunk_no, chunk_exploded, resolution_notes, embedder_id,
vector. Chunks whose vector is null go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.changes import notes_latest
from ragloom.operators.chunking import chunk_id, explode_chunks
from ragloom.operators.index import IndexStore, sync_index, within_scope
from ragloom.operators.segments import SegmentedTable
from ragloom.session import materialize, path_exists
from ragloom.sources.tables import evolve_to

INDEX_COLS = ["id", "chunk_no", "chunk_exploded", "resolution_notes",
              "embedder_id", "vector"]
CHUNK_COLS = ["chunk_id", "id", "chunk_no", "chunk_exploded",
              "investigation_notes", "resolution_notes"]


def note_chunks(notes: DataFrame, chunker=None) -> DataFrame:
    """Chunk rows of current notes, keyed by a stable ``chunk_id``.

    ``chunker`` is that of ``explode_chunks``.
    """
    rows = explode_chunks(notes, "investigation_notes",
                          keep=["id", "investigation_notes", "resolution_notes"], chunker=chunker)
    return rows.withColumn("chunk_id", chunk_id("id", "chunk_no")).select(*CHUNK_COLS)


def write_chunk_table(spark: SparkSession, chunks: DataFrame, path: str) -> DataFrame:
    """Write the chunk table at ``path`` (replacing it) and read it back.

    Fails if two rows share a chunk_id. The check reads only the id column
    of the written table, so the chunker runs once.
    """
    chunks.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    dup = table.groupBy("chunk_id").count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("duplicate chunk_id in chunk table")
    return table


def write_embedded_table(spark: SparkSession, embedded: DataFrame, path: str,
                         embedder_id: str) -> DataFrame:
    """Replace the embedded chunk table, keeping columns it already had.

    Columns the old table has and the new rows lack stay, as nulls; the
    embedder id is recorded in a settings file beside the table.
    """
    out = embedded
    if path_exists(spark, f"{path}/_SUCCESS"):
        # Only the old schema is read, so overwriting in place is safe.
        out = evolve_to(spark.read.parquet(path).schema, embedded)
    out.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(embedder_id,)], "embedder_id string").coalesce(1) \
        .write.mode("overwrite").json(path + "_settings")
    return spark.read.parquet(path)


def _note_signature():
    return F.sha2(F.to_json(F.struct("investigation_notes", "resolution_notes")), 256)


def update_chunk_table(spark: SparkSession, table: SegmentedTable, notes: DataFrame,
                       scope: DataFrame | None = None) -> DataFrame:
    """Bring a stored chunk table level with ``notes``, chunking only notes
    that changed, and return the chunks in ``scope`` (note ids; by default all).

    One join of (id, signature) pairs finds new, changed and removed notes.
    With ``scope``, ``notes`` holds only those notes, and all other chunks stay.
    """
    if not table.exists():
        table.replace(note_chunks(notes), {})
        return table.read()
    old = within_scope(table.read(), scope)
    old_sig = old.where(F.col("chunk_no") == 0).select("id", _note_signature().alias("_sig"), F.lit(True).alias("_o"))
    new_sig = notes.where(F.col("investigation_notes").isNotNull()) \
        .select("id", _note_signature().alias("_sig"), F.lit(True).alias("_n"))
    changed = old_sig.join(new_sig, ["id", "_sig"], "full_outer") \
        .where(F.col("_o").isNull() | F.col("_n").isNull()).select("id").distinct()
    changed = materialize(changed, spark, "changed-notes")
    if not changed.isEmpty():
        table.update(note_chunks(notes.join(changed, "id", "left_semi")), gone=old.join(changed, "id", "left_semi"))
    return within_scope(table.read(), scope)


def sync_notes_index(spark: SparkSession, store: IndexStore, notes: DataFrame,
                     embedder, scope: DataFrame | None = None) -> DataFrame:
    """Create or sync the notes index in ``store`` from ``notes`` (one row
    per id with investigation_notes and resolution_notes). Returns the index
    rows. An empty source gives an empty index.

    The chunk table lies beside the index, and both are updated by what
    changed. With ``scope``, a table of note ids, ``notes`` holds only the notes
    among them that still exist, and all other notes stay as they are.
    """
    table = SegmentedTable(spark, f"{store.root}/chunks", ["id", "chunk_no"])
    chunks = update_chunk_table(spark, table, notes, scope)
    if store.settings().get("embedder_id") != embedder.id:
        chunks, scope = table.read(), None
    return sync_index(spark, store, chunks, embedder, INDEX_COLS, key=["id", "chunk_no"],
                      extra_cols=["chunk_id"], scope=scope)


def refresh_notes_index(spark: SparkSession, raw_notes: DataFrame, embedder,
                        root: str) -> DataFrame:
    """The whole job over a notes export: current notes, their chunk table and
    the index, all under ``root/index``. A rerun on unchanged notes embeds and
    writes nothing."""
    current = notes_latest(raw_notes).select("id", "investigation_notes", "resolution_notes")
    return sync_notes_index(spark, IndexStore(spark, f"{root}/index"), current, embedder)
