"""Incremental jobs on Structured Streaming.

Every job here reads its input as a file stream, processes each
micro-batch with ``foreachBatch`` and writes that batch's output to its own
folder, ``<table>/batch=<id>``, replacing it. A batch that is replayed after
a restart (Spark re-runs the last uncommitted batch with the same id and
the same input) therefore replaces its own rows instead of adding more,
and the checkpoint makes a restart resume where the last committed batch
ended. Triggers use ``availableNow``: each run processes everything that
has arrived and stops, which is how on-demand refreshes are scheduled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.operators.changes import compact_changes
from ragloom.operators.index import IndexStore
from ragloom.operators.segments import SegmentedTable
from ragloom.plans.notes import sync_notes_index
from ragloom.session import is_dir, list_dir, materialize, new_work_dir
from ragloom.sources.tables import (CORRUPT_COL, CSV_OPTIONS, NOTES_SCHEMA, read_table,
                                    with_corrupt_column)

BATCH_BYTES = 1 << 30  # of files in one micro-batch of a stored table


def stream_files(spark: SparkSession, path: str, schema: T.StructType, *,
                 fmt: str = "parquet", glob: str | None = None,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path`` (a folder), optionally glob-filtered.

    A micro-batch is limited by a number of files or by their bytes, not both.
    """
    r = spark.readStream.schema(schema).format(fmt)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        r = r.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return r.load(path)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` as a stream.

    A table is a single file, or a folder of part files as Spark writes it.
    Every micro-batch reads the whole index once, so it takes as many files as
    make up ``BATCH_BYTES``: small part files do not multiply that work.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, folder, name).schema
    if is_dir(spark, path):
        return stream_files(spark, path, schema, max_bytes_per_trigger=BATCH_BYTES)
    return stream_files(spark, folder, schema, glob=f"{name}.parquet", max_bytes_per_trigger=BATCH_BYTES)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def run_available(stream: DataFrame, process, checkpoint: str) -> None:
    """Process everything available now with ``process(df, batch_id)``, then stop."""
    q = (stream.writeStream.foreachBatch(process)
               .option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame | None:
    """Rows written by batches (optionally only those before ``before``)."""
    names = [n for n in list_dir(spark, root) if n.startswith("batch=")]
    if before is not None:
        names = [n for n in names if int(n.split("=", 1)[1]) < before]
    if not names:
        return None
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    rows = spark.read.schema(full).parquet(root)
    return rows.where(F.col("batch") < before) if before is not None else rows


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the row written by the earliest batch."""
    w = Window.partitionBy(key).orderBy("batch")
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


# ------------------------------------------------------------- answers

def answer_stream(spark: SparkSession, questions: DataFrame, answer_fn, out_root: str,
                  checkpoint: str, key: str = "query_id") -> DataFrame:
    """Answer a stream of questions batch by batch into ``out_root``.

    ``answer_fn(batch_df)`` returns the answers of one batch. The final
    table has one row per key; a question answered in two batches keeps
    the answer of the first.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        answer_fn(batch).write.mode("overwrite").parquet(batch_path(out_root, batch_id))

    run_available(questions, process, checkpoint)
    if not list_dir(spark, out_root):
        raise ValueError(f"no batch was answered into {out_root}")
    return first_per_key(spark.read.parquet(out_root), key)


def answer_request_stream(spark: SparkSession, requests: DataFrame, score_fn,
                          out_root: str, checkpoint: str) -> DataFrame:
    """Score a stream of serving requests; retries of answered ids add nothing.

    Each batch drops request ids that an earlier batch already answered
    (only earlier batches are consulted, so a replayed batch recomputes the
    same rows), scores the rest with ``score_fn`` and writes them.
    """
    out_schema = T.StructType([T.StructField("request_id", T.LongType()),
                               T.StructField("n_rows", T.IntegerType()),
                               T.StructField("predictions", T.ArrayType(T.StringType())),
                               T.StructField("error", T.StringType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, out_root, out_schema, before=batch_id)
        fresh = batch if done is None else batch.join(
            done.select("request_id"), "request_id", "left_anti")
        score_fn(fresh).select(*out_schema.names) \
            .write.mode("overwrite").parquet(batch_path(out_root, batch_id))

    run_available(requests, process, checkpoint)
    rows = read_batches(spark, out_root, out_schema)
    if rows is None:
        return spark.createDataFrame([], out_schema)
    return first_per_key(rows, "request_id")


# ---------------------------------------------------------- index sync

def initial_state(notes: DataFrame) -> DataFrame:
    """Source state of current notes, before any change was applied."""
    return notes.select("id", "investigation_notes", "resolution_notes",
                        F.lit(-1).cast("bigint").alias("last_seq"),
                        F.lit(False).alias("deleted"))


def changed_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The new state rows of the notes that a batch of changes names.

    Per id the change with the highest sequence number wins, and only if
    it is newer than the last one applied, so replayed or late copies of
    old changes have no effect. Deleted ids stay as tombstones.

    The state is filtered by the batch's ids, which Spark broadcasts while
    they are few; no other rows are touched.
    """
    c = compact_changes(changes.select("id", "change_seq", "change_type",
                                       "investigation_notes", "resolution_notes"))
    c = c.select("id", *[F.col(x).alias(f"c_{x}") for x in c.columns if x != "id"])
    j = state.join(c.select("id"), "id", "left_semi").join(c, "id", "full_outer")
    newer = F.col("last_seq").isNull() | (F.col("c_change_seq") > F.col("last_seq"))
    dele = F.col("c_change_type") == "delete"
    return j.select(
        "id",
        F.when(newer, F.when(dele, F.lit(None)).otherwise(F.col("c_investigation_notes")))
         .otherwise(F.col("investigation_notes")).alias("investigation_notes"),
        F.when(newer, F.when(dele, F.lit(None)).otherwise(F.col("c_resolution_notes")))
         .otherwise(F.col("resolution_notes")).alias("resolution_notes"),
        F.when(newer, F.col("c_change_seq")).otherwise(F.col("last_seq")).alias("last_seq"),
        F.when(newer, dele).otherwise(F.col("deleted")).alias("deleted"))


def sync_index_from_changes(spark: SparkSession, changes: DataFrame, root: str,
                            embedder, checkpoint: str,
                            initial_notes: DataFrame | None = None) -> DataFrame:
    """Keep the notes index under ``root`` level with a change-feed stream.

    State lies beside the index: ``root/source`` has every note with its last
    applied sequence number (deleted ones as tombstones). With
    ``initial_notes`` and no state yet, source and index are first built from
    those notes. A batch reads and writes only the notes it names, in source,
    chunk table and index; a batch repeated after a stop finds them level.
    """
    source = SegmentedTable(spark, f"{root}/source", ["id"])
    store = IndexStore(spark, f"{root}/index")
    if not source.exists():
        if initial_notes is None:
            raise ValueError("no source state yet: pass initial_notes")
        source.replace(initial_state(initial_notes), {})
    if not store.exists():
        sync_notes_index(spark, store, source.read().where(~F.col("deleted")), embedder)

    def process(batch: DataFrame, batch_id: int) -> None:
        source.update(changed_state(source.read(), batch))
        ids = materialize(batch.select("id").distinct(), spark, "batch-ids")
        notes = source.read().where(~F.col("deleted")).join(ids, "id", "left_semi")
        sync_notes_index(spark, store, notes, embedder, scope=ids)

    run_available(changes, process, checkpoint)
    return store.read()


# --------------------------------------------------------------- ingest

def ingest_csv_stream(spark: SparkSession, folder: str, out_root: str, checkpoint: str,
                      schema: T.StructType = NOTES_SCHEMA,
                      required: tuple[str, ...] = ("id", "logged_at", "ingested_at"),
                      max_files_per_trigger: int = 64) -> tuple[DataFrame, DataFrame]:
    """Append CSV export files to a table as they arrive.

    Each new file is read once (the checkpoint remembers which files were
    processed); good records go to ``out_root/table`` and records that do
    not parse, or lack a required value, to ``out_root/quarantine`` with
    their raw text. A micro-batch takes at most ``max_files_per_trigger``
    files, which bounds its size when a backlog has built up. Returns
    (table, quarantine) as they stand.
    """
    stream = (spark.readStream.schema(with_corrupt_column(schema)).format("csv")
                   .options(**CSV_OPTIONS)
                   .option("maxFilesPerTrigger", max_files_per_trigger).load(folder))
    names = [f.name for f in schema.fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        # Cached so the corrupt-record column is consistent across both
        # writes; a lost block is re-read from the batch's own files.
        batch = batch.cache()
        bad = F.col(CORRUPT_COL).isNotNull()
        for c in required:
            bad = bad | F.col(c).isNull()
        batch.where(~bad).select(*names).write.mode("overwrite") \
             .parquet(batch_path(f"{out_root}/table", batch_id))
        batch.where(bad).select(F.coalesce(F.col(CORRUPT_COL), F.to_json(F.struct(*names)))
                                .alias("raw_record")) \
             .write.mode("overwrite").parquet(batch_path(f"{out_root}/quarantine", batch_id))
        batch.unpersist()

    run_available(stream, process, checkpoint)
    table = read_batches(spark, f"{out_root}/table", schema)
    quarantine = read_batches(spark, f"{out_root}/quarantine",
                              T.StructType([T.StructField("raw_record", T.StringType())]))
    empty = spark.createDataFrame([], schema)
    return (table.drop("batch") if table is not None else empty,
            quarantine.drop("batch") if quarantine is not None else
            spark.createDataFrame([], "raw_record string"))



# ------------------------------------------------------ ready-made jobs

def retrieval_qa_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Answer asked_questions as a stream, as retrieval_qa does in batch."""
    from ragloom.plans import jobs
    e, g = jobs.default_embedder(), jobs.default_chat()
    idx = jobs.notes_answer_index(spark, tables, e)
    root = new_work_dir(spark, "qa-stream")
    stream = stream_table(spark, tables, "asked_questions")

    def answer_batch(batch: DataFrame) -> DataFrame:
        return jobs.answer_from_notes(spark, batch.select("query_id", "question"), idx, e, g) \
                   .select("query_id", "question", "answer", "source_ids", "error")

    return answer_stream(spark, stream, answer_batch, f"{root}/answers", f"{root}/checkpoint")


def answer_requests_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Score serving_requests as a stream, as answer_requests does in batch."""
    from ragloom.plans import jobs
    from ragloom.plans.serving import score_requests
    e, g = jobs.default_embedder(), jobs.default_chat()
    idx = jobs.notes_answer_index(spark, tables, e)
    root = new_work_dir(spark, "requests-stream")
    stream = stream_table(spark, tables, "serving_requests")

    def answer_fn(texts: DataFrame) -> DataFrame:
        return jobs.answer_from_notes(spark, texts, idx, e, g, key="qkey")

    return answer_request_stream(spark, stream,
                                 lambda b: score_requests(spark, b, answer_fn),
                                 f"{root}/responses", f"{root}/checkpoint")


def index_sync_triggered(spark: SparkSession, tables: str) -> DataFrame:
    """Build the notes index, then apply note_changes to it as a stream."""
    from ragloom.plans import jobs
    root = new_work_dir(spark, "triggered-sync")
    stream = stream_table(spark, tables, "note_changes")
    initial = jobs.notes_dedupe_latest(spark, tables).select(
        "id", "investigation_notes", "resolution_notes")
    return sync_index_from_changes(spark, stream, root, jobs.default_embedder(),
                                   f"{root}/checkpoint", initial_notes=initial)
