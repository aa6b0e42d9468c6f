"""PDF manuals to a chunk table and a vector index.

Files are parsed once into a documents table (one row per file, with an
error column for unreadable files); readable documents are packed and
split into chunks keyed by (file_path, chunk_no); the index embeds only
chunk texts it does not already hold, so unchanged files cost no model
calls on a refresh and removed or changed files drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.chunking import chunk_id, chunk_pages
from ragloom.operators.index import IndexStore, sync_index
from ragloom.operators.segments import SegmentedTable
from ragloom.session import materialize
from ragloom.sources.pdf import documents, is_pdf_path, parse_files

CHUNK_COLS = ["chunk_id", "file_path", "number_of_pages", "chunk_no",
              "chunk_exploded", "first_page", "last_page"]
INDEX_COLS = ["chunk_id", "file_path", "chunk_no", "chunk_exploded",
              "embedder_id", "vector"]


def pdf_documents(listing: DataFrame, scheme: str = "dbfs:") -> DataFrame:
    """(file_path, number_of_pages, content, error) per ``.pdf`` entry of
    ``scheme``; the scheme filter runs before any file is parsed."""
    return documents(parse_files(listing.where(F.col("path").startswith(scheme))), scheme)


def refresh_documents(spark: SparkSession, listing: DataFrame, root: str, scheme: str = "dbfs:",
                      extractor=None) -> DataFrame:
    """``pdf_documents`` of a folder, parsing only what changed since the last run.

    Page texts and errors are kept under ``root`` with each file's length and
    modification time. The column ``state`` says whether a file is new, changed
    or unchanged; only the first two are read. Files that are gone are dropped.
    ``extractor`` maps a file's bytes to its page texts, or raises.
    """
    listing = listing.where(F.col("path").startswith(scheme) & is_pdf_path("path"))
    version = ["length", "modification_time"]
    store = SegmentedTable(spark, root, ["path"])
    if not store.exists():
        empty = listing.select("path", *version, F.lit(None).cast("array<string>").alias("pages"),
                               F.lit(None).cast("string").alias("error")).limit(0)
        store.replace(empty, {})
    kept = store.read().select("path", *[F.col(c).alias(f"_{c}") for c in version], F.lit(True).alias("_known"))
    same = F.col("length").eqNullSafe(F.col("_length")) & F.col("modification_time").eqNullSafe(F.col("_modification_time"))
    state = F.when(F.col("_known").isNull(), "new").when(same, "unchanged").otherwise("changed")
    # Written first: Spark then knows how few files changed, and can pick them
    # out without shuffling the bytes of all.
    states = materialize(listing.select("path", *version).join(kept, "path", "left")
                         .select("path", *version, state.alias("state")), spark, "file-states")
    due = materialize(states.where(F.col("state") != "unchanged").drop("state"), spark, "changed-files")
    parsed = parse_files(listing.select("path", "content").join(due, "path", "left_semi"), extractor)
    store.update(parsed.join(due, "path").select("path", *version, "pages", "error"),
                 gone=kept.select("path").join(states, "path", "left_anti"))
    found = documents(store.read(), scheme)
    return found.join(states.select(F.expr(f"substring(path, {len(scheme) + 1})").alias("file_path"), "state"), "file_path")


def document_chunks(docs: DataFrame) -> DataFrame:
    """Packed page chunks of readable documents, keyed by chunk_id."""
    ok = docs.where(F.col("error").isNull() & F.col("content").isNotNull())
    rows = chunk_pages(ok, keep=["file_path", "number_of_pages"])
    return rows.withColumn("chunk_id", chunk_id("file_path", "chunk_no")).select(*CHUNK_COLS)


def write_pdf_chunks(spark: SparkSession, listing: DataFrame, root: str,
                     scheme: str = "dbfs:") -> tuple[DataFrame, DataFrame]:
    """Write documents, quarantine and chunk tables under ``root``.

    Returns (chunk table, quarantine of unreadable files).
    """
    pdf_documents(listing, scheme).write.mode("overwrite").parquet(f"{root}/documents")
    docs = spark.read.parquet(f"{root}/documents")
    docs.where(F.col("error").isNotNull()).select("file_path", "error") \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    document_chunks(docs).write.mode("overwrite").parquet(f"{root}/chunks")
    return spark.read.parquet(f"{root}/chunks"), spark.read.parquet(f"{root}/quarantine")


def refresh_pdf_index(spark: SparkSession, listing: DataFrame, embedder, root: str,
                      scheme: str = "dbfs:") -> DataFrame:
    """Create or bring level the PDF chunk index under ``root``."""
    chunks, _ = write_pdf_chunks(spark, listing, root, scheme)
    store = IndexStore(spark, f"{root}/index")
    return sync_index(spark, store, chunks, embedder, INDEX_COLS, key=["file_path", "chunk_no"])
