"""PDF folder jobs: listing, page counts, page texts and document rows.

The input is a directory listing with file bytes, as Spark's ``binaryFile``
reader returns it (path, modification_time, length, content), one row per path.
Each file is opened once, which lists its pages; the pages become rows of their
own, spread over all tasks to have their texts decoded, and are put together
again. So a manual of thousands of pages is not the work of one task. The result
feeds the page count, the page rows and the document rows alike. An unreadable
file becomes an error row and never stops the others.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ragloom.session import ship_package, spread
from ragloom.sources.pdf_reader import page_contents, page_text

def read_folder(spark: SparkSession, path: str, glob: str | None = "*.[pP][dD][fF]",
                recursive: bool = True) -> DataFrame:
    """A folder of files as (path, modification_time, length, content).

    Spark's binary-file reader skips zero-byte files; those are not listed.
    """
    r = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.load(path)


def list_scheme(listing: DataFrame, scheme: str = "dbfs:") -> DataFrame:
    """Paths of one URI scheme (exact, case-sensitive prefix), prefix removed."""
    p = F.col("path")
    return (listing.select("path")
                   .where(p.startswith(scheme))
                   .select(F.expr(f"substring(path, {len(scheme) + 1})").alias("path")))


def is_pdf_path(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.lower(p).endswith(".pdf")


def read_column(content: Column | str, read: Callable[[bytes], list], page_type: str = "string") -> Column:
    """struct<pages array<page_type>, error string>: what ``read`` makes of each
    file's bytes, or why it failed."""

    @F.pandas_udf(f"pages array<{page_type}>, error string")
    def _read(files: pd.Series) -> pd.DataFrame:
        pages, errors = [], []
        for data in files:
            try:
                pages.append(list(read(data)))
                errors.append(None)
            except Exception as e:  # whatever is wrong with one file stays with that file
                pages.append(None)
                errors.append(f"{type(e).__name__}: {e}")
        return pd.DataFrame({"pages": pages, "error": errors})

    return _read(F.col(content) if isinstance(content, str) else content)


@F.pandas_udf(StringType())
def _page_texts(contents: pd.Series) -> pd.Series:
    return contents.map(lambda c: None if c is None else page_text(c))


def parse_files(listing: DataFrame, extractor: Callable[[bytes], list[str]] | None = None) -> DataFrame:
    """(path, pages, error) for every listed ``.pdf`` entry, parsed once.

    ``extractor`` maps a file's bytes to its page texts, or raises; by default
    files are read by ``pdf_reader``, page by page.
    """
    ship_package(listing.sparkSession)
    files = listing.where(is_pdf_path("path"))
    if extractor:
        return files.select("path", read_column("content", extractor).alias("p")).select("path", "p.pages", "p.error")
    opened = files.select("path", read_column("content", page_contents, "binary").alias("p"))
    pages = spread(opened.select("path", "p.error", F.posexplode_outer("p.pages").alias("no", "page")), listing.sparkSession)
    in_order = F.sort_array(F.collect_list(F.when(F.col("no").isNotNull(), F.struct("no", "text"))))
    return pages.select("path", "error", "no", _page_texts("page").alias("text")) \
        .groupBy("path").agg(F.max("error").alias("error"), F.transform(in_order, lambda p: p["text"]).alias("pages")) \
        .select("path", F.when(F.col("error").isNull(), F.col("pages")).alias("pages"), "error")


def page_counts(parsed: DataFrame) -> DataFrame:
    """(path, number_of_pages, error); the count is null for unreadable files."""
    n = F.when(F.col("pages").isNotNull(), F.size("pages")).cast("bigint")
    return parsed.select("path", n.alias("number_of_pages"), "error")


def page_rows(parsed: DataFrame) -> DataFrame:
    """(path, page_no from 1, text) for every page of every readable file."""
    return (parsed.where(F.col("pages").isNotNull())
                  .select("path", F.posexplode("pages").alias("pos", "text"))
                  .select("path", (F.col("pos") + 1).cast("int").alias("page_no"), "text"))


def documents(parsed: DataFrame, scheme: str = "dbfs:") -> DataFrame:
    """One row per file of ``scheme``: file_path, number_of_pages, content, error."""
    return (parsed.where(F.col("path").startswith(scheme))
                  .select(F.expr(f"substring(path, {len(scheme) + 1})").alias("file_path"),
                          F.when(F.col("pages").isNotNull(), F.size("pages"))
                           .cast("bigint").alias("number_of_pages"),
                          F.col("pages").alias("content"), "error"))
