"""Spark session, shared work folders and small file-system helpers.

Jobs that write intermediate tables (indexes, chunk tables, stream
checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a fresh temporary folder, so tests and laptops work unconfigured.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Notes and chunk texts run to tens of kilobytes; smaller Parquet read
    # batches keep a task's column buffers small.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def get_spark(app: str = "ragloom", master: str | None = None,
              conf: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per application.

    Local-mode workers import it from the driver's working folder. For
    other masters the package is zipped in memory, written under the
    shared work folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    dest = f"{new_work_dir(spark, 'package')}/ragloom.zip"
    fs, path = _fs(spark, dest)
    out = fs.create(path)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(dest)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a
    new temporary folder, which is then set as the checkpoint folder; a
    cluster session without it is an error, because a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="ragloom-work-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file that appears under its name only when complete."""
    fs, p = _fs(spark, path)
    part = _fs(spark, f"{path}.{uuid.uuid4().hex[:12]}.part")[1]
    out = fs.create(part)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.rename(part, p):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rows dealt round-robin over at least the cluster's parallelism.

    Used before a Python model call that follows a shuffle: adaptive
    execution merges small shuffle outputs into few partitions, which would
    leave most cores idle during the expensive step. The row count is
    unchanged and no key decides the placement, so a hot value cannot
    skew it.
    """
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return df.repartition(n)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the work root and read it back.

    Cuts lineage (so model calls are not repeated by later actions) in a
    way that survives executor loss, unlike a local checkpoint.
    """
    path = new_work_dir(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
