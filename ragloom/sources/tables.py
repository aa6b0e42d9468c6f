"""Tables and files: Parquet tables by name, CSV folders, catalog tables.

CSV is read under a declared schema with RFC 4180 quoting (embedded quotes
doubled, quoted fields may hold commas, CR and LF). An unquoted empty field
reads as null and a quoted empty field as the empty string. Records that
do not fit the schema go to a quarantine with their raw text instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.session import ship_package

CORRUPT_COL = "_corrupt_record"
# A null marker that cannot occur in text, so that only an unquoted empty
# field reads as null and a quoted empty field keeps the empty string.
_NULL_MARKER = "\u0000"
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

NOTES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("investigation_notes", T.StringType()),
    T.StructField("resolution_notes", T.StringType()),
    T.StructField("asset_tag", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("work_order", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``.

    Also makes sure the executors can import this package.
    """
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Reader options for CSV exports: header row, CRLF record ends, RFC 4180
# quoting, records that span lines, ISO 8601 timestamps, raw text kept for
# bad records. Naming CRLF as the record end keeps CR, LF and CRLF inside
# quoted values exactly as written (otherwise they are normalised to LF).
CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\r\n",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "timestampFormat": ISO_TIMESTAMP,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COL,
    "encoding": "UTF-8",
}


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COL, T.StringType())])


def csv_reader(spark: SparkSession, schema: T.StructType, quarantine: bool = False):
    """A CSV reader with header, doubled-quote escaping and multi-line fields."""
    return spark.read.schema(with_corrupt_column(schema) if quarantine else schema) \
        .options(**CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of every CSV file under ``path`` (types from ``schema``)."""
    return csv_reader(spark, schema).load(path, format="csv")


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType,
                     required: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of a CSV folder under a declared schema.

    A record goes to the quarantine, with its raw text, when it does not
    parse or when a ``required`` column (one that can never be null in a
    good record) comes out null.
    """
    raw = csv_reader(spark, schema, quarantine=True).load(path, format="csv")
    bad = F.col(CORRUPT_COL).isNotNull()
    for c in required or []:
        bad = bad | F.col(c).isNull()
    names = [f.name for f in schema.fields]
    rows = raw.where(~bad).select(*names)
    quarantined = raw.where(bad).select(
        F.coalesce(F.col(CORRUPT_COL), F.to_json(F.struct(*names))).alias("raw_record"))
    return rows, quarantined


def create_table(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` as a new catalog table and return it read back by name.

    Fails, leaving the existing table untouched, if ``name`` exists.
    """
    df.write.mode("errorifexists").saveAsTable(name)
    return df.sparkSession.read.table(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored table by its (qualified) name."""
    return spark.read.table(name)


def evolve_to(old_schema: T.StructType, new: DataFrame) -> DataFrame:
    """``new`` rows in a merged schema: old columns first, in old order and
    old types, then columns only in ``new``; old-only columns are null.

    Raises if a shared column cannot be cast to its old type.
    """
    new_types = {f.name: f.dataType for f in new.schema.fields}
    cols = []
    for f in old_schema.fields:
        if f.name in new_types:
            if not _castable(new_types[f.name], f.dataType):
                raise TypeError(f"column {f.name}: cannot store {new_types[f.name].simpleString()}"
                                f" as {f.dataType.simpleString()}")
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    old_names = {f.name for f in old_schema.fields}
    cols += [F.col(f.name) for f in new.schema.fields if f.name not in old_names]
    return new.select(*cols)


def _castable(src: T.DataType, dst: T.DataType) -> bool:
    """Whether values of ``src`` can be kept as ``dst`` without loss of kind."""
    if src == dst:
        return True
    num = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
           T.DoubleType, T.DecimalType)
    if isinstance(src, num) and isinstance(dst, num):
        return True
    if isinstance(src, T.NullType):
        return True
    if isinstance(dst, T.StringType) and not isinstance(
            src, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        return True
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return _castable(src.elementType, dst.elementType)
    if isinstance(src, (T.DateType, T.TimestampType)) and \
            isinstance(dst, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return True
    return False


def overwrite_evolve(spark: SparkSession, name: str, new: DataFrame,
                     staging_path: str) -> DataFrame:
    """Replace all rows of table ``name`` by ``new``, merging the schemas.

    The aligned rows are first written to ``staging_path``, so any cast
    failure surfaces before the table is touched; then the table is
    overwritten from the staged copy. Returns the table read back.
    """
    old_schema = spark.read.table(name).schema
    aligned = evolve_to(old_schema, new)
    aligned.write.mode("error").parquet(staging_path)
    spark.read.parquet(staging_path).write.mode("overwrite") \
        .option("mergeSchema", "true").saveAsTable(name)
    return spark.read.table(name)


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, table: str,
               quarantine_path: str, required: list[str] | None = None,
               overwrite: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load a CSV export folder into a new catalog table under ``schema``.

    Records that do not parse, or miss a ``required`` value, go to a
    Parquet quarantine at ``quarantine_path`` with their raw text. Writing
    to an existing table name fails and leaves it unchanged unless
    ``overwrite`` is set. Returns (table, quarantine) read back.
    """
    if not overwrite and spark.catalog.tableExists(table):
        raise ValueError(f"table {table} already exists")
    rows, bad = read_csv_checked(spark, path, schema, required)
    bad.write.mode("overwrite").parquet(quarantine_path)
    rows.write.mode("overwrite" if overwrite else "errorifexists").saveAsTable(table)
    return spark.read.table(table), spark.read.parquet(quarantine_path)


def fresh_table_name(spark: SparkSession, stem: str, database: str = "ragloom_work") -> str:
    """A new qualified table name in a work database under the work folder."""
    from ragloom.session import new_work_dir
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
              f"LOCATION '{new_work_dir(spark, 'warehouse')}'")
    suffix = new_work_dir(spark, "t").rsplit("-", 1)[-1]
    return f"{database}.{stem}_{suffix}"
