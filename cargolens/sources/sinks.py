"""Table sinks: whole tables that replace earlier ones, partition replacement, CSV export.

The folder of a table always holds its newest contents alone, for any reader.
Each write first goes to a version folder beside it, which is never changed
afterwards: results of earlier runs keep reading their own version, and a
failed write leaves the table as it was.
"""

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def versions_of(path: str) -> str:
    """The folder that holds all versions of the table at `path`."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_versions/{name}"


def _move_into_place(spark: SparkSession, new: str, path: str, stamp: int) -> None:
    jvm = spark.sparkContext._jvm
    folder, old, moved = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{versions_of(path)}/_replaced-{stamp}", new))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(folder) and not fs.rename(folder, old) or not fs.rename(moved, folder):
        raise OSError(f"could not replace {path}")


def replace_table(df: DataFrame, path: str, write: Callable[[DataFrame, str], None], read: Callable[[str], DataFrame],
                  write_version: Callable[[DataFrame, str], None] | None = None) -> str:
    """Write `df` as a new version and make `path` a copy of it; returns the version's folder.

    What `path` held before is moved beside the versions. Nothing is deleted.
    write_version: writes the version, if it is to be stored in a smaller form than the table.
    """
    stamp = time.time_ns()
    version, copy = f"{versions_of(path)}/v={stamp}", f"{versions_of(path)}/_copy-{stamp}"
    (write_version or write)(df, version)
    write(read(version), copy)
    _move_into_place(df.sparkSession, copy, path, stamp)
    return version


def _write_parquet(df: DataFrame, folder: str) -> None:
    df.write.mode("error").parquet(folder, compression="zstd")


def write_table(df: DataFrame, path: str) -> str:
    """Replace the Parquet table at `path` by `df`; returns the folder of the written version."""
    return replace_table(df, path, _write_parquet, df.sparkSession.read.schema(df.schema).parquet)


def write_table_once(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at `path` by `df` without a version: for tables that are only read by their path."""
    stamp = time.time_ns()
    new = f"{versions_of(path)}/_new-{stamp}"
    _write_parquet(df, new)
    _move_into_place(df.sparkSession, new, path, stamp)


def latest_version(spark: SparkSession, versions: str) -> int | None:
    """The newest complete version in a folder of versions; None if there is none."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(versions)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    found = [s.getPath() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith("v=")]
    return max((int(p.getName()[2:]) for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))), default=None)


def read_current(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete version of a table; later writes to the table leave the result as it is."""
    version = latest_version(spark, versions_of(table))
    if version is None:
        raise FileNotFoundError(f"no complete version of {table}")
    return read_written(spark, f"{versions_of(table)}/v={version}", schema)


def read_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> str:
    """Write `df` partitioned by `partition_cols`, replacing only the partitions it contains."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path, compression="zstd"))
    return path


# Marker written for NULL, so that NULL and empty text stay distinct: Spark
# reads any field equal to the NULL marker as NULL, quoted or not.
CSV_NULL = "\\N"

# CSV options that keep values exactly: no whitespace trimming, NULL written
# as the marker and empty text as a quoted empty string.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
}


# How text writes a backslash and line breaks, so that a row stays on one line
# and no text equals the NULL marker. Read back in reverse order.
_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def _replace_in_text(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    def replaced(name: str) -> Column:
        text = F.col(name)
        for old, new in pairs:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text.alias(name)
    return df.select(*[replaced(name) if kind == "string" else name for name, kind in df.dtypes])


def write_csv(df: DataFrame, path: str) -> str:
    """Replace the UTF-8 comma-separated files at `path`, each with a header line; returns the folder of the written version.

    NULL is written as `\\N`; in text, a backslash becomes `\\s` and line breaks `\\n` and `\\r`.
    The files at `path` are plain text, those of the version are the same text compressed.
    """
    def write(rows: DataFrame, folder: str, compression: str = "none") -> None:
        _replace_in_text(rows, _ESCAPES).write.mode("error").options(**_CSV_OPTIONS).csv(folder, compression=compression)
    return replace_table(df, path, write, lambda folder: read_csv(df.sparkSession, folder, df.schema),
                         lambda rows, folder: write(rows, folder, "gzip"))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv` back with a declared schema."""
    opts = dict(_CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["mode"] = "FAILFAST"
    stored = spark.read.schema(schema).options(**opts).csv(path)
    return _replace_in_text(stored, [(new, old) for old, new in reversed(_ESCAPES)])
