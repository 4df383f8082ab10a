"""Where jobs write their tables and keep streaming checkpoints.

Written tables go under an output root: the session setting
`cargolens.output.dir` if present, else a `cargolens` folder in the session's
warehouse directory. Checkpoints go under the cluster's `spark.checkpoint.dir`
when the session names one. Both are shared storage on a cluster. Each data
folder gets its own sub-folder, so runs over different inputs never mix.
"""

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.cargolens.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def output_root(spark: SparkSession) -> str:
    root = _conf(spark, OUTPUT_DIR_CONF)
    if root is None:
        root = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = root.rstrip("/") + "/cargolens"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if root is None:
        if not spark.sparkContext.master.startswith("local") and _conf(spark, OUTPUT_DIR_CONF) is None:
            raise RuntimeError("Intermediate tables need a folder that all executors share: set spark.checkpoint.dir")
        root = output_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """Short stable name of an input folder: its base name and a hash of its path."""
    norm = os.path.normpath(os.path.abspath(data_dir)) if "://" not in data_dir else data_dir.rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm.rstrip("/")) or "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def output_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{output_root(spark)}/{dataset_tag(data_dir)}/{table}"


def checkpoint_path(spark: SparkSession, data_dir: str, job: str) -> str:
    """Checkpoint folder of a streaming job that writes under this session's output root.

    A checkpoint records which input batches reached the job's output, so it
    is keyed by that output as well as by the input: a session writing
    elsewhere starts its own checkpoint instead of resuming one whose output
    it cannot see.
    """
    sink = hashlib.sha1(output_root(spark).encode("utf-8")).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/cargolens/{dataset_tag(data_dir)}/{sink}/{job}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once as a Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage: later branches read the written table instead of
    recomputing the plan, and a lost executor re-reads files rather than
    re-running upstream shuffles. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cargolens/tables/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
