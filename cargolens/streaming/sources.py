"""Streaming reads of the staging table."""

from pyspark.sql import DataFrame, SparkSession

from cargolens import schema
from cargolens.sources.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def staging_stream(spark: SparkSession, data_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Staging rows as a stream with the declared schema.

    A staging table stored as a folder of files is streamed file by file, in
    batches of at most `max_files_per_trigger` files; a table stored as one
    file is streamed from its folder, filtered to that file.
    """
    reader = spark.readStream.schema(schema.STAGING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, "shipment_staging")
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)
