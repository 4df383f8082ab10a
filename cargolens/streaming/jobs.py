"""Streaming jobs over the staging table.

All run with an `availableNow` trigger: they process everything that has
arrived, in as many micro-batches as the source offers, and stop. A
checkpoint under the session's checkpoint folder records committed batches,
so a stopped and restarted job resumes after the last one.

* `append_staging` uses Spark's file sink, whose commit log makes each batch
  appear exactly once.
* `first_seen_stream` and `merge_fact_stream` keep one row per order: the first
  by input order, or the earliest by order date. Each batch appends only the
  rows that beat what is kept so far, so it costs what the batch holds, and the
  outcome is the same whatever order the files come in. The least row of each
  order is taken when the table is read.
* Summaries of the fact are kept the same way: a batch appends what it adds to
  and takes from each group, and reading adds it all up.
* `export_day_counts` counts rows per export day with a lateness watermark.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens import schema
from cargolens.operators.clean import default_status, filter_valid, normalize_dates
from cargolens.operators.dedup import dedup_earliest, dedup_first_seen
from cargolens.operators.fact import FIRST_SEEN_COLUMNS, derive_order_columns, fact_from_kept
from cargolens.sources.locations import checkpoint_path, materialize, output_path
from cargolens.streaming.sources import staging_stream

STAGING_COLUMNS = schema.column_names(schema.STAGING)
# What facts need of a staging row, with typed dates, which take less room than text.
_KEPT = T.StructType([T.StructField(f.name, schema.FACT[f.name].dataType if f.name.endswith("_date") else f.dataType)
                      for f in schema.STAGING if f.name != "exported_at"])


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def append_staging(spark: SparkSession, data_dir: str, store: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every staging batch, unchanged and undeduplicated, to the table at `store`."""
    stream = staging_stream(spark, data_dir, max_files_per_trigger)
    _run(stream.writeStream.format("parquet").option("path", store).outputMode("append"), checkpoint)
    return spark.read.schema(schema.STAGING).parquet(store)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _append(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    # Dynamic overwrite replaces only this batch's partitions, so a batch
    # replayed after a failure rewrites its own rows and nothing else.
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch_id").parquet(path, compression="zstd"))


# Rows of kept orders lie in so many folders by their order id; a batch reads those of its own orders.
BUCKETS = 64
_PLACE = [T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())]


@dataclass(frozen=True)
class KeptRows:
    """A table that keeps one row per order, written as a log of ever better rows.

    least: keeps the best row per order id; takes whole_rows and partitions. rank:
    the columns that say which row is better, the lowest first. NULL order ids
    form one order.
    """

    path: str
    columns: T.StructType
    least: Callable[..., DataFrame]
    rank: tuple[str, ...]

    def _log(self, spark: SparkSession) -> DataFrame:
        if not _exists(spark, self.path):
            return spark.createDataFrame([], T.StructType(self.columns.fields + _PLACE))
        return spark.read.schema(T.StructType(self.columns.fields + _PLACE)).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        log = self._log(spark)
        rows, (first, last) = log.select(*self.columns.names), log.agg(F.min("batch_id"), F.max("batch_id")).first()
        # A batch holds an order once at most.
        return rows if first == last else self.least(rows, whole_rows=True)

    def merge(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add the batch's better rows; returns them with sign 1, and the rows they replace with sign -1."""
        spark, names = rows.sparkSession, self.columns.names
        # Spark deals rows to partitions by this hash too: with a multiple of BUCKETS, each task writes to one folder.
        bucket = F.pmod(F.hash("order_id"), F.lit(BUCKETS)).cast("int")
        if self._log(spark).where(F.col("batch_id") < batch_id).isEmpty():
            partitions = BUCKETS * -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // BUCKETS)
            _append(self.least(rows, whole_rows=True, partitions=partitions).select(*names, bucket.alias("bucket")), self.path, batch_id, "bucket")
            return self._log(spark).where(F.col("batch_id") == batch_id).select(*names, F.lit(1).alias("sign"))
        firsts = materialize(self.least(rows, whole_rows=True).select(*names, bucket.alias("bucket")))
        touched = [r.bucket for r in firsts.select("bucket").distinct().collect()]
        earlier = self._log(spark).where((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched))
        same = F.col("n.order_id").eqNullSafe(F.col("o.order_id"))
        before = self.least(earlier.alias("o").join(firsts.select("order_id").alias("n"), same, "left_semi").select(*names))
        rank = [F.struct(*[F.col(f"{side}.{c}") for c in self.rank]) for side in "no"]
        better = materialize(firsts.alias("n").join(before.withColumn("known", F.lit(True)).alias("o"), same, "left")
                             .where(F.col("o.known").isNull() | (rank[0] < rank[1]))
                             .select("n.*", F.when(F.col("o.known"), F.struct(*[F.col(f"o.{c}") for c in names])).alias("old")))
        _append(better.drop("old"), self.path, batch_id, "bucket")
        return better.select(*names, F.lit(1).alias("sign")).unionByName(
            better.where("old IS NOT NULL").select("old.*", F.lit(-1).alias("sign")))


def first_seen_stream(spark: SparkSession, data_dir: str, store: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each order's first staging row as it arrives, then the first-seen validity rule.

    First means the lowest ingest_seq: a file that comes late with a lower one
    replaces the row kept so far. Invalid rows are kept too, as an order whose
    first row is invalid stays lost.
    """
    seen = KeptRows(f"{store}/seen", _KEPT, dedup_first_seen, ("ingest_seq",))
    stream = staging_stream(spark, data_dir, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(lambda batch, batch_id: seen.merge(normalize_dates(batch), batch_id)), checkpoint)
    return derive_order_columns(filter_valid(seen.read(spark))).select(*FIRST_SEEN_COLUMNS)


@dataclass(frozen=True)
class Summary:
    """Sums over the fact that follow it row by row.

    by: grouping columns; values: SQL of a number per order row, summed up per
    group; finish: makes the summary of groups, their sums and `order_rows`.
    """

    by: dict[str, str]
    values: dict[str, str]
    finish: Callable[[DataFrame], DataFrame]

    def changes(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*[F.expr(e).alias(n) for n, e in self.by.items()]).agg(
            F.sum("sign").alias("order_rows"), *[F.sum(F.expr(f"sign * ({e})")).alias(n) for n, e in self.values.items()])

    def read(self, log: DataFrame) -> DataFrame:
        return self.finish(log.groupBy(*self.by).agg(*[F.sum(n).alias(n) for n in ("order_rows", *self.values)]).where("order_rows > 0"))


def merge_fact_stream(spark: SparkSession, data_dir: str, root: str, checkpoint: str,
                      summaries: dict[str, Summary] | None = None,
                      max_files_per_trigger: int | None = None, read_fact: bool = True) -> dict[str, DataFrame]:
    """Keep the earliest-route fact, and summaries of it, current while staging streams in.

    A valid row replaces an order's kept row if it has an earlier order date, or
    the same and a lower ingest_seq. Returns the fact, whose order sequences and
    moving averages are worked out when it is read, and each summary by its
    name, under which it is also published as a global temporary view after
    every batch. With read_fact false, the fact is kept current but not read.
    """
    kept, summaries = KeptRows(f"{root}/kept", _KEPT, dedup_earliest, ("order_date", "ingest_seq")), summaries or {}

    def current(session: SparkSession, name: str) -> DataFrame:
        summary = summaries[name].read(session.read.parquet(f"{root}/{name}"))
        summary.createOrReplaceGlobalTempView(name)
        return summary

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = derive_order_columns(default_status(kept.merge(filter_valid(normalize_dates(batch.select(*STAGING_COLUMNS))), batch_id)))
        for name, summary in summaries.items():
            _append(summary.changes(changes), f"{root}/{name}", batch_id)
            current(batch.sparkSession, name)
    stream = staging_stream(spark, data_dir, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    # A restart without new rows runs no batch, and the views of the last session are gone.
    fact = {"fact": fact_from_kept(kept.read(spark))} if read_fact else {}
    return fact | {name: current(spark, name) for name in summaries}


def export_day_counts(spark: SparkSession, data_dir: str, store: str, checkpoint: str,
                      lateness: str = "2 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per export day (event time `exported_at`), dropping rows later than the watermark.

    Windows are emitted once the watermark passes their end, so the newest
    days stay open until later data arrives.
    """
    stream = staging_stream(spark, data_dir, max_files_per_trigger)
    counts = (stream.withWatermark("exported_at", lateness)
                    .groupBy(F.window("exported_at", "1 day"))
                    .agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.col("window.start").alias("window_start"),
                            F.col("window.end").alias("window_end"), "rows"))
    _run(counts.writeStream.format("parquet").option("path", store).outputMode("append"), checkpoint)
    return spark.read.schema(counts.schema).parquet(store)


def job_locations(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    """Output folder and checkpoint folder of a streaming job over `data_dir`."""
    return output_path(spark, data_dir, f"stream_{job}"), checkpoint_path(spark, data_dir, job)
