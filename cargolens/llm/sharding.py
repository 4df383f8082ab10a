"""Extendible hashing: shards of documents that all fit a byte limit.

A shard is a prefix of the bits of a document's hash. Starting from one
bucket, only buckets over the limit are split on one more bit. Each pass over
the hashes sums bytes for the next BITS bits of the buckets that are still too
large, so a few passes settle any number of shards; the directory stays a table.

Rows with equal doc_ids share a hash and cannot be parted: such a group, or a
single long document, may exceed the limit and is then a shard without other
hashes. A NULL doc_id hashes by its text. A NULL text has no bytes.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cargolens.sources.locations import checkpoint_root, materialize

LIMIT_BYTES = 64_000_000
BITS = 12


def _prefix(depth: int | Column) -> Column:
    """The first `depth` bits of the hash; the empty text at depth 0."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.lit(depth))


def directory(sizes: DataFrame, limit: int = LIMIT_BYTES) -> list[tuple[int, DataFrame]]:
    """For each pass, its depth and a table from prefixes of that depth to their shards.

    sizes: hash and bytes of each document. Prefixes whose shard a later pass
    settles have a NULL shard.
    """
    levels, depth, left = [], 0, sizes
    while depth < 64:
        low, depth = depth, min(64, depth + BITS)
        cells = left.groupBy(_prefix(depth).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        above = (cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(depth))))
                 .groupBy(F.expr("substring(cell, 1, depth)").alias("shard"), "depth")
                 .agg(F.sum("bytes").alias("total"), F.min("low").alias("first"), F.max("high").alias("last"))
                 .where((F.col("total") <= limit) | (F.col("first") == F.col("last"))))
        fits = (cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(depth))))
                .select("cell", "depth", F.expr("substring(cell, 1, depth)").alias("shard"))
                .join(above, ["shard", "depth"], "left")
                .groupBy("cell").agg(F.min(F.when(F.col("total").isNotNull(), F.struct("depth", "shard"))).alias("best"))
                .select("cell", F.col("best.shard").alias("shard")))
        found = materialize(fits)
        levels.append((depth, found))
        if found.where("shard IS NULL").isEmpty():
            break
        left = left.join(found.where("shard IS NULL"), _prefix(depth) == F.col("cell"), "left_semi")
    return levels


def assign_shards(docs: DataFrame, limit: int = LIMIT_BYTES) -> DataFrame:
    """The documents with their shard (a string of bits) and bytes."""
    keyed = docs.withColumns({"hash": F.xxhash64(F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))),
                              "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")})
    sizes = materialize(keyed.select("hash", F.col("n_bytes").alias("bytes")))
    placed = keyed.withColumn("shard", F.lit(None).cast("string"))
    for depth, found in directory(sizes, limit):
        table = found.select(F.col("cell"), F.col("shard").alias("found"))
        placed = (placed.join(table, _prefix(depth) == F.col("cell"), "left")
                  .withColumn("shard", F.coalesce("shard", "found")).drop("cell", "found"))
    return placed.drop("hash")


def write_shards(docs: DataFrame, folder: str, limit: int = LIMIT_BYTES) -> DataFrame:
    """Write the documents to one sub-folder a shard, named by its bits, and read them back."""
    shards = assign_shards(docs, limit).withColumn("shard", F.concat(F.lit("b"), "shard"))
    shards.repartition("shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(shards.schema).parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard every document of the folder's `documents`: its shard and bytes, read from the written shards."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    folder = f"{checkpoint_root(spark)}/cargolens/shards/{uuid.uuid4().hex}"
    return write_shards(docs, folder).select("doc_id", "shard", "n_bytes")
