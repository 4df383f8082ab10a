"""Repair ids and labels that differ only in case and outer spaces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.sources.locations import materialize

SPELLED_COLUMNS = ["order_id", "customer_id", "product_id", "carrier_id", "dest_region", "status"]
# A column's repairs are broadcast up to this number; beyond it they are joined by shuffling.
BROADCAST_REPAIRS = 100_000


def spelling_repairs(staging: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """column_name, stored_value, repaired_value and rows for every value with a more usual spelling.

    Spellings of one value are equal without outer spaces and in lower case.
    The one that most rows have wins; of equally frequent ones, the lowest by
    code points. All columns are counted in one pass.
    """
    columns = columns or SPELLED_COLUMNS
    counts = (staging.select(*columns).unpivot([], columns, "column_name", "stored_value").where("stored_value IS NOT NULL")
              .groupBy("column_name", "stored_value").agg(F.count(F.lit(1)).alias("rows")))
    value = F.lower(F.trim("stored_value"))
    same = Window.partitionBy(F.xxhash64("column_name", value), "column_name", value).orderBy(F.desc("rows"), "stored_value")
    return (counts.withColumn("repaired_value", F.first("stored_value").over(same)).where("stored_value <> repaired_value")
            .select("column_name", "stored_value", "repaired_value", "rows"))


def apply_repairs(staging: DataFrame, repairs: DataFrame, broadcast_repairs: int = BROADCAST_REPAIRS) -> DataFrame:
    """All rows with the repaired spellings; nothing else changes.

    repairs: as of `spelling_repairs`, stored. Where a column has too many to
    broadcast, they are joined by value, but rows with a frequent value are
    spread over all tasks, so that no task gets all rows of one customer.
    """
    source = staging
    sizes = {r.column_name: r["count"] for r in repairs.groupBy("column_name").count().collect()}
    names = staging.columns
    for column, size in sizes.items():
        known = repairs.where(F.col("column_name") == column).select(F.col("stored_value").alias("_stored"), F.col("repaired_value").alias("_repaired"))
        if size <= broadcast_repairs:
            joined = staging.join(F.broadcast(known), F.col(column) == F.col("_stored"), "left")
        else:
            joined = _join_spread(staging, known, column, source)
        staging = joined.withColumn(column, F.coalesce("_repaired", column)).select(*names)
    return staging


# Values at least this frequent have their repairs, at most as many, looked up apart.
_FREQUENT_SHARE = 10_000


def _join_spread(staging: DataFrame, known: DataFrame, column: str, source: DataFrame) -> DataFrame:
    """Left join by value in which frequent values of `source`, and NULL, are spread over all tasks."""
    values = source.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    total = max(source.count(), 1)
    frequent = materialize(values.where(F.col("_n") * _FREQUENT_SHARE >= total).where("_value IS NOT NULL")
                           .join(known, F.col("_value") == F.col("_stored"), "left").select("_value", F.col("_repaired").alias("_often")))
    marked = staging.join(F.broadcast(frequent.withColumn("_is_frequent", F.lit(True))), F.col(column) == F.col("_value"), "left")
    apart = F.coalesce("_is_frequent", F.col(column).isNull())
    # A key that no stored value has: those hold no NUL character followed by a row's hash.
    key = F.when(apart, F.concat(F.lit("\0"), F.xxhash64(*staging.columns).cast("string"))).otherwise(F.col(column))
    return (marked.withColumn("_key", key).join(known, F.col("_key") == F.col("_stored"), "left")
            .withColumn("_repaired", F.coalesce("_repaired", "_often")))
