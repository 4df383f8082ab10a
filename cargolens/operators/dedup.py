"""Keep one staging row per order.

Both rules are a top-1 per key. Spark plans `row_number() == 1` with a partial
group limit before the shuffle, so every input partition sends at most one
row per order; a hot or NULL order id cannot pile up in one task. NULL order
ids form one group, as in SQL grouping.

That trimming sorts all rows of an input partition, which spills to disk when
whole rows are kept. With `whole_rows`, only the rows of NULL and frequent
order ids are trimmed that way; the others are shuffled as they are and sorted
once, in the smaller partitions after the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keep_first(df: DataFrame, key: str, *order_cols) -> DataFrame:
    # The key's hash leads the partition spec: grouping is unchanged, and the
    # sort gets a numeric prefix, which ids with a long common prefix lack.
    w = Window.partitionBy(F.xxhash64(key), key).orderBy(*order_cols)
    return (df.withColumn("_keep_rank", F.row_number().over(w))
              .filter(F.col("_keep_rank") == 1)
              .drop("_keep_rank"))


# Share of all rows from which on an order id counts as frequent.
FREQUENT = 0.001


def _keep_first_whole(df: DataFrame, key: str, partitions: int | None, *order_cols) -> DataFrame:
    # Listed once, so that both halves agree on which ids are frequent; they are at most 1 / FREQUENT.
    often = [item for item in df.stat.freqItems([key], FREQUENT).first()[0] if item is not None]
    is_often = F.col(key).isNull() | F.col(key).isin(often)
    frequent, others = df.where(is_often), df.where(~is_often)
    dealt = others.repartition(partitions, key) if partitions else others.repartition(key)
    return _keep_first(dealt, key, *order_cols).unionByName(_keep_first(frequent, key, *order_cols))


def _keep(df: DataFrame, key: str, whole_rows: bool, partitions: int | None, *order_cols) -> DataFrame:
    return _keep_first_whole(df, key, partitions, *order_cols) if whole_rows else _keep_first(df, key, *order_cols)


def dedup_earliest(df: DataFrame, key: str = "order_id", whole_rows: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """The row with the earliest order date per order; ties go to the lowest ingest_seq."""
    return _keep(df, key, whole_rows, partitions, F.col("order_date").asc_nulls_last(), F.col("ingest_seq").asc())


def dedup_first_seen(df: DataFrame, key: str = "order_id", whole_rows: bool = False,
                     partitions: int | None = None) -> DataFrame:
    """The first row per order in input order (lowest ingest_seq)."""
    return _keep(df, key, whole_rows, partitions, F.col("ingest_seq").asc())
