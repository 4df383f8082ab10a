"""A repeatable sample of rows that moves only hashes, never the rows' texts."""

from pyspark.sql import DataFrame, functions as F


def hashed_sample(rows: DataFrame, columns: list[str], size: int) -> DataFrame:
    """The rows whose hash of `columns` is among the `size` smallest; rows with equal columns come together."""
    spot = F.xxhash64(*columns)
    last = rows.select(spot.alias("spot")).orderBy("spot").limit(size).agg(F.max("spot")).first()[0]
    return rows.limit(0) if last is None else rows.where(spot <= last)
