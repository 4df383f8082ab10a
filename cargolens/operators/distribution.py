"""Distributions of delivery days and customer activity: exact and approximate.

Exact quantiles count rows per (group, value) first; the cumulative window
then runs over distinct values, which are few, not over orders. Approximate
forms use Spark's sketches (GK quantile summaries, HyperLogLog++), which
merge partial states and never gather a group's rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.measures import count_rows
from cargolens.sources.locations import materialize


def exact_quantiles(df: DataFrame, by: list[str], value: str,
                    quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Per group, n non-NULL values and, for each named quantile q = num/den, the smallest
    occurring value v with at least q of the values <= v.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(count_rows().alias("_k"))
    w_cum = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*by)
    cum = counts.select(*by, value, F.sum("_k").over(w_cum).alias("_cum"),
                        F.sum("_k").over(w_all).alias("n"))
    aggs = [F.min(F.when(F.col("_cum") * den >= F.col("n") * num, F.col(value))).alias(name)
            for name, (num, den) in quantiles.items()]
    return cum.groupBy(*by).agg(F.first("n").alias("n"), *aggs)


def approx_quantiles(df: DataFrame, by: list[str], value: str, quantiles: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group, exact n and approximate quantiles that are occurring values.

    The rank error is at most n / accuracy.
    """
    names = list(quantiles)
    probs = [quantiles[n] for n in names]
    agg = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        count_rows().alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, by: list[str], value: str, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct non-NULL values per group (HyperLogLog++)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).cast("double")
                               .alias("approx_distinct"))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least `min_share` of all rows, with their row counts.

    Counts come from a hash aggregate with map-side combine, so a key holding
    a third of the rows is summed per partition before the shuffle; the
    total is taken from the stored counts.
    """
    per_key = materialize(df.groupBy(key).agg(count_rows().alias("est_orders")))
    total = per_key.select(F.sum("est_orders")).scalar()
    return per_key.filter(F.col(key).isNotNull()).filter(F.col("est_orders") >= F.lit(min_share) * total)
