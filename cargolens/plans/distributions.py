"""Delivery-day distributions and customer activity, exact and approximate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators.distribution import (approx_distinct, approx_quantiles, exact_quantiles,
                                              heavy_hitters)
from cargolens.plans.facts import base_fact
from cargolens.plans.sqlparts import with_fact


def delivery_days_median_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of delivery days per carrier (occurring values)."""
    out = exact_quantiles(base_fact(spark, data_dir), ["carrier_id"], "actual_days",
                          {"p50_days": (1, 2), "p90_days": (9, 10)})
    return out.select("carrier_id", F.col("n").cast("long"), F.col("p50_days").cast("int"),
                      F.col("p90_days").cast("int"))


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of delivery days per carrier."""
    out = approx_quantiles(base_fact(spark, data_dir), ["carrier_id"], "actual_days",
                           {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99})
    return out.select("carrier_id", "n", *[F.col(c).cast("int") for c in
                                           ("p50_days", "p90_days", "p99_days")])


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct buying customers per order month."""
    f = base_fact(spark, data_dir).withColumns({"year": F.year("order_date").cast("int"),
                                           "month": F.month("order_date").cast("int")})
    return approx_distinct(f, ["year", "month"], "customer_id") \
        .withColumnRenamed("approx_distinct", "approx_customers")


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that each place at least 1% of all orders, with their order counts."""
    return heavy_hitters(base_fact(spark, data_dir), "customer_id", 0.01)


DELIVERY_DAYS_MEDIAN_BY_CARRIER_SQL = with_fact("""
, vals AS (SELECT carrier_id, actual_days FROM fact WHERE actual_days IS NOT NULL),
ranked AS (
  SELECT carrier_id, actual_days,
         row_number() OVER (PARTITION BY carrier_id ORDER BY actual_days) AS r,
         count(*) OVER (PARTITION BY carrier_id) AS n
  FROM vals
)
SELECT carrier_id, n,
       CAST(min(actual_days) FILTER (WHERE 2 * r >= n) AS INTEGER) AS p50_days,
       CAST(min(actual_days) FILTER (WHERE 10 * r >= 9 * n) AS INTEGER) AS p90_days
FROM ranked GROUP BY carrier_id, n
""")
