"""The KPI views: carrier performance, regional bottlenecks, monthly sales and its YoY report.

Each is a partial aggregate on the executors, one shuffle on the grouping
keys and a final aggregate; rates are divided and rounded after the
aggregate, exactly.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.measures import delivered_count, is_late, is_on_time
from cargolens.functions.numeric import money_sum, round_money_ratio, round_ratio
from cargolens.operators.enrich import join_carrier


def carrier_kpis(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier name: volume, delivered, on-time and late counts, OTDR %, lead times, margin.

    On-time and late count rows of any status, so the rate can exceed 100.
    """
    joined = join_carrier(fact, carriers)
    agg = joined.groupBy("carrier_name").agg(
        F.count("order_id").alias("total_orders"),
        delivered_count().alias("delivered_orders"),
        F.count_if(is_on_time()).alias("on_time_orders"),
        F.count_if(is_late()).alias("late_orders"),
        F.sum("actual_days").alias("_actual_sum"), F.count("actual_days").alias("_actual_n"),
        F.sum("promised_days").alias("_promised_sum"), F.count("promised_days").alias("_promised_n"),
        money_sum("margin").alias("total_margin"),
    )
    return carrier_rates(agg)


def carrier_rates(agg: DataFrame) -> DataFrame:
    """The view's columns from each carrier name's counts and sums."""
    return agg.select(
        "carrier_name", "total_orders", "delivered_orders", "on_time_orders", "late_orders",
        round_ratio(F.col("on_time_orders"), F.col("delivered_orders"), factor=100).alias("otdr_pct"),
        round_ratio(F.col("_actual_sum"), F.col("_actual_n")).alias("avg_actual_days"),
        round_ratio(F.col("_promised_sum"), F.col("_promised_n")).alias("avg_promised_days"),
        "total_margin",
    )


def region_bottlenecks(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per destination region and carrier name: volume, mean lead time, delay %, freight cost.

    Sorted worst delay first (NULL last), then region and carrier name.
    """
    joined = join_carrier(fact, carriers)
    agg = joined.groupBy("dest_region", "carrier_name").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("actual_days").alias("_actual_sum"), F.count("actual_days").alias("_actual_n"),
        F.count_if(is_late()).alias("_late"),
        money_sum("shipping_cost").alias("total_shipping_cost"),
    )
    out = agg.select(
        "dest_region", "carrier_name", "total_orders",
        round_ratio(F.col("_actual_sum"), F.col("_actual_n")).alias("avg_actual_days"),
        round_ratio(F.col("_late"), F.col("total_orders"), factor=100).alias("delay_pct"),
        "total_shipping_cost",
    )
    return out.orderBy(F.col("delay_pct").desc_nulls_last(), F.col("dest_region").asc_nulls_last(),
                       F.col("carrier_name").asc_nulls_last())


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Per order year and month with orders: sales, margin and order count."""
    return fact.groupBy(F.year("order_date").cast("int").alias("year"),
                        F.month("order_date").cast("int").alias("month")).agg(
        money_sum("sales_amount").alias("total_sales"),
        money_sum("margin").alias("total_margin"),
        F.count("order_id").alias("total_orders"),
    )


def monthly_yoy(summary: DataFrame, lag_rows: int = 12) -> DataFrame:
    """Each month's sales beside the sales `lag_rows` rows earlier, growth %, margin; newest first.

    The lag is positional over months that have orders, not calendar-true.
    The window has no partition, but it runs over the monthly summary, one
    row per month, whose size does not grow with the data.
    """
    by_month = Window.orderBy("year", "month")
    lagged = summary.select(
        "year", "month", F.col("total_sales").alias("sales"),
        F.lag("total_sales", lag_rows).over(by_month).alias("prior_year_sales"),
        "total_margin")
    growth = round_money_ratio(F.col("sales") - F.col("prior_year_sales"),
                               F.col("prior_year_sales"), factor=100)
    return (lagged.select("year", "month", "sales", "prior_year_sales",
                          growth.alias("yoy_growth_pct"), "total_margin")
                  .orderBy(F.col("year").desc(), F.col("month").desc()))
