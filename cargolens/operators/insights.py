"""Business analyses over the order fact: shares, targets, scorecards, rankings, cohorts.

Each is an aggregate with map-side combine on its grouping keys. A total
over the whole fact is a scalar subquery, or, where the aggregate has only
a few rows (one per region), a window over those aggregated rows.
Top-k lists keep the limit that is their feature and rank with a group
limit that Spark applies before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens import labels
from cargolens.functions.dates import calendar_attributes
from cargolens.functions.measures import (count_rows, delivered_count, delivered_on_time_count,
                                          is_delivered, is_late, is_on_time, late_count)
from cargolens.functions.numeric import div0, mean_or_null, money_sum
from cargolens.operators.dims import in_calendar
from cargolens.sources.locations import materialize

OTDR_TARGET = 0.90


def _otdr() -> F.Column:
    return div0(delivered_on_time_count(), delivered_count())


def delay_share(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each group's late orders (any status) and its share of all late orders.

    The total is a window over the aggregated rows, one per group value, so
    the fact is aggregated once.
    """
    by = by or ["dest_region"]
    per = fact.groupBy(*by).agg(late_count().alias("late_orders"))
    total = F.sum("late_orders").over(Window.partitionBy())
    return per.withColumn("late_share", div0(F.col("late_orders"), total))


def sla_target_gap(fact: DataFrame, by: list[str] | None = None,
                   target: float = OTDR_TARGET) -> DataFrame:
    """On-time delivery ratio per group against a target, the gap and a breach flag."""
    by = by or ["carrier_id"]
    agg = fact.groupBy(*by).agg(delivered_count().alias("delivered_orders"),
                                delivered_on_time_count().alias("on_time_orders"))
    otdr = div0(F.col("on_time_orders"), F.col("delivered_orders"))
    return agg.select(*by, "delivered_orders", "on_time_orders", otdr.alias("otdr_ratio"),
                      (otdr - F.lit(target)).alias("gap"), (otdr < F.lit(target)).alias("breach"))


def category_profitability(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Mean freight, sales, margin and margin ratio per category and subcategory; summed up per product before the join."""
    per = fact.groupBy("product_id").agg(
        F.sum("shipping_cost").alias("_freight"), F.count("shipping_cost").alias("_freight_n"),
        money_sum("sales_amount").alias("total_sales"), money_sum("margin").alias("operating_margin"))
    agg = (per.join(products.select("product_id", "category", "subcategory"), "product_id", "left").groupBy("category", "subcategory")
           .agg(*[F.sum(c).alias(c) for c in ("_freight", "_freight_n", "total_sales", "operating_margin")]))
    return agg.select("category", "subcategory",
                      mean_or_null(F.col("_freight"), F.col("_freight_n")).alias("avg_shipping_cost"),
                      "total_sales", "operating_margin",
                      div0(F.col("operating_margin"), F.col("total_sales")).alias("margin_ratio"))


def reallocation_impact(fact: DataFrame, region: str = "Costa Norte", src: str = "TRP-01",
                        dst: str = "TRP-02", share: float = 0.20) -> DataFrame:
    """Overall on-time ratio if `share` of src's deliveries into `region` had dst's ratio there.

    One aggregate pass computes all counts.
    """
    in_region = F.col("dest_region") == F.lit(region)
    lane_src = in_region & (F.col("carrier_id") == F.lit(src))
    lane_dst = in_region & (F.col("carrier_id") == F.lit(dst))
    on_time = is_delivered() & is_on_time()
    agg = fact.agg(
        F.count_if(is_delivered()).alias("all_delivered"), F.count_if(on_time).alias("all_on_time"),
        F.count_if(lane_src & is_delivered()).alias("src_delivered"),
        F.count_if(lane_src & on_time).alias("src_on_time"),
        F.count_if(lane_dst & is_delivered()).alias("dst_delivered"),
        F.count_if(lane_dst & on_time).alias("dst_on_time"))
    src_otdr = div0(F.col("src_on_time"), F.col("src_delivered"))
    dst_otdr = div0(F.col("dst_on_time"), F.col("dst_delivered"))
    moved = F.col("all_on_time") + F.lit(share) * F.col("src_delivered") * (dst_otdr - src_otdr)
    return agg.select(div0(F.col("all_on_time"), F.col("all_delivered")).alias("current_otdr"),
                      "src_delivered", src_otdr.alias("src_otdr"), dst_otdr.alias("dst_otdr"),
                      div0(moved, F.col("all_delivered")).alias("projected_otdr"))


def penalty_exposure(fact: DataFrame, days: int = 2) -> DataFrame:
    """Per carrier, orders delivered more than `days` days after the promise, and their sales."""
    late_by = F.datediff(F.col("delivery_date"), F.col("promised_date"))
    exposed = fact.filter(F.col("delivery_date").isNotNull() & F.col("promised_date").isNotNull()
                          & (late_by > days))
    return exposed.groupBy("carrier_id").agg(count_rows().alias("exposed_orders"),
                                             money_sum("sales_amount").alias("exposed_sales"))


def carrier_region_scorecard(fact: DataFrame, target: float = OTDR_TARGET) -> DataFrame:
    """Per carrier and destination region: volume, on-time ratio vs target, delay ratio, mean days."""
    agg = fact.groupBy("carrier_id", "dest_region").agg(
        count_rows().alias("total_orders"), delivered_count().alias("delivered_orders"),
        delivered_on_time_count().alias("on_time_orders"), late_count().alias("_late"),
        F.avg("actual_days").cast("double").alias("avg_delivery_days"))
    otdr = div0(F.col("on_time_orders"), F.col("delivered_orders"))
    return agg.select("carrier_id", "dest_region", "total_orders", "delivered_orders",
                      "on_time_orders", otdr.alias("otdr_ratio"),
                      (otdr < F.lit(target)).alias("breach"),
                      div0(F.col("_late"), F.col("total_orders")).alias("delay_ratio"),
                      "avg_delivery_days")


def customer_lifetime(fact: DataFrame) -> DataFrame:
    """Per customer over the whole history: orders, first and last date, sales, margin, OTDR."""
    return fact.groupBy("customer_id").agg(
        count_rows().alias("total_orders"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"), money_sum("sales_amount").alias("total_sales"),
        money_sum("margin").alias("operating_margin"), _otdr().alias("otdr_ratio"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by first-order month, and how many order again in each later month.

    Both sides of the join are per-customer aggregates, so a customer with a
    tenth of all orders contributes one row per active month, not per order.
    """
    rows = fact.filter(F.col("customer_id").isNotNull())
    active = rows.select("customer_id", F.trunc("order_date", "month").alias("active_month")).distinct()
    first = rows.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort_month"))
    months = active.join(first, "customer_id").select(
        "cohort_month",
        F.months_between("active_month", "cohort_month").cast("int").alias("months_since"))
    counts = months.groupBy("cohort_month", "months_since").agg(count_rows().alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(count_rows().alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        div0(F.col("active_customers"), F.col("cohort_size")).alias("retention_ratio"))


def repeat_order_share(fact: DataFrame) -> DataFrame:
    """Monthly share of orders placed by customers who ordered before.

    An order is a repeat when it is not its customer's first in the order
    sequence. Each known customer has exactly one first order, dated on
    the customer's first order day, so a month's repeat orders are its
    orders with a known customer minus the customers whose first order
    falls in that month. Two aggregates with map-side combine replace the
    ordered window over each customer's orders, so a customer with a tenth
    of all orders costs no more than any other.
    """
    def month_of(col: str) -> list:
        return [F.year(col).cast("int").alias("year"), F.month(col).cast("int").alias("month")]

    known = F.col("customer_id").isNotNull()
    per_month = fact.groupBy(*month_of("order_date")).agg(
        count_rows().alias("total_orders"), F.count_if(known).alias("_known_orders"))
    firsts = (fact.filter(known).groupBy("customer_id").agg(F.min("order_date").alias("_first_date"))
                  .groupBy(*month_of("_first_date")).agg(count_rows().alias("_first_orders")))
    keys = [per_month[c].eqNullSafe(firsts[c]) for c in ("year", "month")]
    joined = per_month.join(firsts, keys, "left")
    repeat = (F.col("_known_orders") - F.coalesce(F.col("_first_orders"), F.lit(0))).alias("repeat_orders")
    return joined.select(per_month["year"], per_month["month"], "total_orders", repeat) \
        .withColumn("repeat_share", div0(F.col("repeat_orders"), F.col("total_orders")))


def top_products_by_margin(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest operating margin in each category; categories join one row per product."""
    per = (fact.filter(F.col("product_id").isNotNull())
               .groupBy("product_id")
               .agg(money_sum("margin").alias("operating_margin"),
                    money_sum("sales_amount").alias("total_sales"))
               .filter(F.col("operating_margin").isNotNull())
               .join(products.select("product_id", "category"), "product_id", "left"))
    w = Window.partitionBy("category").orderBy(F.col("operating_margin").desc(),
                                                F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("category", "rank", "product_id", "operating_margin", "total_sales")


def top_customers_by_sales(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the highest sales, and their share of all sales.

    The total is summed over the stored customers' sales. The top k are taken
    per partition and merged (TakeOrderedAndProject); the rank window then runs
    over those k rows only.
    """
    sales = materialize(fact.groupBy("customer_id").agg(money_sum("sales_amount").alias("total_sales")))
    per = sales.filter(F.col("customer_id").isNotNull() & F.col("total_sales").isNotNull())
    order = [F.col("total_sales").desc(), F.col("customer_id").asc()]
    top = per.orderBy(*order).limit(k)
    all_sales = sales.select(money_sum("total_sales")).scalar()
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "total_sales",
                         div0(F.col("total_sales"), all_sales).alias("sales_share"))


def negative_margin_orders(fact: DataFrame) -> DataFrame:
    """Orders whose operating margin is below zero."""
    return fact.filter(F.col("margin") < 0).select(
        "order_id", "carrier_id", "product_id", "sales_amount", "shipping_cost", "product_cost",
        "margin")


def late_delay_distribution(fact: DataFrame) -> DataFrame:
    """Histogram of days late per carrier over late orders with both day counts set."""
    late = fact.filter(is_late() & F.col("actual_days").isNotNull()
                       & F.col("promised_days").isNotNull())
    return late.groupBy("carrier_id", (F.col("actual_days") - F.col("promised_days"))
                        .cast("int").alias("delay_days")).agg(count_rows().alias("orders"))


def weekday_profile(fact: DataFrame) -> DataFrame:
    """Orders, sales and on-time ratio per weekday of the order date, inside the calendar."""
    inside = fact.filter(in_calendar(F.col("order_date")))
    day = calendar_attributes(F.col("order_date"))["day_name"]
    return inside.groupBy(day.alias("day_name")).agg(
        count_rows().alias("total_orders"), money_sum("sales_amount").alias("total_sales"),
        _otdr().alias("otdr_ratio"))


def cancellation_by_carrier_month(fact: DataFrame) -> DataFrame:
    """Monthly cancellation counts and ratio per carrier."""
    cancelled = F.count_if(F.col("status") == F.lit(labels.CANCELLED))
    agg = fact.groupBy("carrier_id", F.year("order_date").cast("int").alias("year"),
                       F.month("order_date").cast("int").alias("month")).agg(
        count_rows().alias("total_orders"), cancelled.alias("cancelled_orders"))
    return agg.withColumn("cancellation_ratio", div0(F.col("cancelled_orders"), F.col("total_orders")))


def carrier_monthly_otdr(fact: DataFrame) -> DataFrame:
    """Monthly on-time ratio and mean delivery days per carrier."""
    agg = fact.groupBy("carrier_id", F.year("order_date").cast("int").alias("year"),
                       F.month("order_date").cast("int").alias("month")).agg(
        delivered_count().alias("delivered_orders"), delivered_on_time_count().alias("on_time_orders"),
        F.avg("actual_days").cast("double").alias("avg_delivery_days"))
    return agg.select("carrier_id", "year", "month", "delivered_orders", "on_time_orders",
                      div0(F.col("on_time_orders"), F.col("delivered_orders")).alias("otdr_ratio"),
                      "avg_delivery_days")


def weekly_otdr(fact: DataFrame) -> DataFrame:
    """Weekly on-time ratio per carrier by calendar year and ISO week, inside the calendar."""
    inside = fact.filter(in_calendar(F.col("order_date")))
    attrs = calendar_attributes(F.col("order_date"))
    agg = inside.groupBy("carrier_id", attrs["year"].alias("year"), attrs["iso_week"].alias("iso_week")) \
        .agg(delivered_count().alias("delivered_orders"),
             delivered_on_time_count().alias("on_time_orders"))
    return agg.withColumn("otdr_ratio", div0(F.col("on_time_orders"), F.col("delivered_orders")))


def margin_bridge(fact: DataFrame) -> DataFrame:
    """Monthly bridge from sales to margin and the gap NULL costs leave between them."""
    agg = fact.groupBy(F.year("order_date").cast("int").alias("year"),
                       F.month("order_date").cast("int").alias("month")).agg(
        money_sum("sales_amount").alias("total_sales"),
        money_sum("product_cost").alias("total_product_cost"),
        money_sum("shipping_cost").alias("total_logistics_cost"),
        money_sum("margin").alias("operating_margin"))
    z = F.lit(0)
    gap = (F.coalesce(F.col("total_sales"), z) - F.coalesce(F.col("total_product_cost"), z)
           - F.coalesce(F.col("total_logistics_cost"), z) - F.coalesce(F.col("operating_margin"), z))
    return agg.withColumn("unexplained_gap", gap.cast("decimal(38,2)"))


def reallocation_scenarios(fact: DataFrame, carriers: DataFrame, share: float = 0.20) -> DataFrame:
    """`reallocation_impact` for every region and ordered pair of its carriers, best first by `scenario_rank`.

    The fact is reduced to one row per region and carrier; pairs are made of
    those rows only.
    """
    lanes = fact.groupBy("dest_region", "carrier_id").agg(
        F.count_if(is_delivered()).alias("delivered"), F.count_if(is_delivered() & is_on_time()).alias("on_time"))
    whole = Window.partitionBy()
    lanes = (lanes.withColumns({"all_delivered": F.sum("delivered").over(whole), "all_on_time": F.sum("on_time").over(whole)})
             .where("delivered > 0 AND dest_region IS NOT NULL").join(carriers, "carrier_id", "left_semi")
             .withColumn("otdr", div0(F.col("on_time"), F.col("delivered"))))
    src = lanes.select(F.col("dest_region").alias("region"), F.col("carrier_id").alias("src"), F.col("delivered").alias("src_delivered"),
                       F.col("otdr").alias("src_otdr"), "all_delivered", "all_on_time")
    dst = lanes.select(F.col("dest_region").alias("region"), F.col("carrier_id").alias("dst"), F.col("otdr").alias("dst_otdr"))
    moved = F.col("all_on_time") + F.lit(share) * F.col("src_delivered") * (F.col("dst_otdr") - F.col("src_otdr"))
    pairs = src.join(dst, "region").where("src <> dst").select(
        "region", "src", "dst", "src_delivered", "src_otdr", "dst_otdr",
        div0(F.col("all_on_time"), F.col("all_delivered")).alias("current_otdr"),
        div0(moved, F.col("all_delivered")).alias("projected_otdr"))
    best_first = Window.orderBy(F.desc("projected_otdr"), "region", "src", "dst")
    return pairs.withColumn("scenario_rank", F.row_number().over(best_first))
