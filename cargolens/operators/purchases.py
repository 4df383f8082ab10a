"""Purchases entered twice, customers who come back, and how many customers a span of months reached."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import days_between, month_start

# Days of orders that one window task of `double_entries` holds for a customer, product and amount.
BUCKET_DAYS = 32
SKETCH_BITS = 14


def double_entries(fact: DataFrame, days: int = 3) -> DataFrame:
    """Orders with the customer, product and amount of one at most `days` days before, and the last such order.

    Orders are compared with their neighbour in time only. Each key's orders are
    cut into stretches of BUCKET_DAYS days, and the last `days` days of each are
    copied into the next.
    """
    if days >= BUCKET_DAYS:
        raise ValueError(f"days must be below {BUCKET_DAYS}")
    keys = ["customer_id", "product_id", "sales_amount"]
    day, size = F.unix_date("order_date"), F.lit(BUCKET_DAYS)
    home = F.floor(day / size)
    shared = F.pmod(day, size) >= BUCKET_DAYS - days
    rows = (fact.dropna(subset=keys).select("order_id", *keys, "order_date", home.alias("home"))
            .withColumn("bucket", F.explode(F.when(shared, F.array("home", F.col("home") + 1)).otherwise(F.array("home")))))
    before = Window.partitionBy(F.xxhash64(*keys, "bucket"), *keys, "bucket").orderBy("order_date", F.col("order_id").asc_nulls_last())
    earlier = F.lag(F.struct("order_id", "order_date")).over(before)
    apart = days_between(F.col("order_date"), F.col("earlier.order_date"))
    return (rows.withColumn("earlier", earlier).where((F.col("bucket") == F.col("home")) & (apart <= days))
            .select("order_id", F.col("earlier.order_id").alias("earlier_order_id"), *keys, "order_date", apart.alias("days_apart")))


def returns_after_delivery(fact: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Per segment and compliance: deliveries, and those after which the customer ordered again within `days` days.

    Counted are deliveries at least `days` days before the last order day. A
    customer's orders are summed up per day first, and meet the deliveries as one
    row with at most one entry per day of the calendar.
    """
    last = fact.agg(F.max("order_date")).scalar()
    bought = fact.where("customer_id IS NOT NULL").groupBy("customer_id", F.unix_date("order_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    history = bought.groupBy("customer_id").agg(F.collect_list(F.struct("day", "n")).alias("history"))
    counted = (fact.where(F.col("customer_id").isNotNull() & (F.col("delivery_date") <= F.date_sub(last, days)))
               .groupBy("customer_id", "compliance", F.unix_date("order_date").alias("ordered"), F.unix_date("delivery_date").alias("delivered"))
               .agg(F.count(F.lit(1)).alias("deliveries")))

    def follows(entry):
        own = F.when(entry.day == F.col("ordered"), 1).otherwise(0)
        return (entry.day > F.col("delivered")) & (entry.day <= F.col("delivered") + days) & (entry.n > own)
    followed = F.when(F.exists("history", follows), F.col("deliveries")).otherwise(0)
    seen = (counted.join(history, "customer_id").groupBy("customer_id", "compliance")
            .agg(F.sum("deliveries").alias("deliveries"), F.sum(followed).alias("followed")))
    total = F.sum("deliveries")
    return (seen.join(customers.select("customer_id", "segment"), "customer_id", "left").groupBy("segment", "compliance")
            .agg(total.alias("deliveries"), F.sum("followed").alias("followed_deliveries"), (F.sum("followed") / total).alias("return_ratio")))


def monthly_customer_sketches(fact: DataFrame) -> DataFrame:
    """One mergeable summary of distinct customers per order month, of a few KB whatever their number."""
    return fact.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def reach_of_spans(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers of every span from one month to a later one, merged from the monthly summaries."""
    months = sketches.agg(F.collect_set("month")).scalar()
    spans = sketches.select(F.explode(months).alias("first_month"), "month", "customers").where("first_month <= month")
    upto = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("first_month", F.col("month").alias("last_month"),
                        F.hll_sketch_estimate(F.hll_union_agg("customers").over(upto)).cast("double").alias("approx_customers"))
