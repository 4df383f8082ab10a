"""Customers' current home regions, and whether their orders still go there."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.sources.locations import materialize


def same_region(region: Column) -> Column:
    """Regions are the same whatever their case and the spaces around them; accents count."""
    return F.upper(F.trim(region))


def home_regions(customers: DataFrame, moves: DataFrame) -> DataFrame:
    """Each customer's segment and home region: that of its latest dated move, else the one on record."""
    latest = moves.where("region IS NOT NULL AND moved_on IS NOT NULL").groupBy("customer_id").agg(
        F.max_by("region", F.struct("moved_on", "move_id")).alias("moved_to"))
    return customers.join(latest, "customer_id", "left").select(
        "customer_id", "segment", F.coalesce("moved_to", "region").alias("home_region"))


def customer_displacement(fact: DataFrame, homes: DataFrame) -> DataFrame:
    """Customers with a home region and orders, and whether most of those orders go elsewhere.

    Orders are counted per customer and destination before the join, so a
    customer with many orders brings one row per region.
    """
    sent = fact.where("dest_region IS NOT NULL").groupBy(
        "customer_id", same_region(F.col("dest_region")).alias("region")).agg(F.count("*").alias("orders"))
    away = F.when(F.col("region") != same_region(F.col("home_region")), F.col("orders")).otherwise(0)
    return (sent.join(homes.where("home_region IS NOT NULL"), "customer_id").groupBy("customer_id", "segment", "home_region")
            .agg((2 * F.sum(away) > F.sum("orders")).alias("displaced")))


def home_region_history(customers: DataFrame, moves: DataFrame) -> DataFrame:
    """customer_id, region, from_day, to_day: where each customer lived, one row per period.

    The region on record holds until the first dated move; to_day is the last
    day of a period, and both ends are NULL where it is open. Of several moves
    on one day the highest move_id counts.
    """
    dated = moves.where("region IS NOT NULL AND moved_on IS NOT NULL AND customer_id IS NOT NULL")
    starts = (dated.groupBy("customer_id", F.col("moved_on").alias("from_day")).agg(F.max_by("region", "move_id").alias("region"))
              .unionByName(customers.where("customer_id IS NOT NULL").select("customer_id", "region"), allowMissingColumns=True))
    periods = Window.partitionBy("customer_id").orderBy(F.col("from_day").asc_nulls_first())
    return starts.select("customer_id", "region", "from_day", F.date_sub(F.lead("from_day").over(periods), 1).alias("to_day"))


def region_on_order_day(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each order beside the region its customer lived in on the order day.

    Every customer's periods, at most one per day of the calendar, are one row, so
    the join has one match an order, and a customer with very many orders can be
    split between tasks.
    """
    periods = materialize(history.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("from_day", "region"))).alias("periods")))
    begun = F.filter("periods", lambda p: p.from_day.isNull() | (p.from_day <= F.col("order_date")))
    return fact.join(periods, "customer_id", "left").select(
        "order_id", "customer_id", "order_date", "dest_region", F.try_element_at(begun, F.lit(-1)).getField("region").alias("home_region"))
