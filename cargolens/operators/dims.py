"""Dimension builds of the star schema."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.dates import calendar_attributes

# Default reporting calendar, both ends inclusive.
CALENDAR_START = datetime.date(2023, 1, 1)
CALENDAR_END = datetime.date(2026, 12, 31)


def build_dim_customer(master: DataFrame) -> DataFrame:
    """One row per customer id; repeated master records are exact copies and collapse.

    Attributes stay as stored: no trimming or case folding, NULLs kept.
    """
    return master.select("customer_id", "segment", "region", "tenure_years") \
        .dropDuplicates(["customer_id"])


def build_dim_product(master: DataFrame) -> DataFrame:
    """One row per product id with category, subcategory, base price and base cost."""
    return master.select("product_id", "category", "subcategory", "base_price", "base_cost") \
        .dropDuplicates(["product_id"])


def build_dim_carrier(master: DataFrame) -> DataFrame:
    """One row per carrier id; carriers without shipments stay, namesakes stay separate."""
    return master.select("carrier_id", "carrier_name", F.col("sla_days").cast("int"))


def build_dim_calendar(spark: SparkSession, start: datetime.date = CALENDAR_START,
                       end: datetime.date = CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive, with its calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select("date", *[c.alias(n) for n, c in calendar_attributes(F.col("date")).items()])


def build_calendar_of_periods(periods: DataFrame) -> DataFrame:
    """One row per day that lies in any period (first_day to last_day, both included).

    Overlapping periods give a day once, gaps stay gaps, and a period that ends
    before it starts gives none.
    """
    days = periods.where("first_day <= last_day").select(
        F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("date")).distinct()
    return days.select("date", *[c.alias(n) for n, c in calendar_attributes(F.col("date")).items()])


def in_calendar(date_col, start: datetime.date = CALENDAR_START,
                end: datetime.date = CALENDAR_END):
    """The date lies within the calendar, so a calendar join would find it."""
    return (date_col >= F.lit(start)) & (date_col <= F.lit(end))
