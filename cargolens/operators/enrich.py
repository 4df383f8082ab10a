"""Many-to-one joins of the order fact to its dimensions.

Join strategy is left to the optimizer: a dimension whose measured size is
under the broadcast threshold is broadcast (statically from file statistics,
or at run time by adaptive execution), otherwise both sides are shuffled on
the key and adaptive execution splits a skewed key's partition, provided the
dimension is a stored table and not a fresh deduplication. No side is
broadcast by hint, because customers and products grow with the data.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.dates import calendar_attributes
from cargolens.operators.dims import CALENDAR_END, CALENDAR_START, in_calendar

STAR_COLUMNS = [
    "order_id", "customer_id", "product_id", "carrier_id", "dest_region", "order_date",
    "status", "compliance", "sales_amount", "shipping_cost", "product_cost", "margin",
    "actual_days", "promised_days", "segment", "customer_region", "tenure_years",
    "category", "subcategory", "carrier_name", "sla_days", "year", "quarter", "month",
    "iso_week", "day_name",
]


def join_carrier(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Inner join on carrier id: orders with a NULL or unknown carrier drop."""
    return fact.join(carriers.select("carrier_id", "carrier_name", "sla_days"), "carrier_id", "inner")


def calendar_columns(fact: DataFrame, start: datetime.date = CALENDAR_START,
                     end: datetime.date = CALENDAR_END,
                     names=("year", "quarter", "month", "iso_week", "day_name")) -> DataFrame:
    """The calendar dimension's attributes of each order date; NULL outside the calendar.

    Equal to a left join with the calendar on `order_date = date`, without the join.
    """
    attrs = calendar_attributes(F.col("order_date"))
    inside = in_calendar(F.col("order_date"), start, end)
    return fact.withColumns({n: F.when(inside, attrs[n]) for n in names})


def enrich_star(fact: DataFrame, customers: DataFrame, products: DataFrame,
                carriers: DataFrame, start: datetime.date = CALENDAR_START,
                end: datetime.date = CALENDAR_END) -> DataFrame:
    """Attach customer, product, carrier and calendar attributes to every order.

    Left joins on exact keys against deduplicated dimensions, so the output has
    exactly the fact's rows; attributes are NULL where nothing matches.
    """
    cust = customers.select("customer_id", "segment", F.col("region").alias("customer_region"),
                            "tenure_years")
    prod = products.select("product_id", "category", "subcategory")
    carr = carriers.select("carrier_id", "carrier_name", "sla_days")
    joined = (fact.join(cust, "customer_id", "left")
                  .join(prod, "product_id", "left")
                  .join(carr, "carrier_id", "left"))
    return calendar_columns(joined, start, end).select(*STAR_COLUMNS)


def promise_from_sla(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Promised date from the carrier's SLA: order date + SLA days, beside the stored promise."""
    carr = carriers.select("carrier_id", "sla_days")
    return (fact.join(carr, "carrier_id", "left")
                .select("order_id", "carrier_id", "order_date", "sla_days",
                        F.date_add(F.col("order_date"), F.col("sla_days")).alias("sla_promised_date"),
                        "promised_date"))


def region_from_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer's home region beside the destination region the order carries."""
    cust = customers.select("customer_id", F.col("region").alias("customer_region"))
    return (fact.join(cust, "customer_id", "left")
                .select("order_id", "customer_id", "dest_region", "customer_region"))
