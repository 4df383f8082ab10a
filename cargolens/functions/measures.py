"""The fifteen dashboard measures, and the sums and counts they are made of.

The parts add up: those of a large slice are the sums of those of its small
ones, while ratios and means are taken from parts at the very end. Counts of
an empty slice are 0, sums and means NULL, and ratios are 0 to 1, unrounded,
and 0 when their divisor is NULL or 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens import labels
from cargolens.functions.numeric import div0, mean_or_null, money_sum

MEASURE_NAMES = [
    "total_orders",
    "delivered_orders",
    "on_time_orders",
    "late_orders",
    "otdr_ratio",
    "cancellation_ratio",
    "total_sales",
    "total_product_cost",
    "total_logistics_cost",
    "operating_margin",
    "margin_ratio",
    "average_ticket",
    "avg_delivery_days",
    "avg_promised_days",
    "avg_delay_days",
]


def is_delivered() -> Column:
    return F.col("status") == F.lit(labels.DELIVERED)


def is_cancelled() -> Column:
    return F.col("status") == F.lit(labels.CANCELLED)


def is_on_time() -> Column:
    return F.col("compliance") == F.lit(labels.ON_TIME)


def is_late() -> Column:
    return F.col("compliance") == F.lit(labels.LATE)


def count_rows() -> Column:
    return F.count(F.lit(1))


def delivered_count() -> Column:
    return F.count_if(F.coalesce(is_delivered(), F.lit(False)))


def delivered_on_time_count() -> Column:
    return F.count_if(F.coalesce(is_delivered() & is_on_time(), F.lit(False)))


def delivered_late_count() -> Column:
    return F.count_if(F.coalesce(is_delivered() & is_late(), F.lit(False)))


def cancelled_count() -> Column:
    return F.count_if(F.coalesce(is_cancelled(), F.lit(False)))


def late_count() -> Column:
    """Rows classified late, whatever their status."""
    return F.count_if(F.coalesce(is_late(), F.lit(False)))


def delay_days() -> Column:
    """Days beyond the promise of a late row; a missing promise counts as 0 days."""
    return F.when(is_late(), F.col("actual_days") - F.coalesce(F.col("promised_days"), F.lit(0)))


# Columns that a part's own condition fixes: it replaces a slice's condition on them.
OWN_CONDITIONS = {
    "delivered_orders": ("status",),
    "cancelled_orders": ("status",),
    "on_time_orders": ("status", "compliance"),
    "late_orders": ("status", "compliance"),
    "delay_days": ("compliance",),
    "delayed_rows": ("compliance",),
}


def measure_parts() -> dict[str, Column]:
    """Aggregates over order rows that all measures can be worked out from."""
    return {
        "total_orders": count_rows(),
        "delivered_orders": delivered_count(),
        "cancelled_orders": cancelled_count(),
        "on_time_orders": delivered_on_time_count(),
        "late_orders": delivered_late_count(),
        "total_sales": money_sum("sales_amount"),
        "total_product_cost": money_sum("product_cost"),
        "total_logistics_cost": money_sum("shipping_cost"),
        "operating_margin": money_sum("margin"),
        "delivery_days": F.sum("actual_days"),
        "delivery_rows": F.count("actual_days"),
        "promise_days": F.sum("promised_days"),
        "promise_rows": F.count("promised_days"),
        "delay_days": F.sum(delay_days()),
        "delayed_rows": F.count(delay_days()),
    }


def measures_of_parts() -> dict[str, Column]:
    """All fifteen measures by name, in their published order, from the columns of `measure_parts`."""
    c = F.col
    found = {
        "otdr_ratio": div0(c("on_time_orders"), c("delivered_orders")),
        "cancellation_ratio": div0(c("cancelled_orders"), c("total_orders")),
        "margin_ratio": div0(c("operating_margin"), c("total_sales")),
        "average_ticket": div0(c("total_sales"), c("total_orders")),
        "avg_delivery_days": mean_or_null(c("delivery_days"), c("delivery_rows")),
        "avg_promised_days": mean_or_null(c("promise_days"), c("promise_rows")),
        "avg_delay_days": mean_or_null(c("delay_days"), c("delayed_rows")),
    }
    return {name: found.get(name, c(name)) for name in MEASURE_NAMES}
