"""Row-level cleaning and derivation of raw shipment rows.

All steps are native column expressions inside one projection, so they run in
whole-stage generated code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens import labels
from cargolens.functions.dates import days_between, parse_date_text

DATE_COLUMNS = ("order_date", "promised_date", "delivery_date")


def normalize_dates(df: DataFrame) -> DataFrame:
    """Type the order, promised and delivery dates; unusable text becomes NULL."""
    return df.withColumns({c: parse_date_text(F.col(c)) for c in DATE_COLUMNS})


def default_status(df: DataFrame) -> DataFrame:
    """A missing status reads as unknown."""
    return df.withColumn("status", F.coalesce(F.col("status"), F.lit(labels.UNKNOWN)))


def is_valid_row() -> Column:
    """A row can enter the fact: it has an order date and a positive sale (NULL sales fail)."""
    return F.col("order_date").isNotNull() & F.coalesce(F.col("sales_amount") > 0, F.lit(False))


def filter_valid(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_row())


def lead_times(df: DataFrame) -> DataFrame:
    """Days from order to delivery and from order to promise; NULL if a date is missing."""
    return df.withColumns({
        "actual_days": days_between(F.col("delivery_date"), F.col("order_date")),
        "promised_days": days_between(F.col("promised_date"), F.col("order_date")),
    })


def compliance_class() -> Column:
    """Pending without a delivery; on time when delivered on or before the promise; else late.

    A delivery without a promise is late: the comparison is NULL and falls through.
    """
    return (F.when(F.col("delivery_date").isNull(), F.lit(labels.PENDING))
             .when(F.col("delivery_date") <= F.col("promised_date"), F.lit(labels.ON_TIME))
             .otherwise(F.lit(labels.LATE)))


def classify_compliance(df: DataFrame) -> DataFrame:
    return df.withColumn("compliance", compliance_class())


def order_margin(df: DataFrame) -> DataFrame:
    """Sales minus freight minus goods cost, exact; NULL if any term is NULL."""
    margin = F.col("sales_amount") - F.col("shipping_cost") - F.col("product_cost")
    return df.withColumn("margin", margin.cast("decimal(18,2)"))


def reject_reason(order_date_col: str = "order_date") -> Column:
    """Why a row with a typed order date cannot enter the fact, or NULL if it can."""
    return (F.when(F.col(order_date_col).isNull(), F.lit("missing_order_date"))
             .when(~F.coalesce(F.col("sales_amount") > 0, F.lit(False)), F.lit("non_positive_sales")))
