"""The two cleaning routes from raw staging rows to the order fact.

* Earliest route: validate first, then keep each order's earliest row, then
  derive lead times, compliance, margin, the customer's order sequence and
  the carrier's trailing 30-order mean of delivery days.
* First-seen route: keep each order's first row in input order, then drop it
  if invalid (so an order whose first row is invalid is lost), then derive
  lead times, compliance and margin.

Each is one lazy plan; Catalyst prunes the staging columns the caller does
not use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens import schema
from cargolens.functions.dates import days_between
from cargolens.operators.clean import (classify_compliance, default_status, filter_valid,
                                       lead_times, normalize_dates, order_margin)
from cargolens.operators.dedup import dedup_earliest, dedup_first_seen
from cargolens.operators.sequence import order_positions, trailing_orders_mean

MOVING_AVG_ROWS = 30

FACT_COLUMNS = schema.column_names(schema.FACT)
FIRST_SEEN_COLUMNS = schema.column_names(schema.FACT_FIRST_SEEN)


def kept_rows_earliest(staging: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Valid staging rows, one per order: the earliest order date, then the lowest ingest_seq.

    Keeps `ingest_seq` so callers can tell which staging row was kept.
    whole_rows: for callers that use most columns.
    """
    return dedup_earliest(filter_valid(normalize_dates(staging)), whole_rows=whole_rows)


def derive_order_columns(kept: DataFrame) -> DataFrame:
    """Lead times, compliance and margin of kept rows."""
    return order_margin(classify_compliance(lead_times(kept)))


def customer_order_seq(df: DataFrame) -> DataFrame:
    """Number each customer's orders from 1 by (order date, order id)."""
    return order_positions(df, ["customer_id"], pos_col="customer_order_seq") \
        .withColumn("customer_order_seq", F.col("customer_order_seq").cast("int"))


def carrier_moving_avg(df: DataFrame, rows: int = MOVING_AVG_ROWS) -> DataFrame:
    """Mean delivery days over each carrier's last `rows` orders by (order date, order id)."""
    return trailing_orders_mean(df, ["carrier_id"], "actual_days", "moving_avg_days", rows=rows)


def fact_from_kept(kept: DataFrame) -> DataFrame:
    """Order fact columns from kept, typed staging rows."""
    # Columns that follow from others are left out while whole rows are sorted, and worked out at the end.
    numbered = customer_order_seq(kept.drop("exported_at", "ingest_seq"))
    averaged = carrier_moving_avg(numbered.withColumn("actual_days", days_between(F.col("delivery_date"), F.col("order_date"))))
    return derive_order_columns(default_status(averaged)).select(*FACT_COLUMNS)


def build_fact_earliest(staging: DataFrame) -> DataFrame:
    """The 18-column order fact of the earliest route."""
    return fact_from_kept(kept_rows_earliest(staging, whole_rows=True))


BASE_FACT_COLUMNS = [c for c in FACT_COLUMNS if c not in ("customer_order_seq", "moving_avg_days")]


def build_base_fact(staging: DataFrame) -> DataFrame:
    """The earliest-route fact without its two window columns.

    Same rows and values; for consumers that need neither the customer order
    sequence nor the carrier moving average, which skips both windows.
    """
    return derive_order_columns(default_status(kept_rows_earliest(staging))).select(*BASE_FACT_COLUMNS)


def kept_rows_first_seen(staging: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Each order's first staging row, kept only if it is valid; dates typed."""
    # Typed dates take less room than text while orders are brought together.
    return filter_valid(dedup_first_seen(normalize_dates(staging), whole_rows=whole_rows))


def build_fact_first_seen(staging: DataFrame) -> DataFrame:
    """The 16-column order fact of the first-seen route; status stays as given."""
    return derive_order_columns(kept_rows_first_seen(staging, whole_rows=True)).select(*FIRST_SEEN_COLUMNS)
