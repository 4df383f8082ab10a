"""Declared schemas of every table the library reads or writes.

Schemas are always declared, never inferred: a file whose column types differ
fails the read instead of being silently coerced.
"""

from pyspark.sql import types as T

_STR = T.StringType()
_MONEY = T.DecimalType(18, 2)
_INT = T.IntegerType()
_LONG = T.LongType()
_DATE = T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STAGING = _struct(
    ("ingest_seq", _LONG),
    ("order_id", _STR),
    ("customer_id", _STR),
    ("product_id", _STR),
    ("carrier_id", _STR),
    ("dest_region", _STR),
    ("sales_amount", _MONEY),
    ("shipping_cost", _MONEY),
    ("product_cost", _MONEY),
    ("order_date", _STR),
    ("promised_date", _STR),
    ("delivery_date", _STR),
    ("status", _STR),
    ("exported_at", T.TimestampType()),
)

CUSTOMER_MASTER = _struct(
    ("customer_id", _STR),
    ("segment", _STR),
    ("region", _STR),
    ("tenure_years", _INT),
)

PRODUCT_MASTER = _struct(
    ("product_id", _STR),
    ("category", _STR),
    ("subcategory", _STR),
    ("base_price", _MONEY),
    ("base_cost", _MONEY),
)

CARRIER_MASTER = _struct(
    ("carrier_id", _STR),
    ("carrier_name", _STR),
    ("sla_days", _INT),
)

CUSTOMER_MOVES = _struct(
    ("move_id", _LONG),
    ("customer_id", _STR),
    ("region", _STR),
    ("moved_on", _DATE),
)

REPORTING_YEARS = _struct(
    ("period_id", _STR),
    ("first_day", _DATE),
    ("last_day", _DATE),
)

CALENDAR = _struct(
    ("date", _DATE),
    ("year", _INT),
    ("quarter", _INT),
    ("month", _INT),
    ("month_name", _STR),
    ("iso_week", _INT),
    ("day_name", _STR),
)

# Order fact of the earliest-row cleaning route.
FACT = _struct(
    ("order_id", _STR),
    ("customer_id", _STR),
    ("product_id", _STR),
    ("carrier_id", _STR),
    ("dest_region", _STR),
    ("order_date", _DATE),
    ("promised_date", _DATE),
    ("delivery_date", _DATE),
    ("status", _STR),
    ("compliance", _STR),
    ("sales_amount", _MONEY),
    ("shipping_cost", _MONEY),
    ("product_cost", _MONEY),
    ("margin", _MONEY),
    ("actual_days", _INT),
    ("promised_days", _INT),
    ("customer_order_seq", _INT),
    ("moving_avg_days", T.DecimalType(10, 2)),
)

# Order fact of the first-seen cleaning route.
FACT_FIRST_SEEN = _struct(
    ("order_id", _STR),
    ("customer_id", _STR),
    ("product_id", _STR),
    ("carrier_id", _STR),
    ("dest_region", _STR),
    ("sales_amount", _MONEY),
    ("shipping_cost", _MONEY),
    ("product_cost", _MONEY),
    ("order_date", _DATE),
    ("promised_date", _DATE),
    ("delivery_date", _DATE),
    ("status", _STR),
    ("actual_days", _INT),
    ("promised_days", _INT),
    ("compliance", _STR),
    ("margin", _MONEY),
)

# Source tables by name, as they are stored in a data folder.
TABLES = {
    "shipment_staging": STAGING,
    "customer_master": CUSTOMER_MASTER,
    "product_master": PRODUCT_MASTER,
    "carrier_master": CARRIER_MASTER,
    "customer_moves": CUSTOMER_MOVES,
    "reporting_years": REPORTING_YEARS,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
