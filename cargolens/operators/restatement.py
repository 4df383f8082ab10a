"""How figures change as late and corrected exports arrive: restated months, and a log of corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import month_start, utc_date
from cargolens.operators.clean import is_valid_row, normalize_dates, order_margin
from cargolens.sources.locations import materialize

_MEASURES = {"orders": "1", "sales": "sales_amount", "sales_rows": "int(sales_amount IS NOT NULL)",
             "margin": "margin", "margin_rows": "int(margin IS NOT NULL)"}


def kept_row_changes(staging: DataFrame) -> DataFrame:
    """When each order's kept row changed: report month, order month, and what the change adds to its figures.

    An order keeps its earliest row (order date, then ingest_seq) among those
    exported so far. A month that brings an earlier one adds the new row and
    takes the old one away, so the changes up to a month add up to the fact as
    it stood then. Each order is first cut down to one row per export month.
    """
    rows = order_margin(normalize_dates(staging))
    row = F.when(is_valid_row(), F.struct("order_date", "ingest_seq", "sales_amount", "margin"))
    monthly = rows.groupBy("order_id", month_start(utc_date(F.col("exported_at"))).alias("report_month")).agg(F.min(row).alias("least"))
    so_far = Window.partitionBy(F.xxhash64("order_id"), "order_id").orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    kept = monthly.select("report_month", F.min("least").over(so_far).alias("new"), F.min("least").over(earlier).alias("old"))
    changed = F.expr("NOT new <=> old")
    # Months without a change keep a row of their own, with sign 0.
    steps = F.array(F.struct(changed.cast("int").alias("sign"), F.when(changed, F.col("new")).alias("row")),
                    F.struct(F.lit(-1).alias("sign"), F.when(changed, F.col("old")).alias("row")))
    flat = (kept.select("report_month", F.explode(steps).alias("c")).where("c.sign >= 0 OR c.row IS NOT NULL")
            .select("report_month", "c.sign", "c.row.*").withColumn("order_month", month_start(F.col("order_date"))))
    return flat.groupBy("report_month", "order_month").agg(*[F.sum(F.expr(f"sign * {value}")).alias(n) for n, value in _MEASURES.items()])


def monthly_restatement(staging: DataFrame) -> DataFrame:
    """Orders, sales and margin of every order month as they stood at the end of every month with exports.

    Staging is read once; running totals, and the months between changes, are
    worked out on one row per report month and order month.
    """
    found = materialize(kept_row_changes(staging))
    months, changes = found.agg(F.collect_set("report_month")).scalar(), found.where("order_month IS NOT NULL")
    steady = changes.select("order_month").distinct().select(F.explode(months).alias("report_month"), "order_month")
    keys = ["report_month", "order_month"]
    both = changes.unionByName(steady, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in _MEASURES])
    so_far = Window.partitionBy("order_month").orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    total = both.select(*keys, *[F.sum(n).over(so_far).alias(n) for n in _MEASURES])
    return total.where("orders > 0").select(
        *keys, F.col("orders").cast("bigint").alias("total_orders"),
        *[F.when(F.col(f"{n}_rows") > 0, F.col(n)).cast("decimal(38,2)").alias(f"total_{n}") for n in ("sales", "margin")])


CORRECTABLE_COLUMNS = ["customer_id", "product_id", "carrier_id", "dest_region", "sales_amount", "shipping_cost", "product_cost",
                       "order_date", "promised_date", "delivery_date", "status"]


def correction_log(staging: DataFrame) -> DataFrame:
    """One row per value that differs between an order's export and the one before it.

    Values are compared as stored, NULL equal to NULL only, and given as text.
    Resent copies of a row bring no change. Rows without an order id are left out.
    """
    before = Window.partitionBy(F.xxhash64("order_id"), "order_id").orderBy("ingest_seq")
    rows = staging.where("order_id IS NOT NULL").select(
        "order_id", "ingest_seq", "exported_at", F.struct(*CORRECTABLE_COLUMNS).alias("new"),
        F.lag(F.struct(*CORRECTABLE_COLUMNS)).over(before).alias("old")).where("old IS NOT NULL AND NOT new <=> old")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"),
                                F.col(f"new.{c}").cast("string").alias("new_value")) for c in CORRECTABLE_COLUMNS])
    return (rows.select("order_id", "ingest_seq", "exported_at", F.inline(values))
            .where("NOT old_value <=> new_value"))
