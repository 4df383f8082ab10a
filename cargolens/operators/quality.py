"""Data quality of raw staging and of the fact: defects, conflicts, orphans, mismatches.

Checks are conditional counts in one aggregate pass. Reference checks
pre-aggregate the fact per id before the anti-join, so an id that holds a
tenth of all rows reaches the join as one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens import labels
from cargolens.functions.dates import parse_date_text, utc_date
from cargolens.functions.measures import count_rows
from cargolens.operators.clean import is_valid_row, reject_reason

STAGING_VALUE_COLUMNS = [
    "order_id", "customer_id", "product_id", "carrier_id", "dest_region", "sales_amount",
    "shipping_cost", "product_cost", "order_date", "promised_date", "delivery_date", "status",
]

KNOWN_STATUSES = (labels.DELIVERED, labels.CANCELLED, labels.IN_TRANSIT)

QUALITY_CHECKS = [
    "order_id_null", "order_date_null", "order_date_invalid", "sales_not_positive", "sales_null",
    "cost_null", "status_null", "status_other", "delivery_before_order", "carrier_unknown",
    "resent_copy",
]


def split_valid(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staging rows the fact build accepts, unchanged, and the rejected rows with a reason.

    Together they are exactly the input; resent copies count as separate rows.
    """
    typed = staging.withColumn("_typed_order_date", parse_date_text(F.col("order_date")))
    marked = typed.withColumn("_reason", reject_reason("_typed_order_date"))
    valid = marked.filter(F.col("_reason").isNull()).drop("_typed_order_date", "_reason")
    rejected = marked.filter(F.col("_reason").isNotNull()).select(
        "ingest_seq", "order_id", F.col("order_date").alias("order_date_text"), "sales_amount",
        F.col("_reason").alias("reason"))
    return valid, rejected


def duplicate_order_conflicts(staging: DataFrame) -> DataFrame:
    """Orders exported more than once with differing values.

    A version is a distinct combination of the twelve value columns, compared
    NULL-safely. Versions are told apart by a 128-bit hash, so that grouping
    holds two numbers for each of them and not all its text.
    """
    # Hashing skips NULL, so each value comes with whether it is NULL.
    values = [part for c in STAGING_VALUE_COLUMNS for part in (F.col(c).isNull(), F.col(c))]
    hashed = staging.filter(F.col("order_id").isNotNull()).select(
        "order_id", "ingest_seq", F.xxhash64(*values).alias("_hash"), F.xxhash64(F.lit(1), *values).alias("_other_hash"))
    agg = hashed.groupBy("order_id").agg(
        count_rows().alias("staging_rows"), F.count_distinct("_hash", "_other_hash").alias("versions"),
        F.min("ingest_seq").alias("first_seq"), F.max("ingest_seq").alias("last_seq"))
    return agg.filter(F.col("versions") > 1)


def orphan_references(fact: DataFrame, customers: DataFrame, products: DataFrame,
                      carriers: DataFrame) -> DataFrame:
    """Fact rows and distinct ids missing from each master, and rows with a NULL id."""
    masters = {"customer": ("customer_id", customers), "product": ("product_id", products), "carrier": ("carrier_id", carriers)}
    known = None
    for name, (key, master) in masters.items():
        ids = master.select(F.lit(name).alias("reference"), F.col(key).alias("id")).distinct()
        known = ids if known is None else known.unionByName(ids)
    # All references are counted in one pass; an id reaches the join as one row.
    columns = [F.col(key).alias(name) for name, (key, _) in masters.items()]
    counts = fact.select(*columns).unpivot([], list(masters), "reference", "id").groupBy("reference", "id").agg(count_rows().alias("_rows"))
    marked = counts.join(known.withColumn("_known", F.lit(True)), ["reference", "id"], "left")
    orphan = F.col("id").isNotNull() & F.col("_known").isNull()
    found = marked.groupBy("reference").agg(
        F.sum(F.when(orphan, F.col("_rows"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_ids"),
        F.sum(F.when(F.col("id").isNull(), F.col("_rows"))).alias("null_rows"))
    # Without orders, every reference still has its row.
    names = fact.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for n in masters])).alias("reference"))
    return names.join(found, "reference", "left").select(
        "reference", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orphan_rows", "orphan_ids", "null_rows")])


def quality_summary(staging: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rows failing each staging check; all checks appear, zero counts included."""
    od = parse_date_text(F.col("order_date"))
    dd = parse_date_text(F.col("delivery_date"))
    known = carriers.select(F.col("carrier_id").alias("_known_carrier")).distinct()
    marked = staging.join(known, staging["carrier_id"] == known["_known_carrier"], "left")
    flags = marked.agg(
        F.count_if(F.col("order_id").isNull()).alias("order_id_null"),
        F.count_if(F.col("order_date").isNull()).alias("order_date_null"),
        F.count_if(F.col("order_date").isNotNull() & od.isNull()).alias("order_date_invalid"),
        F.count_if(F.col("sales_amount") <= 0).alias("sales_not_positive"),
        F.count_if(F.col("sales_amount").isNull()).alias("sales_null"),
        F.count_if(F.col("shipping_cost").isNull() | F.col("product_cost").isNull()).alias("cost_null"),
        F.count_if(F.col("status").isNull()).alias("status_null"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(*KNOWN_STATUSES))
         .alias("status_other"),
        F.count_if(dd < od).alias("delivery_before_order"),
        F.count_if(F.col("carrier_id").isNotNull() & F.col("_known_carrier").isNull())
         .alias("carrier_unknown"),
    )
    copies = staging.groupBy("ingest_seq").agg(count_rows().alias("_n")) \
        .select(F.sum(F.col("_n") - 1)).scalar()
    wide = flags.withColumn("resent_copy", F.coalesce(copies, F.lit(0)).cast("long"))
    return wide.unpivot([], QUALITY_CHECKS, "check_name", "rows") \
        .select("check_name", F.col("rows").cast("long"))


def promise_mismatch(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Orders whose promised days differ from their carrier's SLA days."""
    joined = fact.join(carriers.select("carrier_id", "sla_days"), "carrier_id", "inner")
    return (joined.filter(F.col("promised_days").isNotNull() & F.col("sla_days").isNotNull()
                          & (F.col("promised_days") != F.col("sla_days")))
                  .select("order_id", "carrier_id", "promised_days", "sla_days",
                          (F.col("promised_days") - F.col("sla_days")).cast("int").alias("diff_days")))


def region_mismatch(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose destination differs, as exact text, from the customer's home region."""
    cust = customers.select("customer_id", F.col("region").alias("customer_region"))
    joined = fact.join(cust, "customer_id", "inner")
    return joined.filter(F.col("dest_region") != F.col("customer_region")) \
        .select("order_id", "customer_id", "dest_region", "customer_region")


def late_arrivals(staging: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Rows exported more than `min_lag_days` after their order date, per UTC export month."""
    export_day = utc_date(F.col("exported_at"))
    lag = F.datediff(export_day, parse_date_text(F.col("order_date")))
    late = staging.select(export_day.alias("_export_day"), lag.alias("_lag")) \
        .filter(F.col("_lag") > min_lag_days)
    return late.groupBy(F.year("_export_day").cast("int").alias("export_year"),
                        F.month("_export_day").cast("int").alias("export_month")).agg(
        count_rows().alias("late_rows"), F.max("_lag").cast("int").alias("max_lag_days"))


def route_differences(staging: DataFrame) -> DataFrame:
    """Orders where the two cleaning routes keep different staging rows, or one loses the order.

    Both kept rows come from one grouping: the least valid row by order date and
    ingest_seq, and the least row by ingest_seq, if valid. NULL order ids form one group.
    """
    valid = is_valid_row()
    typed = staging.select("order_id", "ingest_seq", "sales_amount", parse_date_text(F.col("order_date")).alias("order_date"))
    per = typed.groupBy("order_id").agg(
        F.min(F.when(valid, F.struct("order_date", "ingest_seq"))).alias("earliest"),
        F.min(F.struct(F.col("ingest_seq"), valid.alias("valid"))).alias("first"))
    kept = per.select("order_id", F.col("earliest.ingest_seq").alias("earliest_seq"),
                      F.when(F.col("first.valid"), F.col("first.ingest_seq")).alias("first_seen_seq"))
    return kept.filter(~F.col("earliest_seq").eqNullSafe(F.col("first_seen_seq")))
