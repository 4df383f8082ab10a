"""Data quality reports over raw staging and the order fact."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import quality
from cargolens.plans.dimensions import dim_carrier, dim_customer
from cargolens.plans.facts import base_fact
from cargolens.plans.sqlparts import (CUSTOMER_DIM_SQL, FACT_EARLIEST_SQL, TYPED_STAGING_SQL,
                                      parsed_date_sql, with_fact)
from cargolens.sources.locations import materialize, output_path
from cargolens.sources.sinks import read_written, write_table
from cargolens.sources.tables import (read_carrier_master, read_customer_master,
                                      read_product_master, read_staging)


def staging_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staging rows the fact build rejects, with the reason.

    Valid rows are written on unchanged to their own table; the quarantine
    table is written and returned.
    """
    valid, rejected = quality.split_valid(read_staging(spark, data_dir))
    write_table(valid, output_path(spark, data_dir, "staging_valid"))
    path = write_table(rejected, output_path(spark, data_dir, "staging_quarantine"))
    return read_written(spark, path)


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_order_conflicts(read_staging(spark, data_dir))


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_references(base_fact(spark, data_dir), read_customer_master(spark, data_dir),
                                     read_product_master(spark, data_dir),
                                     read_carrier_master(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_summary(read_staging(spark, data_dir), read_carrier_master(spark, data_dir))


def sla_promise_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.promise_mismatch(base_fact(spark, data_dir), dim_carrier(spark, data_dir))


def region_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.region_mismatch(base_fact(spark, data_dir), materialize(dim_customer(spark, data_dir)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(read_staging(spark, data_dir))


def fact_build_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders where the two cleaning routes keep different staging rows or one loses the order."""
    return quality.route_differences(read_staging(spark, data_dir))


STAGING_INGEST_VALIDATION_SQL = f"""
SELECT ingest_seq, order_id, order_date AS order_date_text, sales_amount,
       CASE WHEN {parsed_date_sql('order_date')} IS NULL THEN 'missing_order_date'
            ELSE 'non_positive_sales' END AS reason
FROM shipment_staging
WHERE {parsed_date_sql('order_date')} IS NULL OR sales_amount IS NULL OR sales_amount <= 0
"""

DUPLICATE_ORDER_CONFLICTS_SQL = """
SELECT order_id, count(*) AS staging_rows,
       count(DISTINCT (customer_id, product_id, carrier_id, dest_region, sales_amount,
                       shipping_cost, product_cost, order_date, promised_date, delivery_date,
                       status)) AS versions,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM shipment_staging WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT (customer_id, product_id, carrier_id, dest_region, sales_amount,
                       shipping_cost, product_cost, order_date, promised_date, delivery_date,
                       status)) > 1
"""


def _orphan_sql(name: str, key: str, master: str) -> str:
    return f"""
SELECT '{name}' AS reference,
       count(*) FILTER (WHERE f.{key} IS NOT NULL AND m.{key} IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN f.{key} IS NOT NULL AND m.{key} IS NULL THEN f.{key} END) AS orphan_ids,
       count(*) FILTER (WHERE f.{key} IS NULL) AS null_rows
FROM fact f LEFT JOIN (SELECT DISTINCT {key} FROM {master}) m ON f.{key} = m.{key}"""


ORPHAN_REFERENCE_REPORT_SQL = with_fact(
    _orphan_sql("customer", "customer_id", "customer_master") + "\nUNION ALL" +
    _orphan_sql("product", "product_id", "product_master") + "\nUNION ALL" +
    _orphan_sql("carrier", "carrier_id", "carrier_master"))

DATA_QUALITY_SUMMARY_SQL = f"""
WITH t AS (
  SELECT s.*, {parsed_date_sql('s.order_date')} AS od, {parsed_date_sql('s.delivery_date')} AS dd,
         c.carrier_id AS known
  FROM shipment_staging s LEFT JOIN carrier_master c ON s.carrier_id = c.carrier_id
),
flags AS (
  SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id_null,
         count(*) FILTER (WHERE order_date IS NULL) AS order_date_null,
         count(*) FILTER (WHERE order_date IS NOT NULL AND od IS NULL) AS order_date_invalid,
         count(*) FILTER (WHERE sales_amount <= 0) AS sales_not_positive,
         count(*) FILTER (WHERE sales_amount IS NULL) AS sales_null,
         count(*) FILTER (WHERE shipping_cost IS NULL OR product_cost IS NULL) AS cost_null,
         count(*) FILTER (WHERE status IS NULL) AS status_null,
         count(*) FILTER (WHERE status IS NOT NULL
                          AND status NOT IN ('Entregado', 'Cancelado', 'En Ruta')) AS status_other,
         count(*) FILTER (WHERE dd < od) AS delivery_before_order,
         count(*) FILTER (WHERE carrier_id IS NOT NULL AND known IS NULL) AS carrier_unknown,
         count(*) - count(DISTINCT ingest_seq) AS resent_copy
  FROM t
)
SELECT check_name, CAST(rows AS BIGINT) AS rows FROM flags
UNPIVOT (rows FOR check_name IN (order_id_null, order_date_null, order_date_invalid,
  sales_not_positive, sales_null, cost_null, status_null, status_other, delivery_before_order,
  carrier_unknown, resent_copy))
"""

SLA_PROMISE_MISMATCH_SQL = with_fact("""
SELECT f.order_id, f.carrier_id, f.promised_days, c.sla_days,
       CAST(f.promised_days - c.sla_days AS INTEGER) AS diff_days
FROM fact f JOIN carrier_master c ON f.carrier_id = c.carrier_id
WHERE f.promised_days IS NOT NULL AND c.sla_days IS NOT NULL AND f.promised_days <> c.sla_days
""")

REGION_MISMATCH_SQL = with_fact(f"""
SELECT f.order_id, f.customer_id, f.dest_region, cu.region AS customer_region
FROM fact f JOIN ({CUSTOMER_DIM_SQL}) cu ON f.customer_id = cu.customer_id
WHERE f.dest_region IS NOT NULL AND cu.region IS NOT NULL AND f.dest_region <> cu.region
""")

LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (
  SELECT CAST(timezone('UTC', exported_at) AS DATE) AS ed, {parsed_date_sql('order_date')} AS od
  FROM shipment_staging
)
SELECT CAST(year(ed) AS INTEGER) AS export_year, CAST(month(ed) AS INTEGER) AS export_month,
       count(*) AS late_rows, CAST(max(ed - od) AS INTEGER) AS max_lag_days
FROM t WHERE ed - od > 30 GROUP BY 1, 2
"""

FACT_BUILD_RECONCILIATION_SQL = f"""
WITH typed AS ({TYPED_STAGING_SQL}),
e AS (
  SELECT order_id, ingest_seq AS earliest_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date, ingest_seq) AS rn
    FROM typed WHERE order_date IS NOT NULL AND sales_amount > 0) WHERE rn = 1
),
s AS (
  SELECT order_id, ingest_seq AS first_seen_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn FROM typed)
  WHERE rn = 1 AND order_date IS NOT NULL AND sales_amount > 0
)
SELECT coalesce(e.order_id, s.order_id) AS order_id, e.earliest_seq, s.first_seen_seq
FROM e FULL OUTER JOIN s ON e.order_id IS NOT DISTINCT FROM s.order_id
WHERE e.earliest_seq IS DISTINCT FROM s.first_seen_seq
"""

del FACT_EARLIEST_SQL
