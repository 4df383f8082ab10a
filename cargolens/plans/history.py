"""Jobs on how raw rows change over time and how their spelling is repaired."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators.restatement import CORRECTABLE_COLUMNS, correction_log, monthly_restatement
from cargolens.operators.spelling import SPELLED_COLUMNS, apply_repairs, spelling_repairs
from cargolens.plans.sqlparts import TYPED_STAGING_SQL
from cargolens.sources.locations import materialize, output_path
from cargolens.sources.sinks import write_table
from cargolens.sources.tables import read_staging


def monthly_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order month's orders, sales and margin as they stood at the end of each month with exports."""
    return monthly_restatement(read_staging(spark, data_dir))


def order_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that changed between one export of an order and its next, before and after."""
    return correction_log(read_staging(spark, data_dir))


def staging_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging with case and outer spaces of ids and labels repaired, and list every repair."""
    staging = read_staging(spark, data_dir)
    repairs = materialize(spelling_repairs(staging))
    write_table(apply_repairs(staging, repairs), output_path(spark, data_dir, "staging_repaired"))
    return repairs


MONTHLY_SALES_RESTATEMENT_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', exported_at) AS DATE) AS report_month FROM shipment_staging),
typed AS (SELECT t.*, s.exported_at FROM ({TYPED_STAGING_SQL}) t
          JOIN (SELECT DISTINCT ingest_seq, exported_at FROM shipment_staging) s USING (ingest_seq)),
kept AS (
  SELECT report_month, order_date, sales_amount, sales_amount - shipping_cost - product_cost AS margin,
         row_number() OVER (PARTITION BY report_month, order_id ORDER BY order_date, ingest_seq) AS rn
  FROM typed JOIN months ON exported_at < report_month + INTERVAL 1 MONTH
  WHERE order_date IS NOT NULL AND sales_amount > 0
)
SELECT report_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS total_orders,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales, CAST(sum(margin) AS DECIMAL(38,2)) AS total_margin
FROM kept WHERE rn = 1 GROUP BY 1, 2
"""

ORDER_CORRECTION_LOG_SQL = """
WITH once AS (SELECT DISTINCT * FROM shipment_staging WHERE order_id IS NOT NULL)
""" + " UNION ALL ".join(f"""
SELECT order_id, ingest_seq, exported_at, '{c}' AS column_name, CAST(old_value AS VARCHAR) AS old_value, CAST({c} AS VARCHAR) AS new_value
FROM (SELECT *, lag({c}) OVER w AS old_value, row_number() OVER w AS n FROM once WINDOW w AS (PARTITION BY order_id ORDER BY ingest_seq))
WHERE n > 1 AND {c} IS DISTINCT FROM old_value""" for c in CORRECTABLE_COLUMNS)

STAGING_SPELLING_REPAIR_SQL = "WITH spelled AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS stored_value, count(*) AS rows FROM shipment_staging WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in SPELLED_COLUMNS) + """),
ranked AS (
  SELECT *, first_value(stored_value) OVER (PARTITION BY column_name, lower(trim(stored_value, ' ')) ORDER BY rows DESC, stored_value)
    AS repaired_value FROM spelled
)
SELECT column_name, stored_value, repaired_value, rows FROM ranked WHERE stored_value <> repaired_value
"""
