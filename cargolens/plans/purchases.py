"""Jobs on customers and their purchases: where they lived, double entries, returns and reach."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators.homes import home_region_history, region_on_order_day
from cargolens.operators.purchases import double_entries, monthly_customer_sketches, reach_of_spans, returns_after_delivery
from cargolens.plans.dimensions import dim_customer
from cargolens.plans.facts import base_fact
from cargolens.plans.sqlparts import CUSTOMER_DIM_SQL, with_fact
from cargolens.sources.locations import output_path
from cargolens.sources.sinks import read_written, write_table
from cargolens.sources.tables import read_table


def home_region_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of customers' home regions, and give every order the region of its day."""
    history = home_region_history(dim_customer(spark, data_dir), read_table(spark, data_dir, "customer_moves"))
    stored = read_written(spark, write_table(history, output_path(spark, data_dir, "home_regions")))
    return region_on_order_day(base_fact(spark, data_dir), stored)


def double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that repeat the customer, product and amount of one up to three days before."""
    return double_entries(base_fact(spark, data_dir))


def return_after_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers order again within 90 days of a delivery, by segment and compliance."""
    return returns_after_delivery(base_fact(spark, data_dir), dim_customer(spark, data_dir))


def customer_reach_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary of customers per month and estimate from them how many each span of months reached."""
    sketches = monthly_customer_sketches(base_fact(spark, data_dir))
    return reach_of_spans(read_written(spark, write_table(sketches, output_path(spark, data_dir, "customer_sketches"))))


HOME_REGION_AT_ORDER_SQL = with_fact(f"""
SELECT f.order_id, f.customer_id, f.order_date, f.dest_region, coalesce(
  (SELECT arg_max(m.region, (m.moved_on, m.move_id)) FROM customer_moves m
   WHERE m.customer_id = f.customer_id AND m.moved_on <= f.order_date AND m.region IS NOT NULL), cu.region) AS home_region
FROM fact f LEFT JOIN ({CUSTOMER_DIM_SQL}) cu ON f.customer_id = cu.customer_id
""")

DOUBLE_ENTERED_ORDERS_SQL = with_fact("""
, placed AS (SELECT *, row_number() OVER (ORDER BY order_date, order_id NULLS LAST) AS pos FROM fact),
pairs AS (
  SELECT b.order_id, a.order_id AS earlier_order_id, b.customer_id, b.product_id, b.sales_amount, b.order_date,
         CAST(b.order_date - a.order_date AS INTEGER) AS days_apart, row_number() OVER (PARTITION BY b.pos ORDER BY a.pos DESC) AS rn
  FROM placed a JOIN placed b ON a.customer_id = b.customer_id AND a.product_id = b.product_id AND a.sales_amount = b.sales_amount
   AND a.pos < b.pos AND b.order_date - a.order_date <= 3
)
SELECT * EXCLUDE (rn) FROM pairs WHERE rn = 1
""")

RETURN_AFTER_LATE_DELIVERY_SQL = with_fact(f"""
, placed AS (SELECT *, row_number() OVER () AS pos FROM fact),
counted AS (
  SELECT cu.segment, f.compliance, EXISTS (
    SELECT 1 FROM placed o WHERE o.customer_id = f.customer_id AND o.pos <> f.pos
     AND o.order_date > f.delivery_date AND o.order_date <= f.delivery_date + 90) AS followed
  FROM placed f LEFT JOIN ({CUSTOMER_DIM_SQL}) cu ON f.customer_id = cu.customer_id
  WHERE f.customer_id IS NOT NULL AND f.delivery_date <= (SELECT max(order_date) FROM fact) - 90
)
SELECT segment, compliance, count(*) AS deliveries, count(*) FILTER (WHERE followed) AS followed_deliveries,
       avg(CAST(followed AS INTEGER)) AS return_ratio FROM counted GROUP BY segment, compliance
""")

# The exact counts that the estimates come close to.
EXACT_REACH_SQL = with_fact("""
, m AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT f.customer_id) AS customers
FROM m a JOIN m b ON a.month <= b.month JOIN fact f ON f.order_date >= a.month AND f.order_date < b.month + INTERVAL 1 MONTH
GROUP BY ALL
""")
