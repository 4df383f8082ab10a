"""Business analyses: delay shares, SLA targets, profitability, rankings, cohorts, profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import insights
from cargolens.operators.backlog import backlog_by_day
from cargolens.operators.homes import customer_displacement, home_regions
from cargolens.plans.dimensions import dim_customer, dim_product
from cargolens.plans.facts import base_fact, fact
from cargolens.plans.sqlparts import PRODUCT_DIM_SQL, div0_sql, with_fact
from cargolens.sources.locations import materialize, output_path
from cargolens.sources.sinks import write_table
from cargolens.sources.tables import read_carrier_master, read_table


def delay_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each destination region's share of all late orders."""
    return insights.delay_share(base_fact(spark, data_dir), ["dest_region"])


def sla_target_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's on-time ratio against the 90% target, with the gap and a breach flag."""
    return insights.sla_target_gap(base_fact(spark, data_dir), ["carrier_id"])


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.category_profitability(base_fact(spark, data_dir), dim_product(spark, data_dir))


def reallocation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall on-time ratio if 20% of TRP-01's Costa Norte deliveries had TRP-02's rate there."""
    return insights.reallocation_impact(base_fact(spark, data_dir))


def carrier_reallocation_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall on-time ratio if 20% of any carrier's deliveries into a region went to another one."""
    return insights.reallocation_scenarios(base_fact(spark, data_dir), read_carrier_master(spark, data_dir))


def carrier_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and overdue orders per carrier at the end of every calendar day."""
    return backlog_by_day(spark, base_fact(spark, data_dir))


def customer_region_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, how many customers have most orders sent outside their home region.

    Those customers are written as the table `displaced_customers`.
    """
    homes = home_regions(dim_customer(spark, data_dir), read_table(spark, data_dir, "customer_moves"))
    found = materialize(customer_displacement(base_fact(spark, data_dir), homes))
    write_table(found.where("displaced").drop("displaced"), output_path(spark, data_dir, "displaced_customers"))
    displaced = F.count_if("displaced")
    return found.groupBy("segment").agg(F.count("*").alias("customers"), displaced.alias("displaced_customers"),
                                        (displaced / F.count("*")).alias("displaced_ratio"))


def penalty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.penalty_exposure(base_fact(spark, data_dir))


def carrier_region_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.carrier_region_scorecard(base_fact(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_lifetime(base_fact(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cohort_retention(base_fact(spark, data_dir))


def repeat_order_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.repeat_order_share(base_fact(spark, data_dir))


def top_products_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_products_by_margin(base_fact(spark, data_dir), dim_product(spark, data_dir))


def top_customers_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_customers_by_sales(base_fact(spark, data_dir))


def negative_margin_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.negative_margin_orders(base_fact(spark, data_dir))


def late_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.late_delay_distribution(base_fact(spark, data_dir))


def weekday_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.weekday_profile(base_fact(spark, data_dir))


def cancellation_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cancellation_by_carrier_month(base_fact(spark, data_dir))


def carrier_monthly_otdr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.carrier_monthly_otdr(base_fact(spark, data_dir))


def weekly_otdr_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.weekly_otdr(base_fact(spark, data_dir))


def margin_bridge_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.margin_bridge(base_fact(spark, data_dir))


_DELIVERED = "count(*) FILTER (WHERE status = 'Entregado')"
_ON_TIME = "count(*) FILTER (WHERE status = 'Entregado' AND compliance = 'A Tiempo')"
_LATE_ANY = "count(*) FILTER (WHERE compliance = 'Atrasado')"
_YM = "CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month"
_IN_CALENDAR = "order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'"

DELAY_SHARE_BY_REGION_SQL = with_fact(f"""
, per AS (SELECT dest_region, {_LATE_ANY} AS late_orders FROM fact GROUP BY dest_region)
SELECT dest_region, late_orders,
       {div0_sql('late_orders', '(SELECT sum(late_orders) FROM per)')} AS late_share
FROM per
""")

SLA_TARGET_GAP_SQL = with_fact(f"""
, per AS (SELECT carrier_id, {_DELIVERED} AS delivered_orders, {_ON_TIME} AS on_time_orders
          FROM fact GROUP BY carrier_id)
SELECT carrier_id, delivered_orders, on_time_orders,
       {div0_sql('on_time_orders', 'delivered_orders')} AS otdr_ratio,
       {div0_sql('on_time_orders', 'delivered_orders')} - 0.90 AS gap,
       {div0_sql('on_time_orders', 'delivered_orders')} < 0.90 AS breach
FROM per
""")

CATEGORY_PROFITABILITY_SQL = with_fact(f"""
SELECT p.category, p.subcategory, avg(CAST(f.shipping_cost AS DOUBLE)) AS avg_shipping_cost,
       CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(f.margin) AS DECIMAL(38,2)) AS operating_margin,
       {div0_sql('sum(f.margin)', 'sum(f.sales_amount)')} AS margin_ratio
FROM fact f LEFT JOIN ({PRODUCT_DIM_SQL}) p ON f.product_id = p.product_id
GROUP BY p.category, p.subcategory
""")

REALLOCATION_IMPACT_SQL = with_fact(f"""
, c AS (
  SELECT {_DELIVERED} AS ad, {_ON_TIME} AS ao,
    count(*) FILTER (WHERE status = 'Entregado' AND dest_region = 'Costa Norte'
                     AND carrier_id = 'TRP-01') AS sd,
    count(*) FILTER (WHERE status = 'Entregado' AND compliance = 'A Tiempo'
                     AND dest_region = 'Costa Norte' AND carrier_id = 'TRP-01') AS so,
    count(*) FILTER (WHERE status = 'Entregado' AND dest_region = 'Costa Norte'
                     AND carrier_id = 'TRP-02') AS dd,
    count(*) FILTER (WHERE status = 'Entregado' AND compliance = 'A Tiempo'
                     AND dest_region = 'Costa Norte' AND carrier_id = 'TRP-02') AS do_
  FROM fact
)
SELECT {div0_sql('ao', 'ad')} AS current_otdr, sd AS src_delivered,
       {div0_sql('so', 'sd')} AS src_otdr, {div0_sql('do_', 'dd')} AS dst_otdr,
       {div0_sql(f"ao + 0.20 * sd * ({div0_sql('do_', 'dd')} - {div0_sql('so', 'sd')})", 'ad')}
         AS projected_otdr
FROM c
""")

PENALTY_EXPOSURE_SQL = with_fact("""
SELECT carrier_id, count(*) AS exposed_orders,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS exposed_sales
FROM fact
WHERE delivery_date IS NOT NULL AND promised_date IS NOT NULL
  AND delivery_date - promised_date > 2
GROUP BY carrier_id
""")

CARRIER_REGION_SCORECARD_SQL = with_fact(f"""
, per AS (
  SELECT carrier_id, dest_region, count(*) AS total_orders, {_DELIVERED} AS delivered_orders,
         {_ON_TIME} AS on_time_orders, {_LATE_ANY} AS late_n, avg(actual_days) AS avg_delivery_days
  FROM fact GROUP BY carrier_id, dest_region
)
SELECT carrier_id, dest_region, total_orders, delivered_orders, on_time_orders,
       {div0_sql('on_time_orders', 'delivered_orders')} AS otdr_ratio,
       {div0_sql('on_time_orders', 'delivered_orders')} < 0.90 AS breach,
       {div0_sql('late_n', 'total_orders')} AS delay_ratio, avg_delivery_days
FROM per
""")

CUSTOMER_LIFETIME_SUMMARY_SQL = with_fact(f"""
SELECT customer_id, count(*) AS total_orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(margin) AS DECIMAL(38,2)) AS operating_margin,
       {div0_sql(_ON_TIME, _DELIVERED)} AS otdr_ratio
FROM fact GROUP BY customer_id
""")

CUSTOMER_COHORT_RETENTION_SQL = with_fact(f"""
, rows_ AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
            FROM fact WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS cohort_month FROM rows_ GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
act AS (
  SELECT f.cohort_month,
         CAST(date_diff('month', f.cohort_month, r.m) AS INTEGER) AS months_since,
         count(DISTINCT r.customer_id) AS active_customers
  FROM rows_ r JOIN firsts f USING (customer_id) GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
       {div0_sql('a.active_customers', 's.cohort_size')} AS retention_ratio
FROM act a JOIN sizes s USING (cohort_month)
""")

REPEAT_ORDER_SHARE_BY_MONTH_SQL = with_fact(f"""
SELECT {_YM}, count(*) AS total_orders,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_order_seq > 1) AS repeat_orders,
       {div0_sql("count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_order_seq > 1)",
                 "count(*)")} AS repeat_share
FROM fact GROUP BY 1, 2
""")

TOP_PRODUCTS_BY_MARGIN_SQL = with_fact(f"""
, per AS (
  SELECT p.category, f.product_id, CAST(sum(f.margin) AS DECIMAL(38,2)) AS operating_margin,
         CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact f LEFT JOIN ({PRODUCT_DIM_SQL}) p ON f.product_id = p.product_id
  WHERE f.product_id IS NOT NULL GROUP BY p.category, f.product_id
  HAVING sum(f.margin) IS NOT NULL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category
                                    ORDER BY operating_margin DESC, product_id ASC) AS INTEGER) AS rank
  FROM per
)
SELECT category, rank, product_id, operating_margin, total_sales FROM ranked WHERE rank <= 10
""")

TOP_CUSTOMERS_BY_SALES_SQL = with_fact(f"""
, per AS (
  SELECT customer_id, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(sales_amount) IS NOT NULL
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id ASC) AS INTEGER) AS rank,
         customer_id, total_sales
  FROM per
)
SELECT rank, customer_id, total_sales,
       {div0_sql('total_sales', '(SELECT sum(sales_amount) FROM fact)')} AS sales_share
FROM ranked WHERE rank <= 20
""")

NEGATIVE_MARGIN_ORDERS_SQL = with_fact("""
SELECT order_id, carrier_id, product_id, sales_amount, shipping_cost, product_cost, margin
FROM fact WHERE margin < 0
""")

LATE_DELAY_DISTRIBUTION_SQL = with_fact("""
SELECT carrier_id, CAST(actual_days - promised_days AS INTEGER) AS delay_days, count(*) AS orders
FROM fact
WHERE compliance = 'Atrasado' AND actual_days IS NOT NULL AND promised_days IS NOT NULL
GROUP BY 1, 2
""")

WEEKDAY_ORDER_PROFILE_SQL = with_fact(f"""
SELECT dayname(order_date) AS day_name, count(*) AS total_orders,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
       {div0_sql(_ON_TIME, _DELIVERED)} AS otdr_ratio
FROM fact WHERE {_IN_CALENDAR} GROUP BY 1
""")

CANCELLATION_BY_CARRIER_MONTH_SQL = with_fact(f"""
SELECT carrier_id, {_YM}, count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'Cancelado') AS cancelled_orders,
       {div0_sql("count(*) FILTER (WHERE status = 'Cancelado')", "count(*)")} AS cancellation_ratio
FROM fact GROUP BY 1, 2, 3
""")

CARRIER_MONTHLY_OTDR_TREND_SQL = with_fact(f"""
SELECT carrier_id, {_YM}, {_DELIVERED} AS delivered_orders, {_ON_TIME} AS on_time_orders,
       {div0_sql(_ON_TIME, _DELIVERED)} AS otdr_ratio, avg(actual_days) AS avg_delivery_days
FROM fact GROUP BY 1, 2, 3
""")

WEEKLY_OTDR_BY_CARRIER_SQL = with_fact(f"""
SELECT carrier_id, CAST(year(order_date) AS INTEGER) AS year,
       CAST(weekofyear(order_date) AS INTEGER) AS iso_week,
       {_DELIVERED} AS delivered_orders, {_ON_TIME} AS on_time_orders,
       {div0_sql(_ON_TIME, _DELIVERED)} AS otdr_ratio
FROM fact WHERE {_IN_CALENDAR} GROUP BY 1, 2, 3
""")

MARGIN_BRIDGE_BY_MONTH_SQL = with_fact(f"""
SELECT {_YM}, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(product_cost) AS DECIMAL(38,2)) AS total_product_cost,
       CAST(sum(shipping_cost) AS DECIMAL(38,2)) AS total_logistics_cost,
       CAST(sum(margin) AS DECIMAL(38,2)) AS operating_margin,
       CAST(coalesce(sum(sales_amount), 0) - coalesce(sum(product_cost), 0)
            - coalesce(sum(shipping_cost), 0) - coalesce(sum(margin), 0) AS DECIMAL(38,2))
         AS unexplained_gap
FROM fact GROUP BY 1, 2
""")

