"""Dimension builds, the enriched star fact, and the two derivations re-aimed as joins."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators.dims import build_dim_carrier, build_dim_customer, build_dim_product
from cargolens.operators.enrich import enrich_star, promise_from_sla, region_from_customer
from cargolens.plans.facts import base_fact
from cargolens.plans.sqlparts import CUSTOMER_DIM_SQL, PRODUCT_DIM_SQL, with_fact
from cargolens.sources.locations import materialize
from cargolens.sources.tables import (read_carrier_master, read_customer_master,
                                      read_product_master)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with segment, region and tenure, as stored."""
    return build_dim_customer(read_customer_master(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product with category, subcategory, base price and base cost."""
    return build_dim_product(read_product_master(spark, data_dir))


def dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per carrier with its name and promised transit days."""
    return build_dim_carrier(read_carrier_master(spark, data_dir))


def star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer, product, carrier and calendar attributes.

    Customers and products are stored first: adaptive execution splits a hot
    key only if no aggregate lies between the join and its shuffles.
    """
    return enrich_star(base_fact(spark, data_dir), materialize(dim_customer(spark, data_dir)),
                       materialize(dim_product(spark, data_dir)), dim_carrier(spark, data_dir))


def sliced_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer's segment and its product's category and subcategory only."""
    customers = materialize(dim_customer(spark, data_dir).select("customer_id", "segment"))
    products = materialize(dim_product(spark, data_dir).select("product_id", "category", "subcategory"))
    return base_fact(spark, data_dir).join(customers, "customer_id", "left").join(products, "product_id", "left")


def star_enriched_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir)


def order_promise_from_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's promised date derived from its carrier's SLA, beside the stored promise."""
    return promise_from_sla(base_fact(spark, data_dir), dim_carrier(spark, data_dir))


def dest_region_from_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's customer home region beside the destination region it carries."""
    return region_from_customer(base_fact(spark, data_dir), materialize(dim_customer(spark, data_dir)))


DIM_CUSTOMER_BUILD_SQL = CUSTOMER_DIM_SQL
DIM_PRODUCT_BUILD_SQL = PRODUCT_DIM_SQL
DIM_CARRIER_BUILD_SQL = "SELECT carrier_id, carrier_name, sla_days FROM carrier_master"

STAR_ENRICHED_FACT_SQL = with_fact(f"""
SELECT f.order_id, f.customer_id, f.product_id, f.carrier_id, f.dest_region, f.order_date,
       f.status, f.compliance, f.sales_amount, f.shipping_cost, f.product_cost, f.margin,
       f.actual_days, f.promised_days, cu.segment, cu.region AS customer_region, cu.tenure_years,
       p.category, p.subcategory, c.carrier_name, c.sla_days,
       CASE WHEN f.order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
            THEN CAST(year(f.order_date) AS INTEGER) END AS year,
       CASE WHEN f.order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
            THEN CAST(quarter(f.order_date) AS INTEGER) END AS quarter,
       CASE WHEN f.order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
            THEN CAST(month(f.order_date) AS INTEGER) END AS month,
       CASE WHEN f.order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
            THEN CAST(weekofyear(f.order_date) AS INTEGER) END AS iso_week,
       CASE WHEN f.order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
            THEN dayname(f.order_date) END AS day_name
FROM fact f
LEFT JOIN ({CUSTOMER_DIM_SQL}) cu ON f.customer_id = cu.customer_id
LEFT JOIN ({PRODUCT_DIM_SQL}) p ON f.product_id = p.product_id
LEFT JOIN carrier_master c ON f.carrier_id = c.carrier_id
""")

PROMISE_FROM_SLA_SQL = with_fact("""
SELECT f.order_id, f.carrier_id, f.order_date, c.sla_days,
       CAST(f.order_date + c.sla_days AS DATE) AS sla_promised_date, f.promised_date
FROM fact f LEFT JOIN carrier_master c ON f.carrier_id = c.carrier_id
""")

DEST_REGION_FROM_CUSTOMER_SQL = with_fact(f"""
SELECT f.order_id, f.customer_id, f.dest_region, cu.region AS customer_region
FROM fact f LEFT JOIN ({CUSTOMER_DIM_SQL}) cu ON f.customer_id = cu.customer_id
""")
