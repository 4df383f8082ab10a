"""Dashboard measures for the grand total and for each slice, and the dashboard table refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens import labels
from cargolens.operators.evaluate import evaluate, measure_cube, measures_from, merged_parts, summarize
from cargolens.plans.dimensions import dim_customer, dim_product, sliced_fact
from cargolens.plans.facts import base_fact
from cargolens.plans.sqlparts import (CUSTOMER_DIM_SQL, MEASURES_SQL, PRODUCT_DIM_SQL, div0_sql,
                                      with_fact)
from cargolens.sources.locations import materialize, output_path
from cargolens.sources.sinks import read_written, write_table
from cargolens.sources.tables import read_customer_master


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("order_date").cast("int"),
                           "month": F.month("order_date").cast("int")})


def _by_attributes(orders: DataFrame, key: str, dimension: DataFrame, by: list[str]) -> DataFrame:
    """Measures by attributes of a dimension, which meets one row of sums per key instead of the orders."""
    parts = summarize(orders, [key]).join(dimension.select(key, *by), key, "left")
    return measures_from(parts.groupBy(*by).agg(*merged_parts()), by)


def measures_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen measures over the whole order fact."""
    return evaluate(base_fact(spark, data_dir))


def measures_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(base_fact(spark, data_dir), ["carrier_id"])


def measures_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(base_fact(spark, data_dir), ["dest_region"])


def measures_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures for every customer; the aggregate combines map-side, so a hot account is cheap."""
    return evaluate(base_fact(spark, data_dir), ["customer_id"])


def measures_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per segment and home region; orders are summed up per customer before the join."""
    customers = dim_customer(spark, data_dir).select("customer_id", "segment", F.col("region").alias("customer_region"))
    return _by_attributes(base_fact(spark, data_dir), "customer_id", customers, ["segment", "customer_region"])


def measures_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per category and subcategory; orders are summed up per product before the join."""
    return _by_attributes(base_fact(spark, data_dir), "product_id", dim_product(spark, data_dir), ["category", "subcategory"])


def measures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(_year_month(base_fact(spark, data_dir)), ["year", "month"])


def quarterly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    f = base_fact(spark, data_dir).withColumns({"year": F.year("order_date").cast("int"),
                                            "quarter": F.quarter("order_date").cast("int")})
    return evaluate(f, ["year", "quarter"])


def measures_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per stored status; status-filtered measures ignore the status slice."""
    return evaluate(base_fact(spark, data_dir), ["status"])


def wholesale_2025_by_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen measures of wholesale customers' 2025 orders per compliance class.

    The filter on year and segment always holds, while a measure's own
    compliance condition replaces the slice.
    """
    wholesale = read_customer_master(spark, data_dir).where(F.col("segment") == labels.WHOLESALE)
    orders = base_fact(spark, data_dir).where(F.year("order_date") == 2025).join(wholesale, "customer_id", "left_semi")
    return evaluate(orders, ["compliance"], ["total_orders", "delivered_orders", "on_time_orders", "late_orders",
                                             "otdr_ratio", "total_sales", "avg_delay_days"])


def kpi_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All measures per order month, carrier and destination region, written as the
    dashboard table, replacing the previous refresh."""
    table = evaluate(_year_month(base_fact(spark, data_dir)), ["year", "month", "carrier_id", "dest_region"])
    path = write_table(table, output_path(spark, data_dir, "kpi_dashboard"))
    return read_written(spark, path)


CUBE_SLICERS = ["year", "carrier_id", "dest_region", "segment", "category"]


def dashboard_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All measures for every combination of the dashboard's slicers, totals included, written as a table.

    Any slice the dashboard can pick is then one lookup by `grain` and values.
    """
    orders = sliced_fact(spark, data_dir).withColumn("year", F.year("order_date").cast("int"))
    path = write_table(measure_cube(orders, CUBE_SLICERS), output_path(spark, data_dir, "measure_cube"))
    return read_written(spark, path)


# The operations page: the two slicers of each visual.
OPERATIONS_VISUALS = {
    "carrier_status": ["carrier_id", "status"],
    "region_compliance": ["dest_region", "compliance"],
    "status_compliance": ["status", "compliance"],
}
OPERATIONS_MEASURES = ["total_orders", "delivered_orders", "on_time_orders", "late_orders", "otdr_ratio",
                       "cancellation_ratio", "total_sales", "avg_delivery_days", "avg_delay_days"]


def operations_page_refresh(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """The operations page's three visuals over one year's orders, written as a table.

    The year holds for every measure; a slice by status or compliance gives way
    to a measure's own condition. Orders are summed up once for all visuals.
    """
    slicers = sorted({c for pair in OPERATIONS_VISUALS.values() for c in pair})
    parts = materialize(summarize(base_fact(spark, data_dir).where(F.year("order_date") == year), slicers))
    page = None
    for visual, by in OPERATIONS_VISUALS.items():
        rows = measures_from(parts.groupBy(*by).agg(*merged_parts()), by, OPERATIONS_MEASURES).select(
            F.lit(visual).alias("visual"), F.col(by[0]).alias("value_a"), F.col(by[1]).alias("value_b"), *OPERATIONS_MEASURES)
        page = rows if page is None else page.unionByName(rows)
    return read_written(spark, write_table(page, output_path(spark, data_dir, "operations_page")))


MEASURES_GRAND_TOTAL_SQL = with_fact(f"SELECT {MEASURES_SQL} FROM fact")
MEASURES_BY_CARRIER_SQL = with_fact(f"SELECT carrier_id, {MEASURES_SQL} FROM fact GROUP BY carrier_id")
MEASURES_BY_REGION_SQL = with_fact(f"SELECT dest_region, {MEASURES_SQL} FROM fact GROUP BY dest_region")
MEASURES_BY_CUSTOMER_SQL = with_fact(
    f"SELECT customer_id, {MEASURES_SQL} FROM fact GROUP BY customer_id")
MEASURES_BY_CUSTOMER_SEGMENT_SQL = with_fact(f"""
SELECT cu.segment, cu.region AS customer_region, {MEASURES_SQL}
FROM fact LEFT JOIN ({CUSTOMER_DIM_SQL}) cu ON fact.customer_id = cu.customer_id
GROUP BY cu.segment, cu.region
""")
MEASURES_BY_PRODUCT_CATEGORY_SQL = with_fact(f"""
SELECT p.category, p.subcategory, {MEASURES_SQL}
FROM fact LEFT JOIN ({PRODUCT_DIM_SQL}) p ON fact.product_id = p.product_id
GROUP BY p.category, p.subcategory
""")
MEASURES_BY_MONTH_SQL = with_fact(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       {MEASURES_SQL}
FROM fact GROUP BY 1, 2
""")
QUARTERLY_KPIS_SQL = with_fact(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       {MEASURES_SQL}
FROM fact GROUP BY 1, 2
""")
KPI_DASHBOARD_REFRESH_SQL = with_fact(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       carrier_id, dest_region, {MEASURES_SQL}
FROM fact GROUP BY 1, 2, 3, 4
""")
MEASURES_BY_STATUS_SQL = with_fact(f"""
, slice AS (SELECT status, {MEASURES_SQL} FROM fact GROUP BY status),
whole AS (
  SELECT count(*) FILTER (WHERE status = 'Entregado') AS d,
         count(*) FILTER (WHERE status = 'Entregado' AND compliance = 'A Tiempo') AS o,
         count(*) FILTER (WHERE status = 'Entregado' AND compliance = 'Atrasado') AS l,
         count(*) FILTER (WHERE status = 'Cancelado') AS c
  FROM fact
)
SELECT s.status, s.total_orders, w.d AS delivered_orders, w.o AS on_time_orders,
       w.l AS late_orders, {div0_sql('w.o', 'w.d')} AS otdr_ratio,
       {div0_sql('w.c', 's.total_orders')} AS cancellation_ratio,
       s.total_sales, s.total_product_cost, s.total_logistics_cost, s.operating_margin,
       s.margin_ratio, s.average_ticket, s.avg_delivery_days, s.avg_promised_days, s.avg_delay_days
FROM slice s, whole w
""")

_GRAIN_SQL = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE_SLICERS)
DASHBOARD_MEASURE_CUBE_SQL = with_fact(f"""
, sliced AS (
  SELECT fact.*, CAST(year(order_date) AS INTEGER) AS year, cu.segment, p.category
  FROM fact LEFT JOIN ({CUSTOMER_DIM_SQL}) cu ON fact.customer_id = cu.customer_id
  LEFT JOIN ({PRODUCT_DIM_SQL}) p ON fact.product_id = p.product_id
)
SELECT coalesce(nullif(concat_ws('+', {_GRAIN_SQL}), ''), 'total') AS grain, {", ".join(CUBE_SLICERS)}, {MEASURES_SQL}
FROM sliced GROUP BY CUBE ({", ".join(CUBE_SLICERS)})
""")


def _visual_sql(visual: str, a: str, b: str) -> str:
    """Each measure as a query of its own over the orders that its conditions leave."""
    def count(condition: str, own: tuple[str, ...]) -> str:
        kept = " AND ".join(f"g.{c} IS NOT DISTINCT FROM s.{c}" for c in (a, b) if c not in own) or "true"
        return f"(SELECT {condition} FROM g WHERE {kept})"
    both = ("status", "compliance")
    delivered = count("count(*) FILTER (WHERE g.status = 'Entregado')", ("status",))
    on_time = count("count(*) FILTER (WHERE g.status = 'Entregado' AND g.compliance = 'A Tiempo')", both)
    late = count("count(*) FILTER (WHERE g.status = 'Entregado' AND g.compliance = 'Atrasado')", both)
    cancelled = count("count(*) FILTER (WHERE g.status = 'Cancelado')", ("status",))
    delay = count("avg(g.actual_days - coalesce(g.promised_days, 0)) FILTER (WHERE g.compliance = 'Atrasado')", ("compliance",))
    return f"""
SELECT '{visual}' AS visual, {a} AS value_a, {b} AS value_b, total_orders, {delivered} AS delivered_orders,
       {on_time} AS on_time_orders, {late} AS late_orders, {div0_sql(on_time, delivered)} AS otdr_ratio,
       {div0_sql(cancelled, 'total_orders')} AS cancellation_ratio, total_sales, avg_delivery_days, {delay} AS avg_delay_days
FROM (SELECT {a}, {b}, count(*) AS total_orders, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
             avg(actual_days) AS avg_delivery_days FROM g GROUP BY ALL) s"""


OPERATIONS_PAGE_REFRESH_SQL = with_fact(", g AS (SELECT * FROM fact WHERE year(order_date) = 2025)" + " UNION ALL ".join(
    _visual_sql(visual, *by) for visual, by in OPERATIONS_VISUALS.items()))
