"""Calendar-true comparisons with the same period last year, and year-to-date totals.

Periods come from the reporting calendar (2023-01-01 to 2026-12-31 by
default): every period is a row, and orders dated outside it are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import timeintel
from cargolens.operators.timeintel import (otdr_same_period_last_year, sales_same_period_last_year,
                                           year_to_date)
from cargolens.plans.facts import base_fact
from cargolens.plans.sqlparts import div0_sql, with_fact



def _year():
    return F.year("period").cast("int").alias("year")


def _month():
    return F.month("period").cast("int").alias("month")

_SALES_COLS = ["total_sales", "sales_sply", "sales_yoy_ratio"]


def sales_yoy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sales_same_period_last_year(spark, base_fact(spark, data_dir), [], "month")
    return out.select(_year(), _month(), *_SALES_COLS)


def sales_yoy_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sales_same_period_last_year(spark, base_fact(spark, data_dir), [], "quarter")
    return out.select(_year(), F.quarter("period").cast("int").alias("quarter"), *_SALES_COLS)


def sales_yoy_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sales_same_period_last_year(spark, base_fact(spark, data_dir), ["carrier_id"], "month")
    return out.select("carrier_id", _year(), _month(), *_SALES_COLS)


def sales_yoy_2025_by_region(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Monthly sales and YoY ratio per destination region, shown for one year.

    The year filter is applied after the comparison, so prior-year values are
    never filtered away.
    """
    out = sales_same_period_last_year(spark, base_fact(spark, data_dir), ["dest_region"], "month")
    return out.filter(F.year("period") == year).select("dest_region", _month(), *_SALES_COLS)


def otdr_yoy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    out = otdr_same_period_last_year(spark, base_fact(spark, data_dir), [], "month")
    return out.select(_year(), _month(), "delivered_orders", "on_time_orders", "otdr_ratio",
                      "otdr_sply_ratio", "otdr_yoy_delta")


def same_day_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day's sales and on-time ratio against the same day a year earlier."""
    return timeintel.same_day_last_year(spark, base_fact(spark, data_dir))


def ytd_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    out = year_to_date(spark, base_fact(spark, data_dir), [], "month")
    return out.select(_year(), _month(), "sales_ytd", "margin_ytd")


def ytd_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    out = year_to_date(spark, base_fact(spark, data_dir), [], "day")
    return out.select(F.col("period").alias("date"), "sales_ytd", "margin_ytd")


def _spine_sql(step: str, trunc: str) -> str:
    return (f"SELECT CAST(unnest(generate_series(date_trunc('{trunc}', DATE '2023-01-01'), "
            f"date_trunc('{trunc}', DATE '2026-12-31'), INTERVAL {step})) AS DATE) AS period")


def _sales_yoy_sql(trunc: str, step: str, slice_col: str | None) -> str:
    key = f"{slice_col}, " if slice_col else ""
    slices = f"(SELECT DISTINCT {slice_col} FROM fact) k, " if slice_col else ""
    kk = f"k.{slice_col}, " if slice_col else ""
    on_cur = f"a.{slice_col} IS NOT DISTINCT FROM s.{slice_col} AND " if slice_col else ""
    on_prev = f"b.{slice_col} IS NOT DISTINCT FROM s.{slice_col} AND " if slice_col else ""
    return with_fact(f"""
, agg AS (
  SELECT {key}CAST(date_trunc('{trunc}', order_date) AS DATE) AS period,
         CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
  GROUP BY ALL
),
spine AS (SELECT {kk}p.period FROM {slices}({_spine_sql(step, trunc)}) p)
SELECT s.*, a.total_sales, b.total_sales AS sales_sply,
       {div0_sql('coalesce(a.total_sales, 0) - b.total_sales', 'b.total_sales')} AS sales_yoy_ratio
FROM spine s
LEFT JOIN agg a ON {on_cur}a.period = s.period
LEFT JOIN agg b ON {on_prev}CAST(b.period + INTERVAL 12 MONTH AS DATE) = s.period
""")


def _select(sql: str, cols: str) -> str:
    return f"SELECT {cols} FROM ({sql}) t"


SALES_YOY_BY_MONTH_SQL = _select(
    _sales_yoy_sql("month", "1 MONTH", None),
    "CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, "
    "total_sales, sales_sply, sales_yoy_ratio")

SALES_YOY_BY_QUARTER_SQL = _select(
    _sales_yoy_sql("quarter", "3 MONTH", None),
    "CAST(year(period) AS INTEGER) AS year, CAST(quarter(period) AS INTEGER) AS quarter, "
    "total_sales, sales_sply, sales_yoy_ratio")

SALES_YOY_BY_CARRIER_MONTH_SQL = _select(
    _sales_yoy_sql("month", "1 MONTH", "carrier_id"),
    "carrier_id, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, "
    "total_sales, sales_sply, sales_yoy_ratio")

SALES_YOY_2025_BY_REGION_SQL = _select(
    _sales_yoy_sql("month", "1 MONTH", "dest_region"),
    "dest_region, CAST(month(period) AS INTEGER) AS month, total_sales, sales_sply, "
    "sales_yoy_ratio") + " WHERE year(period) = 2025"

OTDR_YOY_BY_MONTH_SQL = with_fact(f"""
, agg AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS period,
         count(*) FILTER (WHERE status = 'Entregado') AS d,
         count(*) FILTER (WHERE status = 'Entregado' AND compliance = 'A Tiempo') AS o
  FROM fact WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
  GROUP BY ALL
),
spine AS ({_spine_sql('1 MONTH', 'month')}),
joined AS (
  SELECT s.period, coalesce(a.d, 0) AS delivered_orders, coalesce(a.o, 0) AS on_time_orders,
         {div0_sql('coalesce(a.o, 0)', 'coalesce(a.d, 0)')} AS otdr_ratio,
         {div0_sql('coalesce(b.o, 0)', 'coalesce(b.d, 0)')} AS otdr_sply_ratio
  FROM spine s
  LEFT JOIN agg a ON a.period = s.period
  LEFT JOIN agg b ON CAST(b.period + INTERVAL 12 MONTH AS DATE) = s.period
)
SELECT CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
       delivered_orders, on_time_orders, otdr_ratio, otdr_sply_ratio,
       otdr_ratio - otdr_sply_ratio AS otdr_yoy_delta
FROM joined
""")


def _ytd_sql(trunc: str, step: str) -> str:
    return with_fact(f"""
, agg AS (
  SELECT CAST(date_trunc('{trunc}', order_date) AS DATE) AS period,
         sum(sales_amount) AS s, sum(margin) AS m
  FROM fact WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
  GROUP BY ALL
),
spine AS ({_spine_sql(step, trunc)})
SELECT sp.period,
       CAST(sum(a.s) OVER w AS DECIMAL(38,2)) AS sales_ytd,
       CAST(sum(a.m) OVER w AS DECIMAL(38,2)) AS margin_ytd
FROM spine sp LEFT JOIN agg a ON a.period = sp.period
WINDOW w AS (PARTITION BY year(sp.period) ORDER BY sp.period
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")


YTD_BY_MONTH_SQL = _select(
    _ytd_sql("month", "1 MONTH"),
    "CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, "
    "sales_ytd, margin_ytd")

YTD_BY_DAY_SQL = _select(_ytd_sql("day", "1 DAY"), "period AS date, sales_ytd, margin_ytd")
