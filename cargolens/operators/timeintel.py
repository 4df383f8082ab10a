"""Calendar-true time comparisons: same period last year and year to date.

Every calendar period is a row, with or without orders. The fact is first
aggregated to one row per (slice, period); the period spine, the one-year
shift and the running year-to-date window all run on those aggregated rows,
never on order rows. The spine is generated by `explode(sequence(...))`
per observed slice, not by a join.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.functions.measures import delivered_count, delivered_on_time_count
from cargolens.functions.numeric import div0, money_sum
from cargolens.operators.dims import CALENDAR_END, CALENDAR_START, in_calendar
from cargolens.sources.locations import materialize

_GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def _period_of(date_col: Column, grain: str) -> Column:
    return F.trunc(date_col, grain) if grain != "day" else date_col


def _periods(grain: str, start: datetime.date, end: datetime.date) -> Column:
    """All period starts of the calendar at the grain, as an array column."""
    first = F.lit(start) if grain == "day" else F.trunc(F.lit(start), grain)
    last = F.lit(end) if grain == "day" else F.trunc(F.lit(end), grain)
    step = F.expr("INTERVAL 1 DAY") if grain == "day" else \
        F.expr(f"INTERVAL {_GRAIN_MONTHS[grain]} MONTH")
    return F.sequence(first, last, step)


def period_spine(spark: SparkSession, values: DataFrame, slice_cols: list[str], grain: str,
                 start: datetime.date = CALENDAR_START,
                 end: datetime.date = CALENDAR_END) -> DataFrame:
    """One row per observed slice value and calendar period, column `period`."""
    base = values.select(*slice_cols).distinct() if slice_cols else spark.range(1).select()
    return base.select(*slice_cols, F.explode(_periods(grain, start, end)).alias("period"))


def _aggregate(fact: DataFrame, slice_cols: list[str], grain: str, aggs: list[Column],
               start: datetime.date, end: datetime.date) -> DataFrame:
    """Sums per slice and period, stored; orders outside the calendar have a NULL period, which joins nothing."""
    period = F.when(in_calendar(F.col("order_date"), start, end), _period_of(F.col("order_date"), grain))
    return materialize(fact.groupBy(*slice_cols, period.alias("period")).agg(*aggs))


def _attach(spine: DataFrame, values: DataFrame, keys: list[str], shift_months: int = 0,
            rename: dict[str, str] | None = None) -> DataFrame:
    """Left-join period values onto the spine, NULL-safe on the slice keys.

    With `shift_months`, each period gets the value of the period that many
    months earlier; 29 February looks back to 28 February.
    """
    rename = rename or {}
    value_cols = [c for c in values.columns if c not in keys and c != "period"]
    vals = values.select(*keys, "period", *[F.col(c).alias(rename.get(c, c)) for c in value_cols])
    cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"v.{k}")) for k in keys] + \
        [F.add_months(F.col("s.period"), -shift_months) == F.col("v.period")]
    out_cols = [rename.get(c, c) for c in value_cols]
    return spine.alias("s").join(vals.alias("v"), cond, "left") \
        .select("s.*", *[F.col(f"v.{c}") for c in out_cols])


def sales_same_period_last_year(spark: SparkSession, fact: DataFrame, slice_cols: list[str],
                                grain: str = "month", start: datetime.date = CALENDAR_START,
                                end: datetime.date = CALENDAR_END) -> DataFrame:
    """Sales per slice and calendar period, beside the same period a year earlier.

    `sales_yoy_ratio` = (sales, NULL read as 0, − prior) ÷ prior, 0 when the
    prior is NULL or 0. Returns slice columns, `period`, `total_sales`,
    `sales_sply`, `sales_yoy_ratio`.
    """
    sales = _aggregate(fact, slice_cols, grain, [money_sum("sales_amount").alias("total_sales")],
                       start, end)
    spine = period_spine(spark, sales, slice_cols, grain, start, end)
    cur = _attach(spine, sales, slice_cols)
    both = _attach(cur, sales, slice_cols, shift_months=12, rename={"total_sales": "sales_sply"})
    growth = div0(F.coalesce(F.col("total_sales"), F.lit(0)) - F.col("sales_sply"), F.col("sales_sply"))
    return both.withColumn("sales_yoy_ratio", growth)


def otdr_same_period_last_year(spark: SparkSession, fact: DataFrame, slice_cols: list[str],
                               grain: str = "month", start: datetime.date = CALENDAR_START,
                               end: datetime.date = CALENDAR_END) -> DataFrame:
    """On-time delivery ratio per slice and period beside the same period a year earlier.

    Ratios are 0 with no deliveries or before the calendar; the delta is a
    difference of ratios.
    """
    counts = _aggregate(fact, slice_cols, grain, [delivered_count().alias("delivered_orders"),
                                                  delivered_on_time_count().alias("on_time_orders")],
                        start, end)
    ratio = counts.select(*slice_cols, "period",
                          div0(F.col("on_time_orders"), F.col("delivered_orders")).alias("otdr_ratio"))
    spine = period_spine(spark, counts, slice_cols, grain, start, end)
    cur = _attach(spine, counts, slice_cols)
    both = _attach(cur, ratio, slice_cols, shift_months=12, rename={"otdr_ratio": "otdr_sply_ratio"})
    delivered = F.coalesce(F.col("delivered_orders"), F.lit(0))
    on_time = F.coalesce(F.col("on_time_orders"), F.lit(0))
    otdr = div0(on_time, delivered)
    sply = F.coalesce(F.col("otdr_sply_ratio"), F.lit(0.0))
    return both.select(*slice_cols, "period", delivered.alias("delivered_orders"),
                       on_time.alias("on_time_orders"), otdr.alias("otdr_ratio"),
                       sply.alias("otdr_sply_ratio"), (otdr - sply).alias("otdr_yoy_delta"))


def year_to_date(spark: SparkSession, fact: DataFrame, slice_cols: list[str], grain: str = "month",
                 start: datetime.date = CALENDAR_START,
                 end: datetime.date = CALENDAR_END) -> DataFrame:
    """Sales and margin from 1 January through the end of each calendar period.

    Values carry forward through periods without orders; NULL until the
    year's first value. The running window is partitioned by slice and year
    and runs over at most one row per period.
    """
    sums = _aggregate(fact, slice_cols, grain, [money_sum("sales_amount").alias("_sales"),
                                                money_sum("margin").alias("_margin")], start, end)
    spine = period_spine(spark, sums, slice_cols, grain, start, end)
    filled = _attach(spine, sums, slice_cols)
    running = Window.partitionBy(*slice_cols, F.year("period")).orderBy("period") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(*slice_cols, "period",
                         F.sum("_sales").over(running).cast("decimal(38,2)").alias("sales_ytd"),
                         F.sum("_margin").over(running).cast("decimal(38,2)").alias("margin_ytd"))


def same_day_last_year(spark: SparkSession, fact: DataFrame, start: datetime.date = CALENDAR_START,
                       end: datetime.date = CALENDAR_END) -> DataFrame:
    """Sales and on-time ratio of every calendar day beside those of the same day a year earlier.

    29 February compares with 28 February, so no day compares with a 29
    February. Ratios and growth are 0 where their divisor is missing or 0.
    """
    daily = _aggregate(fact, [], "day", [money_sum("sales_amount").alias("total_sales"), div0(
        delivered_on_time_count(), delivered_count()).alias("otdr_ratio")], start, end)
    days = _attach(period_spine(spark, daily, [], "day", start, end), daily, [])
    both = _attach(days, daily, [], shift_months=12,
                   rename={"total_sales": "sales_sply", "otdr_ratio": "otdr_sply_ratio"})
    otdr, sply = (F.coalesce(c, F.lit(0.0)) for c in ("otdr_ratio", "otdr_sply_ratio"))
    growth = div0(F.coalesce("total_sales", F.lit(0)) - F.col("sales_sply"), F.col("sales_sply"))
    return both.select(F.col("period").alias("date"), "total_sales", "sales_sply", growth.alias("sales_yoy_ratio"),
                       otdr.alias("otdr_ratio"), sply.alias("otdr_sply_ratio"), (otdr - sply).alias("otdr_yoy_delta"))
