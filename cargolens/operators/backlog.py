"""Orders that are still open, counted at the end of every calendar day."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens import labels
from cargolens.operators.dims import CALENDAR_END, CALENDAR_START
from cargolens.operators.timeintel import period_spine


def backlog_by_day(spark: SparkSession, fact: DataFrame, start: datetime.date = CALENDAR_START,
                   end: datetime.date = CALENDAR_END) -> DataFrame:
    """Open and overdue orders per carrier and calendar day, zero counts included.

    An order is open from its order date to the day before its delivery, or to
    the calendar's end while it is in transit, and overdue on the open days
    after its promised date. Orders with neither a delivery nor that status
    have no known end and are ignored.

    Each order only adds a change on the day it opens, becomes overdue or
    closes. The changes are summed per carrier and day before the shuffle, and
    a running sum over at most one row per day gives the counts.
    """
    first, after = F.lit(start), F.lit(end + datetime.timedelta(days=1))
    ends = F.when(F.col("delivery_date").isNotNull(), F.least("delivery_date", after)).when(
        F.col("status") == labels.IN_TRANSIT, after)
    spans = fact.select("carrier_id", ends.alias("closes"),
                        F.when(F.col("order_date").isNotNull(), F.greatest("order_date", first)).alias("opens"),
                        F.when(F.col("promised_date").isNotNull(), F.greatest(
                            F.date_add("promised_date", 1), "order_date", first)).alias("lapses"))
    is_open = F.coalesce(F.col("opens") < F.col("closes"), F.lit(False)).cast("long")
    is_overdue = F.coalesce((F.col("opens") < F.col("closes")) & (F.col("lapses") < F.col("closes")), F.lit(False)).cast("long")

    def change(day, opened, overdue):
        return F.struct(day.alias("period"), opened.alias("opened"), overdue.alias("lapsed"))
    none = F.lit(0).cast("long")
    # Every carrier keeps a row, on the first day if nowhere else.
    changes = spans.select("carrier_id", F.explode(F.array(
        change(F.when(is_open == 1, F.col("opens")).otherwise(first), is_open, none),
        change(F.when(is_overdue == 1, F.col("lapses")).otherwise(first), none, is_overdue),
        change(F.when(is_open == 1, F.col("closes")).otherwise(first), -is_open, -is_overdue))).alias("c"))
    daily = changes.groupBy("carrier_id", "c.period").agg(F.sum("c.opened").alias("opened"), F.sum("c.lapsed").alias("lapsed"))
    days = period_spine(spark, daily, ["carrier_id"], "day", start, end)
    running = Window.partitionBy("carrier_id").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.select("carrier_id", "period", none.alias("opened"), none.alias("lapsed")).unionByName(
        daily.where(F.col("period") < after)).groupBy("carrier_id", "period").agg(
        F.sum("opened").alias("opened"), F.sum("lapsed").alias("lapsed"))
    return filled.select("carrier_id", F.col("period").alias("date"), F.sum("opened").over(running).alias("open_orders"),
                         F.sum("lapsed").over(running).alias("overdue_orders"))
