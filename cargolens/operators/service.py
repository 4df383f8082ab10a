"""What goes with late deliveries, when a carrier's service changed, and what promises would have held."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import month_start
from cargolens.functions.measures import is_delivered, is_late, is_on_time
from cargolens.operators.homes import same_region
from cargolens.operators.sequence import order_positions, running_count


def late_drivers(deliveries: DataFrame, attributes: list[str]) -> DataFrame:
    """Late ratio, and lift over all deliveries, for every value and every pair of values of the attributes.

    Deliveries are counted once per combination of all attributes; values and
    pairs are summed up from these counts. An attribute that is not in a row's
    grouping is told from an observed NULL by the grouping, not by the value.
    """
    cells = deliveries.groupBy(*attributes).agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_late()).alias("late_orders"))
    sets = [[a] for a in attributes] + [list(pair) for pair in combinations(attributes, 2)]
    here = [F.when(F.grouping(a) == 0, F.struct(F.lit(a).alias("name"), F.col(a).cast("string").alias("value"))) for a in attributes]
    summed = cells.groupingSets([[F.col(a) for a in s] for s in [*sets, []]], *attributes).agg(
        F.array_compact(F.array(*here)).alias("by"), F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"))
    # The empty grouping holds the total; the window runs on one row per value or pair.
    whole = Window.partitionBy(F.lit(1))
    total = F.max(F.when(F.size("by") == 0, F.col("late_orders") / F.col("orders"))).over(whole)
    ratio = F.col("late_orders") / F.col("orders")
    a, b = F.get("by", F.lit(0)), F.get("by", F.lit(1))
    return summed.withColumn("total", total).where(F.size("by") > 0).select(
        a.getField("name").alias("attribute_a"), a.getField("value").alias("value_a"),
        b.getField("name").alias("attribute_b"), b.getField("value").alias("value_b"),
        "orders", "late_orders", ratio.alias("late_ratio"), F.when(F.col("total") > 0, ratio / F.col("total")).alias("lift"))


def late_streaks(deliveries: DataFrame) -> DataFrame:
    """Each carrier's longest run of late deliveries, and the run its last delivery is in.

    Deliveries stand by order date, then order id. All late ones with equally
    many on-time ones before them are one streak, so streaks are plain groups
    once on-time deliveries are counted, and a carrier's rows never meet in one task.
    """
    rows = deliveries.select("carrier_id", "order_date", "order_id", (~F.coalesce(is_late(), F.lit(False))).alias("ok"))
    counted = running_count(order_positions(rows, ["carrier_id"]), ["carrier_id"], "pos", "ok", "before")
    late = ~F.col("ok")
    streaks = counted.groupBy("carrier_id", "before").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("length"),
        F.min(F.when(late, F.col("order_date"))).alias("start"), F.max(F.when(late, F.col("order_date"))).alias("end"))
    longest = F.max(F.struct("length", (-F.col("before")).alias("first"), "start", "end"))
    return streaks.groupBy("carrier_id").agg(
        F.sum("rows").alias("deliveries"), longest.alias("s"), F.max_by("length", "before").alias("current_streak")).select(
        "carrier_id", "deliveries", F.col("s.length").alias("longest_streak"), F.col("s.start").alias("streak_start"),
        F.col("s.end").alias("streak_end"), "current_streak")


def cut_series(delivered: np.ndarray, on_time: np.ndarray, cut_cost: float) -> list[tuple[int, int]]:
    """Cut a series into stretches (start, end) at the least cost.

    A stretch costs the surprise of its on-time and late deliveries under its
    own ratio; every cut costs `cut_cost`.
    """
    n, k = (np.concatenate([[0.0], np.cumsum(x)]) for x in (delivered, on_time))

    def surprise(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return -part * np.log(np.where(part > 0, part / whole, 1.0))
    least, start = np.zeros(len(n)), np.zeros(len(n), int)
    least[0] = -cut_cost
    for end in range(1, len(n)):
        whole, good = n[end] - n[:end], k[end] - k[:end]
        cost = least[:end] + cut_cost + surprise(good, whole) + surprise(whole - good, whole)
        start[end] = cost.argmin()
        least[end] = cost[start[end]]
    stretches, end = [], len(n) - 1
    while end:
        stretches.append((int(start[end]), end))
        end = int(start[end])
    return stretches[::-1]


def service_changes(fact: DataFrame, settle_days: int = 28, cut_cost: float = 10.0) -> DataFrame:
    """Stretches of weeks over which a carrier's on-time ratio held, and its change from each to the next.

    Counts delivered orders at least `settle_days` before the last order day.
    Orders are summed up per carrier and week first: a carrier's series has one
    row per week of the calendar, however many orders it has.
    """
    last = fact.agg(F.max("order_date")).scalar()
    weekly = (fact.where(is_delivered() & (F.col("order_date") <= F.date_sub(last, settle_days)))
              .groupBy("carrier_id", F.trunc("order_date", "week").alias("week"))
              .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(is_on_time()).alias("on_time")))

    def stretches(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week")
        found = [(weeks.carrier_id.iloc[0], weeks.week.iloc[a], weeks.week.iloc[b - 1], int(weeks.delivered.iloc[a:b].sum()),
                  int(weeks.on_time.iloc[a:b].sum())) for a, b in cut_series(weeks.delivered.to_numpy(), weeks.on_time.to_numpy(), cut_cost)]
        return pd.DataFrame(found, columns=["carrier_id", "first_week", "last_week", "delivered_orders", "on_time_orders"])
    found = weekly.groupBy("carrier_id").applyInPandas(
        stretches, "carrier_id string, first_week date, last_week date, delivered_orders bigint, on_time_orders bigint")
    ratio = F.col("on_time_orders") / F.col("delivered_orders")
    return found.withColumn("otdr_ratio", ratio).withColumn(
        "otdr_change", F.col("otdr_ratio") - F.lag("otdr_ratio").over(Window.partitionBy("carrier_id").orderBy("first_week")))


def promise_backtest(deliveries: DataFrame, percent: int = 90, months: int = 12) -> DataFrame:
    """Per lane and order month: the days that `percent` % of the lane's past deliveries met, and how often they then held.

    A lane is a carrier and a destination region. The past is what was delivered in the
    `months` months before. Orders are counted per lane, month and delivery days;
    each count is handed on to the months it is the past of.
    """
    lane = ["carrier_id", "dest_region"]
    counted = deliveries.groupBy(*lane, month_start(F.col("order_date")).alias("month"), month_start(F.col("delivery_date")).alias("delivered"),
                                 "actual_days").agg(F.count(F.lit(1)).alias("n"), F.count_if(is_on_time()).alias("on_time"))
    later = F.explode(F.sequence(F.add_months("delivered", 1), F.add_months("delivered", months), F.expr("INTERVAL 1 MONTH")))
    past = counted.select(*lane, later.alias("month"), "actual_days", "n").groupBy(*lane, "month", "actual_days").agg(F.sum("n").alias("n"))
    each = Window.partitionBy(*lane, "month")
    upto = each.orderBy("actual_days").rowsBetween(Window.unboundedPreceding, 0)
    proposed = (past.withColumns({"total": F.sum("n").over(each), "met": F.sum("n").over(upto)})
                .where(F.col("met") * 100 >= F.col("total") * percent).groupBy(*lane, "month")
                .agg(F.first("total").alias("history_orders"), F.min("actual_days").alias("proposed_days")))
    ordered = counted.groupBy(*lane, "month", "actual_days").agg(F.sum("n").alias("n"), F.sum("on_time").alias("on_time"))
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"p.{c}")) for c in [*lane, "month"]]
    orders = F.sum("n")
    return (ordered.alias("o").join(proposed.alias("p"), same).select("o.*", "history_orders", "proposed_days")
            .groupBy(*lane, "month", "history_orders", "proposed_days")
            .agg(orders.alias("orders"),
                 (F.sum(F.when(F.col("actual_days") <= F.col("proposed_days"), F.col("n")).otherwise(0)) / orders).alias("kept_ratio"),
                 (F.sum("on_time") / orders).alias("on_time_ratio")))


def switch_candidates(fact: DataFrame, customers: DataFrame, carriers: DataFrame) -> DataFrame:
    """Customers all of whose late orders came from one carrier, with each carrier that is more often on time in their region."""
    late = (fact.where(is_late()).groupBy("customer_id", "carrier_id").agg(F.count(F.lit(1)).alias("late_orders"))
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("carriers"), F.max("carrier_id").alias("late_carrier_id"), F.sum("late_orders").alias("late_orders"))
            .where("carriers = 1 AND late_carrier_id IS NOT NULL"))
    placed = late.join(customers.where("region IS NOT NULL").select("customer_id", "region"), "customer_id").withColumn("_at", same_region(F.col("region")))
    done = F.count_if(F.coalesce(is_delivered(), F.lit(False)))
    lanes = fact.groupBy("carrier_id", same_region(F.col("dest_region")).alias("_at")).agg(
        F.when(done > 0, F.count_if(F.coalesce(is_delivered() & is_on_time(), F.lit(False))) / done).otherwise(0.0).alias("otdr_ratio"))
    # One row per region with the ratios of all carriers that have any; the few carriers, not orders, are listed here.
    ratios = lanes.where("_at IS NOT NULL AND carrier_id IS NOT NULL").groupBy("_at").agg(
        F.map_from_entries(F.collect_list(F.struct("carrier_id", "otdr_ratio"))).alias("ratios"))
    names = carriers.agg(F.collect_set("carrier_id")).scalar()
    rated = placed.join(ratios, "_at", "left").select(
        "customer_id", "region", "late_carrier_id", "late_orders",
        F.coalesce(F.try_element_at("ratios", "late_carrier_id"), F.lit(0.0)).alias("late_carrier_otdr"), "ratios", F.explode(names).alias("carrier_id"))
    return (rated.withColumn("otdr_ratio", F.coalesce(F.try_element_at("ratios", "carrier_id"), F.lit(0.0)))
            .where("otdr_ratio > late_carrier_otdr").drop("ratios"))
