"""Hand-worked values for restatements, spelling, service, purchases, home regions and measure slices.

All orders, customers and moves here are made up for the tests.
"""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.operators.evaluate import evaluate, measure_cube
from cargolens.operators.homes import home_region_history, region_on_order_day
from cargolens.operators.purchases import double_entries, monthly_customer_sketches, reach_of_spans
from cargolens.operators.restatement import correction_log, monthly_restatement
from cargolens.operators.service import cut_series, late_drivers, late_streaks, service_changes
from cargolens.operators.spelling import apply_repairs, spelling_repairs
from cargolens.plans import purchases, service
from cargolens.sources.locations import materialize
from given_tables import duck_for


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


STAGING = ("ingest_seq long, order_id string, customer_id string, product_id string, carrier_id string, dest_region string, "
           "order_date string, promised_date string, delivery_date string, status string, exported_at timestamp")


def staging(spark, orders):
    """Rows of (seq, order, order date, sales, export day), all else equal."""
    made = [(seq, order, "c", "p", "t", "r", placed, None, None, "s", datetime.datetime.fromisoformat(exported), sales)
            for seq, order, placed, sales, exported in orders]
    money = [F.col("sales").cast("decimal(18,2)").alias("sales_amount"), *[F.expr("CAST(1 AS decimal(18,2))").alias(c) for c in ("shipping_cost", "product_cost")]]
    return spark.createDataFrame(made, STAGING + ", sales int").select("*", *money).drop("sales")


def test_months_are_restated_as_corrections_arrive(spark):
    raw = staging(spark, [(1, "a", "2024-01-30", 10, "2024-01-31"), (2, "b", "2024-01-05", 0, "2024-01-31"),
                          (3, "b", "2024-02-05", 7, "2024-02-10"), (4, "a", "2023-12-31", 12, "2024-04-01"),
                          (4, "a", "2023-12-31", 12, "2024-04-01"), (5, None, "bad", 1, "2024-03-01")])
    jan, feb, mar, apr, dec = (day(d) for d in ("2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01", "2023-12-01"))
    assert {(r.report_month, r.order_month, r.total_orders, int(r.total_sales), int(r.total_margin)) for r in monthly_restatement(raw).collect()} == {
        (jan, jan, 1, 10, 8), (feb, jan, 1, 10, 8), (feb, feb, 1, 7, 5), (mar, jan, 1, 10, 8), (mar, feb, 1, 7, 5),
        (apr, dec, 1, 12, 10), (apr, feb, 1, 7, 5)}


def test_corrections_give_the_last_row(spark):
    raw = staging(spark, [(1, "a", "2024-01-30", 10, "2024-01-31"), (2, "a", "2024-01-30", None, "2024-02-01"),
                          (3, "a", " 2024-01-30", None, "2024-02-02"), (3, "a", " 2024-01-30", None, "2024-02-02"), (4, "b", "x", 1, "2024-02-02")])
    assert rows(correction_log(raw).select("ingest_seq", "column_name", "old_value", "new_value")) == {
        (2, "sales_amount", "10.00", None), (3, "order_date", "2024-01-30", " 2024-01-30")}


@pytest.mark.parametrize("most", [0, 100])
def test_spelling_repairs(spark, most):
    """Ties go to the lowest spelling; the same whether repairs are broadcast or joined by value."""
    raw = spark.createDataFrame([("TRP-1", "ord-1", i) for i in range(30)] + [("trp-1", "ORD-1", 30), ("trp-1 ", "ORD-1 ", 31), (None, None, 32),
                                ("á", "ORD-1", 33), ("Á ", "x y", 34), ("a", "x  y", 35)] + [("TRP-1", "ORD-1", i) for i in range(40, 68)],
                                "carrier_id string, order_id string, n int")
    columns = ["carrier_id", "order_id"]
    repairs = materialize(spelling_repairs(raw, columns))
    assert rows(repairs) == {("carrier_id", "trp-1", "TRP-1", 1), ("carrier_id", "trp-1 ", "TRP-1", 1), ("carrier_id", "á", "Á ", 1),
                             ("order_id", "ord-1", "ORD-1", 30), ("order_id", "ORD-1 ", "ORD-1", 1)}
    repaired = apply_repairs(raw, repairs, broadcast_repairs=most)
    assert repaired.columns == raw.columns and repaired.count() == raw.count()
    assert spelling_repairs(repaired, columns).count() == 0
    found = {r.n: (r.carrier_id, r.order_id) for r in repaired.collect()}
    assert (found[0], found[31], found[32], found[34], found[35]) == (
        ("TRP-1", "ORD-1"), ("TRP-1", "ORD-1"), (None, None), ("Á ", "x y"), ("a", "x  y"))


def deliveries(spark, found):
    return spark.createDataFrame(found, "carrier_id string, order_date date, order_id string, compliance string, status string")


def test_streaks(spark):
    marks = {"a": "LLTLLLTLLL", "b": "TT", None: "LL"}
    found = [(carrier, day("2024-01-01") + datetime.timedelta(i // 2), f"o{i}", "Atrasado" if m == "L" else "A Tiempo", "Entregado")
             for carrier, line in marks.items() for i, m in enumerate(line)]
    assert rows(late_streaks(deliveries(spark, found))) == {
        ("a", 10, 3, day("2024-01-02"), day("2024-01-03"), 3), ("b", 2, 0, None, None, 0), (None, 2, 2, day("2024-01-01"), day("2024-01-01"), 2)}


def test_drivers_tell_null_from_absent(spark):
    found = spark.createDataFrame([("x", None, "Atrasado"), ("x", "1", "A Tiempo"), ("y", None, "A Tiempo"), ("y", None, "A Tiempo")],
                                  "a string, b string, compliance string")
    assert rows(late_drivers(found, ["a", "b"])) == {
        ("a", "x", None, None, 2, 1, 0.5, 2.0), ("a", "y", None, None, 2, 0, 0.0, 0.0), ("b", None, None, None, 3, 1, 1 / 3, 1 / 3 / 0.25),
        ("b", "1", None, None, 1, 0, 0.0, 0.0), ("a", "x", "b", None, 1, 1, 1.0, 4.0), ("a", "x", "b", "1", 1, 0, 0.0, 0.0), ("a", "y", "b", None, 2, 0, 0.0, 0.0)}


def test_service_changes_find_the_planted_week(spark):
    """Carrier a falls from 9 of 10 on time to 5 of 10 in week 20; carrier b is steady."""
    first, found = day("2024-01-01"), []
    for week in range(40):
        for i in range(10):
            for carrier, good in (("a", 9 if week < 20 else 5), ("b", 7)):
                found.append((carrier, first + datetime.timedelta(7 * week + i % 7), f"{week}-{i}", "A Tiempo" if i < good else "Atrasado", "Entregado"))
    found.append(("b", first + datetime.timedelta(7 * 40 + 27), "last", "Atrasado", "Entregado"))
    got = sorted(map(tuple, service_changes(deliveries(spark, found)).collect()))
    assert [(r[0], r[1], r[3], r[4]) for r in got] == [
        ("a", first, 200, 180), ("a", first + datetime.timedelta(140), 200, 100), ("b", first, 400, 280)]
    assert [r[5:] for r in got] == [(0.9, None), (0.5, pytest.approx(-0.4)), (0.7, None)]


def test_cuts_cost_least():
    """Against all ways to cut short random series."""
    rng = np.random.default_rng(4)

    def cost(n, k):
        return -sum(x * np.log(x / n) for x in (k, n - k) if x)
    for _ in range(20):
        n = rng.integers(1, 9, 9)
        k = rng.binomial(n, rng.choice([0.1, 0.9], 9))
        every = []
        for cuts in range(1 << 8):
            bounds = [0, *[i + 1 for i in range(8) if cuts >> i & 1], 9]
            every.append(sum(cost(n[a:b].sum(), k[a:b].sum()) + 2 for a, b in zip(bounds, bounds[1:])))
        got = sum(cost(n[a:b].sum(), k[a:b].sum()) + 2 for a, b in cut_series(n, k, 2.0))
        assert got == pytest.approx(min(every))


def test_service_changes_cost_least_over_given_orders(spark, sf_small):
    """The stretches of each carrier follow one another and hold all counted orders."""
    got = service.carrier_service_changes(spark, sf_small).orderBy("carrier_id", "first_week").collect()
    assert got and all(a.last_week < b.first_week for a, b in zip(got, got[1:]) if a.carrier_id == b.carrier_id)
    assert all(r.otdr_ratio == r.on_time_orders / r.delivered_orders for r in got)


def test_double_entries_point_to_the_last_before(spark):
    placed = [("1", "2024-01-01"), ("2", "2024-01-03"), ("3", "2024-01-03"), ("4", "2024-01-06"), ("5", "2024-01-10"), (None, "2024-01-10")]
    fact = spark.createDataFrame([(o, "c", "p", day(d)) for o, d in placed] + [("6", None, "p", day("2024-01-01")), ("7", None, "p", day("2024-01-01"))],
                                 "order_id string, customer_id string, product_id string, order_date date").withColumn("sales_amount", F.expr("CAST(5 AS decimal(18,2))"))
    assert rows(double_entries(fact).select("order_id", "earlier_order_id", "days_apart")) == {
        ("2", "1", 2), ("3", "2", 0), ("4", "3", 3), (None, "5", 0)}
    many = spark.range(400).select(F.col("id").cast("string").alias("order_id"), F.lit("c").alias("customer_id"), F.lit("p").alias("product_id"),
                                   F.expr("date_add(DATE'2024-01-01', int(id * 3))").alias("order_date"), F.expr("CAST(5 AS decimal(18,2))").alias("sales_amount"))
    assert double_entries(many).count() == 399


def test_home_regions_follow_moves(spark):
    customers = spark.createDataFrame([("a", "north"), ("b", None)], "customer_id string, region string")
    moves = spark.createDataFrame([(1, "a", "south", day("2024-03-01")), (2, "a", "east", day("2024-03-01")), (3, "a", None, day("2024-02-01")),
                                   (4, "z", "west", day("2024-03-05")), (5, "a", "north", None), (6, "a", "north", day("2024-04-01"))],
                                  "move_id long, customer_id string, region string, moved_on date")
    history = home_region_history(customers, moves)
    assert rows(history.where("customer_id = 'a'")) == {
        ("a", "north", None, day("2024-02-29")), ("a", "east", day("2024-03-01"), day("2024-03-31")), ("a", "north", day("2024-04-01"), None)}
    orders = [("1", "a", "2024-02-29"), ("2", "a", "2024-03-01"), ("3", "a", "2024-05-01"), ("4", "z", "2024-03-04"), ("5", "z", "2024-03-05"),
              ("6", None, "2024-03-05"), ("7", "b", "2024-03-05")]
    fact = spark.createDataFrame([(o, c, day(d), "x") for o, c, d in orders], "order_id string, customer_id string, order_date date, dest_region string")
    assert {r.order_id: r.home_region for r in region_on_order_day(fact, history).collect()} == {
        "1": "north", "2": "east", "3": "north", "4": None, "5": "west", "6": None, "7": None}


def test_reach_of_every_span(spark, sf_small):
    exact = {(a, b): n for a, b, n in duck_for(sf_small).execute(purchases.EXACT_REACH_SQL).fetchall()}
    got = {(r[0], r[1]): r[2] for r in purchases.customer_reach_by_period(spark, sf_small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[span] - n) <= 0.05 * n for span, n in exact.items())
    nobody = spark.createDataFrame([(None, day("2024-01-05"))], "customer_id string, order_date date")
    assert rows(reach_of_spans(monthly_customer_sketches(nobody))) == {(day("2024-01-01"), day("2024-01-01"), 0.0)}


def orders(spark):
    found = [("t1", "Entregado", "A Tiempo", 2), ("t1", "Entregado", "Atrasado", 5), ("t1", "Cancelado", "Atrasado", 9), ("t2", "Entregado", "A Tiempo", 1),
             (None, "En Ruta", "En Tránsito / Pendiente", None)]
    fact = spark.createDataFrame(found, "carrier_id string, status string, compliance string, actual_days int").withColumn("promised_days", F.lit(3))
    return fact.selectExpr("*", *[f"CAST(1 AS decimal(18,2)) AS {c}" for c in ("sales_amount", "margin", "product_cost", "shipping_cost")])


def test_a_measures_own_condition_replaces_the_slices(spark):
    got = evaluate(orders(spark), ["carrier_id", "status"], ["total_orders", "delivered_orders", "late_orders", "cancellation_ratio", "avg_delay_days"],
                   where=F.col("carrier_id") == "t1")
    assert rows(got) == {("t1", "Entregado", 2, 2, 1, 0.5, 2.0), ("t1", "Cancelado", 1, 2, 1, 1.0, 6.0)}
    assert evaluate(orders(spark), ["compliance"], ["on_time_orders"]).distinct().count() == 3


def test_cube_grains_add_up(spark):
    cube = measure_cube(orders(spark), ["carrier_id", "status"]).select("grain", "carrier_id", "status", "total_orders")
    got = rows(cube)
    assert ("carrier_id", None, None, 1) in got and ("total", None, None, 5) in got and ("carrier_id+status", "t1", "Entregado", 2) in got
    assert {r[0]: r[1] for r in cube.groupBy("grain").agg(F.sum("total_orders")).collect()} == dict.fromkeys(
        ["total", "carrier_id", "status", "carrier_id+status"], 5)
