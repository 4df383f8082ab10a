"""Hand-worked values for backlogs, reallocations, moved customers, calendars and compliance slices."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cargolens import schema
from cargolens.operators.backlog import backlog_by_day
from cargolens.operators.dims import build_calendar_of_periods
from cargolens.operators.evaluate import evaluate
from cargolens.operators.homes import customer_displacement, home_regions
from cargolens.operators.insights import reallocation_impact, reallocation_scenarios
from cargolens.operators.models import monthly_sales_forecast
from cargolens.operators.timeintel import same_day_last_year
from cargolens.sources.sinks import read_csv, write_csv, write_table
from compare import diff

DAY = datetime.date
ORDER = "carrier_id string, order_date date, promised_date date, delivery_date date, status string"


def test_backlog_counts_open_and_overdue_days(spark):
    fact = spark.createDataFrame([
        ("A", DAY(2023, 1, 2), DAY(2023, 1, 3), DAY(2023, 1, 6), "Entregado"),
        ("A", DAY(2022, 12, 1), None, DAY(2023, 1, 3), "Entregado"),
        ("A", DAY(2023, 1, 5), DAY(2023, 1, 5), None, "En Ruta"),
        ("A", DAY(2023, 1, 2), DAY(2023, 1, 3), DAY(2023, 1, 2), "Entregado"),
        (None, DAY(2023, 1, 2), DAY(2023, 1, 3), None, "Cancelado")], ORDER)
    rows = backlog_by_day(spark, fact, DAY(2023, 1, 1), DAY(2023, 1, 7)).collect()
    found = {(r.carrier_id, r.date.day): (r.open_orders, r.overdue_orders) for r in rows}
    assert len(rows) == 14 and all(found[None, d] == (0, 0) for d in range(1, 8))
    assert [found["A", d] for d in range(1, 8)] == [(1, 0), (2, 0), (1, 0), (1, 1), (2, 1), (1, 1), (1, 1)]


def test_scenarios_hold_the_single_reallocation(spark):
    lanes = [("N", "A", 4, 1), ("N", "B", 2, 2), ("S", "A", 3, 3), (None, "A", 1, 0), ("N", "X", 5, 5)]
    fact = spark.createDataFrame([(r, c, "Entregado", "A Tiempo" if k < on_time else "Atrasado")
                                  for r, c, n, on_time in lanes for k in range(n)],
                                 "dest_region string, carrier_id string, status string, compliance string")
    carriers = spark.createDataFrame([("A",), ("B",)], "carrier_id string")
    rows = reallocation_scenarios(fact, carriers).orderBy("scenario_rank").collect()
    assert [(r.region, r.src, r.dst, r.scenario_rank) for r in rows] == [("N", "A", "B", 1), ("N", "B", "A", 2)]
    single = reallocation_impact(fact, "N", "A", "B").first()
    assert abs(rows[0].projected_otdr - (11 + 0.2 * 4 * 0.75) / 15) < 1e-12
    assert abs(rows[0].projected_otdr - single.projected_otdr) < 1e-12 and rows[0].current_otdr == single.current_otdr


def test_latest_move_decides_the_home_region(spark):
    customers = spark.createDataFrame([("a", "M", "North"), ("b", "M", "North"), ("c", None, None), ("d", None, "North")],
                                      "customer_id string, segment string, region string")
    moves = spark.createDataFrame([(1, "a", "South", DAY(2024, 1, 1)), (2, "a", " EAST", DAY(2024, 1, 1)), (3, "a", None, DAY(2025, 1, 1)),
                                   (4, "b", "West", None)], "move_id long, customer_id string, region string, moved_on date")
    fact = spark.createDataFrame([("a", "East"), ("a", "east "), ("a", "North"), ("b", "North"), ("b", "South"), ("b", "South"),
                                  ("b", None), ("c", "North"), ("d", None)], "customer_id string, dest_region string")
    found = {r.customer_id: r.displaced for r in customer_displacement(fact, home_regions(customers, moves)).collect()}
    assert found == {"a": False, "b": True}


def test_calendar_joins_overlapping_periods(spark):
    periods = spark.createDataFrame([(DAY(2024, 12, 29), DAY(2024, 12, 31)), (DAY(2024, 12, 30), DAY(2024, 12, 31)),
                                     (DAY(2025, 2, 1), DAY(2025, 1, 1))], "first_day date, last_day date")
    rows = build_calendar_of_periods(periods).orderBy("date").collect()
    assert [(r.date.day, r.year, r.iso_week, r.day_name) for r in rows] == [
        (29, 2024, 52, "Sunday"), (30, 2024, 1, "Monday"), (31, 2024, 1, "Tuesday")]


def test_compliance_conditions_replace_the_slice(spark):
    fact = spark.createDataFrame([("Entregado", "A Tiempo", 2, 3), ("Entregado", "A Tiempo", 1, 3), ("Entregado", "Atrasado", 7, 3),
                                  ("Cancelado", "Atrasado", 4, None)], "status string, compliance string, actual_days int, promised_days int")
    for c in ("sales_amount", "margin", "product_cost", "shipping_cost"):
        fact = fact.selectExpr("*", f"CAST(1 AS decimal(18,2)) AS {c}")
    rows = {r.compliance: tuple(r)[1:] for r in evaluate(
        fact, ["compliance"], ["total_orders", "on_time_orders", "late_orders", "otdr_ratio", "avg_delay_days"]).collect()}
    assert rows == {"A Tiempo": (2, 2, 1, 1.0, 4.0), "Atrasado": (2, 2, 1, 2.0, 4.0)}


def test_same_day_last_year_over_leap_days(spark):
    orders = [(DAY(2023, 2, 28), "A Tiempo"), (DAY(2024, 2, 29), "Atrasado"), (DAY(2024, 2, 28), "A Tiempo")]
    fact = spark.createDataFrame([(*o, "Entregado") for o in orders], "order_date date, compliance string, status string").selectExpr(
        "*", "CAST(10 AS decimal(18,2)) AS sales_amount")
    rows = {r.date: r for r in same_day_last_year(spark, fact).collect()}
    assert len(rows) == 1461
    assert (rows[DAY(2024, 2, 29)].sales_sply, rows[DAY(2024, 2, 29)].otdr_yoy_delta) == (10, -1.0)
    assert (rows[DAY(2025, 2, 28)].sales_sply, rows[DAY(2025, 2, 28)].sales_yoy_ratio) == (10, -1.0)
    assert rows[DAY(2025, 3, 1)].sales_sply is None


def test_a_table_folder_holds_the_newest_rows_only(spark, scratch_dir):
    path = f"{scratch_dir}/replaced"
    first = spark.read.parquet(write_table(spark.range(3), path))
    write_table(spark.range(5, 7), path)
    assert [r.id for r in spark.read.parquet(path).orderBy("id").collect()] == [5, 6] and first.count() == 3
    for n in (3, 2):
        write_csv(spark.range(n), f"{scratch_dir}/replaced_csv")
    assert spark.read.csv(f"{scratch_dir}/replaced_csv", header=True).count() == 2


def test_only_the_version_of_exported_text_is_compressed(spark, scratch_dir):
    path = f"{scratch_dir}/exported"
    version = write_csv(spark.range(1000), path)
    stored, kept = ([f for f in os.listdir(folder) if f.startswith("part-")] for folder in (path, version))
    assert stored and all(f.endswith(".csv") for f in stored) and kept and all(f.endswith(".csv.gz") for f in kept)
    assert read_csv(spark, version, spark.range(1).schema).count() == 1000


def test_csv_keeps_line_breaks_and_markers(spark, scratch_dir):
    texts = ["a\nb", "a\r\nb", "\\N", "\\n", "\\", "\\s", 'say "x", y', '"', "\\\"", "", None, " pad ", "a\\,b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    back = read_csv(spark, write_csv(rows, f"{scratch_dir}/texts"), rows.schema)
    assert [r.text for r in back.orderBy("id").collect()] == texts


def test_stray_orders_do_not_shift_the_forecast(spark):
    orders = [("A", DAY(2024 + m // 12, m % 12 + 1, 28), 100) for m in range(24)] + [("A", DAY(2026, 1, 3), 7)]
    fact = spark.createDataFrame(orders, "carrier_id string, order_date date, sales int").select(
        "carrier_id", "order_date", F.col("sales").cast("decimal(18,2)").alias("sales_amount"))
    found = monthly_sales_forecast(fact).orderBy("year", "month").collect()
    assert [(r.year, r.month, r.forecast_sales) for r in found] == [(2026, m, 100.0) for m in range(1, 7)]
