"""Hand-built shipments that exercise each cleaning rule, with expected values.

The rows are made up for the test. Carriers K1, K2 and K3 are named after
their ids; K9 is unknown.
"""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cargolens import schema
from cargolens.operators.evaluate import evaluate
from cargolens.operators.fact import build_fact_earliest, build_fact_first_seen
from cargolens.operators.kpis import carrier_kpis, region_bottlenecks
from cargolens.operators.quality import duplicate_order_conflicts

ROWS = [
    (1, "A", "C1", "P1", "K1", "Norte", "100.00", "10.00", "50.00", "2024-01-10", "2024-01-13", "2024-01-13", "Entregado"),
    (2, "A", "C1", "P1", "K1", "Norte", "100.00", "10.00", "50.00", "2024-01-10", "2024-01-13", "2024-01-13", "Entregado"),
    (3, "B", "C1", "P2", "K1", "Norte", "200.00", "20.00", "120.00", "2024-01-20", "2024-01-23", "2024-01-28", "Entregado"),
    (4, "B", "C1", "P2", "K1", "Norte", "210.00", "20.00", "120.00", "2024-01-10", "2024-01-13", "2024-01-17", "Entregado"),
    (5, "C", "C2", "P1", "K2", "Sur", "0.00", "9.00", "50.00", "2024-02-29", "2024-03-04", "2024-03-03", "Entregado"),
    (6, "C", "C2", "P1", "K2", "Sur", "300.00", "9.50", "150.00", "2024-02-29", "2024-03-04", "2024-03-03", "Entregado"),
    (7, "D", "C2", "P2", "K2", "Sur", "80.00", "12.00", "90.00", "2024-03-05", "2024-03-09", None, "Cancelado"),
    (8, "E", "C3", "P1", "K1", "Sur", "150.00", "15.00", "60.00", "2025-01-15", "2025-01-18", "2025-01-17", None),
    (9, "F", "C3", "P2", "K2", "Norte", "400.00", None, "200.00", "2025-02-10", "2025-02-14", "2025-02-15", "Entregado"),
    (10, "G", "C1", "P1", "K9", "Norte", "50.00", "5.00", "20.00", "2025-02-28", None, "2025-03-02", "Entregado"),
    (11, "H", "C2", "P1", "K1", "Sur", "70.00", "7.00", "30.00", None, None, None, "Entregado"),
    (12, "I", "C3", "P2", "K3", "Este", "60.00", "6.00", "30.00", "2025-02-11", "2025-02-16", None, "Cancelado"),
]

EXPORTED = datetime.datetime(2025, 6, 1, 12, 0)


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.fixture(scope="module")
def staging(spark):
    rows = [(seq, oid, c, p, k, r, _dec(s), _dec(sh), _dec(pc), od, pd_, dd, st, EXPORTED)
            for seq, oid, c, p, k, r, s, sh, pc, od, pd_, dd, st in ROWS]
    return spark.createDataFrame(rows, schema.STAGING)


@pytest.fixture(scope="module")
def carriers(spark):
    return spark.createDataFrame([("K1", "K1", 3), ("K2", "K2", 4), ("K3", "K3", 5)],
                                 schema.CARRIER_MASTER)


def test_fact_earliest_rows(staging):
    fact = {r.order_id: r for r in build_fact_earliest(staging).collect()}
    assert sorted(fact) == ["A", "B", "C", "D", "E", "F", "G", "I"]
    want = {
        "A": (3, 3, "A Tiempo", "40.00", 1, "3.00"),
        "B": (7, 3, "Atrasado", "70.00", 2, "5.00"),
        "C": (3, 4, "A Tiempo", "140.50", 1, "3.00"),
        "D": (None, 4, "En Tránsito / Pendiente", "-22.00", 2, "3.00"),
        "E": (2, 3, "A Tiempo", "75.00", 1, "4.00"),
        "F": (5, 4, "Atrasado", None, 2, "4.00"),
        "G": (2, None, "Atrasado", "25.00", 3, "2.00"),
        "I": (None, 5, "En Tránsito / Pendiente", "24.00", 3, None),
    }
    for oid, (actual, promised, compliance, margin, seq, avg) in want.items():
        row = fact[oid]
        assert row.actual_days == actual, oid
        assert row.promised_days == promised, oid
        assert row.compliance == compliance, oid
        assert row.margin == _dec(margin), oid
        assert row.customer_order_seq == seq, oid
        assert row.moving_avg_days == _dec(avg), oid
    assert fact["B"].sales_amount == Decimal("210.00")
    assert fact["C"].sales_amount == Decimal("300.00")
    assert fact["E"].status == "Desconocido"


def test_fact_first_seen_rows(staging):
    fact = {r.order_id: r for r in build_fact_first_seen(staging).collect()}
    assert sorted(fact) == ["A", "B", "D", "E", "F", "G", "I"]
    assert fact["B"].sales_amount == Decimal("200.00")
    assert fact["E"].status is None


def test_carrier_view_counts_on_time_of_any_status(staging, carriers):
    rows = {r.carrier_name: r for r in carrier_kpis(build_fact_earliest(staging), carriers).collect()}
    assert (rows["K1"].total_orders, rows["K1"].delivered_orders, rows["K1"].on_time_orders,
            rows["K1"].late_orders) == (3, 2, 2, 1)
    assert rows["K1"].otdr_pct == Decimal("100.00")
    assert rows["K1"].avg_actual_days == Decimal("4.00")
    assert rows["K1"].total_margin == Decimal("185.00")
    assert rows["K2"].otdr_pct == Decimal("50.00")
    assert rows["K2"].total_margin == Decimal("118.50")
    assert rows["K3"].otdr_pct is None and rows["K3"].avg_actual_days is None
    assert rows["K3"].avg_promised_days == Decimal("5.00")


def test_bottleneck_order(staging, carriers):
    rows = [(r.dest_region, r.carrier_name, r.total_orders, r.avg_actual_days, r.delay_pct,
             r.total_shipping_cost)
            for r in region_bottlenecks(build_fact_earliest(staging), carriers).collect()]
    assert rows == [
        ("Norte", "K2", 1, Decimal("5.00"), Decimal("100.00"), None),
        ("Norte", "K1", 2, Decimal("5.00"), Decimal("50.00"), Decimal("30.00")),
        ("Este", "K3", 1, None, Decimal("0.00"), Decimal("6.00")),
        ("Sur", "K1", 1, Decimal("2.00"), Decimal("0.00"), Decimal("15.00")),
        ("Sur", "K2", 2, Decimal("3.00"), Decimal("0.00"), Decimal("21.50")),
    ]


def test_grand_total_measures(staging):
    m = evaluate(build_fact_earliest(staging)).collect()[0]
    assert (m.total_orders, m.delivered_orders, m.on_time_orders, m.late_orders) == (8, 5, 2, 3)
    assert m.otdr_ratio == pytest.approx(0.4)
    assert m.cancellation_ratio == pytest.approx(0.25)
    assert m.total_sales == Decimal("1350.00")
    assert m.total_product_cost == Decimal("720.00")
    assert m.total_logistics_cost == Decimal("77.50")
    assert m.operating_margin == Decimal("352.50")
    assert m.margin_ratio == pytest.approx(352.5 / 1350)
    assert m.average_ticket == pytest.approx(168.75)
    assert m.avg_delivery_days == pytest.approx(22 / 6)
    assert m.avg_promised_days == pytest.approx(26 / 7)
    assert m.avg_delay_days == pytest.approx(7 / 3)


def test_versions_of_an_order_are_counted_from_hashes_that_tell_nulls_apart(spark):
    # Made up for the test: equal values in different columns, a verbatim copy, and an order without an id.
    rows = [(1, "A", "5.00", None), (2, "A", None, "5.00"), (2, "A", None, "5.00"), (3, "B", "5.00", None), (3, "B", "5.00", None),
            (4, None, "1.00", None), (5, None, "2.00", None)]
    staging = spark.createDataFrame([(seq, order, *[None] * 4, _dec(sales), _dec(cost), *[None] * 6) for seq, order, sales, cost in rows],
                                    schema.STAGING)
    found = duplicate_order_conflicts(staging)
    assert [tuple(r) for r in found.collect()] == [("A", 3, 2, 1, 2)]
    held = found._jdf.queryExecution().optimizedPlan().toString()
    assert "struct(" not in held


@pytest.mark.parametrize("frequent", [0.001, 0.3])
def test_whole_rows_are_kept_once_per_order_whatever_its_share(spark, monkeypatch, frequent):
    """Made-up rows: half have no order id, a quarter share one, the rest come twice."""
    from cargolens.operators import dedup
    monkeypatch.setattr(dedup, "FREQUENT", frequent)
    order = F.when(F.col("id") % 2 == 0, None).when(F.col("id") % 4 == 1, "often").otherwise(F.concat(F.lit("o"), F.col("id") % 500))
    rows = spark.range(1000, numPartitions=4).select(order.alias("order_id"), (2000 - F.col("id")).alias("ingest_seq"),
                                                     F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 7).cast("int")).alias("order_date"))
    for keep in (dedup.dedup_first_seen, dedup.dedup_earliest):
        kept = sorted(map(tuple, keep(rows, whole_rows=True, partitions=3).collect()), key=str)
        assert kept == sorted(map(tuple, keep(rows).collect()), key=str) and len(kept) == 127
