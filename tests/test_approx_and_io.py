"""Approximate answers within their stated bounds; CSV export round trip; quarantine split."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from cargolens import schema
from cargolens.operators import quality
from cargolens.plans import distributions, facts
from cargolens.sources.sinks import read_csv, write_csv
from cargolens.sources.tables import read_staging


def test_approx_quantiles_are_occurring_values_within_rank_error(spark, sf_small):
    f = facts.fact(spark, sf_small)
    values = {}
    for r in f.filter(F.col("actual_days").isNotNull()).select("carrier_id", "actual_days").collect():
        values.setdefault(r.carrier_id, []).append(r.actual_days)
    for row in distributions.approx_delivery_days_quantiles(spark, sf_small).collect():
        vals = sorted(values[row.carrier_id])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_distinct_customers_within_five_percent(spark, sf_small):
    f = facts.fact(spark, sf_small)
    exact = {(r.y, r.m): r.c for r in f.groupBy(F.year("order_date").alias("y"),
                                                F.month("order_date").alias("m"))
             .agg(F.count_distinct("customer_id").alias("c")).collect()}
    for r in distributions.approx_distinct_customers_by_month(spark, sf_small).collect():
        assert abs(r.approx_customers - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]


def test_heavy_customers(spark, sf_small):
    f = facts.fact(spark, sf_small)
    n = f.count()
    counts = Counter(r.customer_id for r in f.select("customer_id").collect() if r.customer_id)
    got = {r.customer_id: r.est_orders for r in distributions.approx_heavy_customers(spark, sf_small).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(e - counts[c]) <= 0.001 * n for c, e in got.items())


def test_csv_round_trip_keeps_nulls_empty_text_and_accents(spark, scratch_dir):
    # Made-up fact rows with awkward text.
    base = dict.fromkeys(schema.column_names(schema.FACT))
    rows = [
        {**base, "order_id": "ORD-1 ", "dest_region": "Bajío, Norte", "status": "",
         "compliance": "En Tránsito / Pendiente", "sales_amount": Decimal("10.50")},
        {**base, "order_id": 'ORD-"2"', "dest_region": None, "status": None,
         "compliance": "A Tiempo", "margin": Decimal("-0.10")},
    ]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema.FACT)
    back = read_csv(spark, write_csv(df, f"{scratch_dir}/csv"), schema.FACT)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    back2 = read_csv(spark, write_csv(df.limit(1), f"{scratch_dir}/csv"), schema.FACT)
    assert back2.count() == 1


def test_quarantine_and_valid_rows_partition_the_input(spark, sf_small):
    staging = read_staging(spark, sf_small)
    valid, rejected = quality.split_valid(staging)
    assert valid.count() + rejected.count() == staging.count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "missing_order_date", "non_positive_sales"}


def test_writing_again_leaves_earlier_results_readable(spark, sf_small):
    first = facts.fact_build_first_seen(spark, sf_small)
    rows = first.count()
    assert facts.fact_build_first_seen(spark, sf_small).count() == rows == first.count()


def test_the_newest_version_is_current(spark, scratch_dir):
    from cargolens.sources.sinks import read_current, write_table
    for n in (3, 5):
        write_table(spark.range(n), f"{scratch_dir}/versions")
    assert read_current(spark, f"{scratch_dir}/versions").count() == 5
