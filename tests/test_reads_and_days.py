"""Strict reads of stored tables, and comparisons with the same day a year earlier."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cargolens.operators.timeintel import sales_same_period_last_year
from cargolens.sources.tables import read_staging


@pytest.mark.parametrize("change", [{"ingest_seq": "int"}, {"sales_amount": "decimal(9,2)"}, {"status": "binary"},
                                    {"sales_amount": None}])
def test_other_columns_fail_the_read(spark, sf_small, scratch_dir, change):
    folder = f"{scratch_dir}/typed-{os.urandom(4).hex()}"
    rows = read_staging(spark, sf_small).limit(5)
    for name, kind in change.items():
        rows = rows.drop(name) if kind is None else rows.withColumn(name, F.expr(f"try_cast({name} AS {kind})"))
    rows.write.parquet(f"{folder}/shipment_staging.parquet")
    with pytest.raises(TypeError, match=next(iter(change))):
        read_staging(spark, folder)


def test_staging_scan_is_not_dealt_anew(spark, sf_small):
    plan = read_staging(spark, sf_small)._jdf.queryExecution().toString()
    assert "Repartition" not in plan and "Exchange" not in plan


def test_leap_days_look_back_once(spark):
    day = datetime.date
    orders = [(day(2023, 2, 28), 10), (day(2024, 2, 28), 20), (day(2024, 2, 29), 40), (day(2025, 2, 28), 80)]
    fact = spark.createDataFrame(orders, "order_date date, sales int").select(
        "order_date", F.col("sales").cast("decimal(18,2)").alias("sales_amount"))
    found = sales_same_period_last_year(spark, fact, [], "day").where("total_sales IS NOT NULL").orderBy("period").collect()
    assert [(r.period, r.sales_sply and int(r.sales_sply)) for r in found] == [
        (day(2023, 2, 28), None), (day(2024, 2, 28), 10), (day(2024, 2, 29), 10), (day(2025, 2, 28), 20)]
