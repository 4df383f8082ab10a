"""Plan shape: no Python UDF in batch jobs, top-1 trimmed before the shuffle, pruned scans."""

from cargolens.plans import  dimensions, facts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_one_per_order_is_trimmed_before_the_shuffle(spark, sf_small):
    plan = _plan(facts.fact_first_seen(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    from cargolens.sources.tables import read_staging
    df = read_staging(spark, sf_small).select("order_id", "sales_amount").filter("sales_amount > 0")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,sales_amount:decimal(18,2)>" in plan
    assert "PushedFilters: [IsNotNull(sales_amount), GreaterThan(sales_amount,0.00)]" in plan


def test_hot_customers_are_split_in_row_level_joins(spark, sf_small):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.01",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = dimensions.dest_region_from_customer(spark, sf_small)
        joined.collect()
        assert "skew=true" in _plan(joined)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_whole_rows_are_sorted_only_after_the_shuffle(spark, sf_small):
    """A sort of whole rows as large as an input partition would spill; only those of frequent orders are trimmed first."""
    plan = _plan(facts.fact_first_seen(spark, sf_small)).splitlines()
    dealt = next(i for i, line in enumerate(plan) if "REPARTITION_BY_COL" in line)
    scan = next(i for i in range(dealt, len(plan)) if "FileScan" in plan[i])
    assert not [line for line in plan[dealt:scan] if "Sort" in line or "Window" in line]
