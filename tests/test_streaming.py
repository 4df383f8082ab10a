"""Streaming jobs stopped and restarted between batches end where the batch jobs end.

The staging table is cut, in file order, into four files that arrive in two
rounds; each job streams one file per batch and is restarted between rounds.
"""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from cargolens.operators.dedup import dedup_earliest
from cargolens.operators.fact import build_fact_earliest, build_fact_first_seen
from cargolens.sources.tables import read_staging
from cargolens.streaming import jobs
from compare import spark_rows

PARTS = 4


@pytest.fixture(scope="module")
def arriving(sf_small, scratch_dir):
    """A data folder whose staging files arrive in two rounds; returns (folder, add_rest)."""
    folder = os.path.join(scratch_dir, "arriving")
    staging = os.path.join(folder, "shipment_staging.parquet")
    os.makedirs(staging)
    for name in ("customer_master", "product_master", "carrier_master"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    table = pq.read_table(os.path.join(sf_small, "shipment_staging.parquet"))
    step = -(-table.num_rows // PARTS)
    chunks = [table.slice(i * step, step) for i in range(PARTS)]

    def add(indexes):
        for i in indexes:
            path = os.path.join(staging, f"part-{i:05d}.parquet")
            pq.write_table(chunks[i], path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    add([0, 1])
    return folder, lambda: add(range(2, PARTS))


def test_checkpoint_follows_the_output(spark, sf_small):
    """A session writing to another output root never resumes a checkpoint it cannot see."""
    from cargolens.sources.locations import OUTPUT_DIR_CONF, checkpoint_path
    before = spark.conf.get(OUTPUT_DIR_CONF)
    try:
        first = checkpoint_path(spark, sf_small, "job")
        spark.conf.set(OUTPUT_DIR_CONF, before + "-elsewhere")
        second = checkpoint_path(spark, sf_small, "job")
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, before)
    assert first != second
    assert checkpoint_path(spark, sf_small, "job") == first


def test_first_seen_stream_with_null_and_repeated_orders_across_batches(spark, odd_dir, scratch_dir):
    """NULL order ids and resent orders spread over three batches keep only their first row."""
    folder = os.path.join(scratch_dir, "odd_arriving")
    staging = os.path.join(folder, "shipment_staging.parquet")
    os.makedirs(staging)
    table = pq.read_table(os.path.join(odd_dir, "shipment_staging.parquet")).sort_by("ingest_seq")
    step = -(-table.num_rows // 3)
    for i in range(3):
        path = os.path.join(staging, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = os.path.join(scratch_dir, "odd_streams")
    first = jobs.first_seen_stream(spark, folder, f"{out}/first", f"{out}/ck_first",
                                   max_files_per_trigger=1)
    assert spark_rows(first) == spark_rows(build_fact_first_seen(read_staging(spark, odd_dir)))


def test_batch_replayed_after_lost_commit_writes_no_duplicates(spark, sf_small, scratch_dir):
    """A batch whose output was written but whose commit was lost runs again on restart."""
    folder = os.path.join(scratch_dir, "replayed")
    staging = os.path.join(folder, "shipment_staging.parquet")
    os.makedirs(staging)
    table = pq.read_table(os.path.join(sf_small, "shipment_staging.parquet")).sort_by("ingest_seq")
    step = -(-table.num_rows // 2)
    for i in range(2):
        path = os.path.join(staging, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = os.path.join(scratch_dir, "replayed_streams")

    def run():
        first = jobs.first_seen_stream(spark, folder, f"{out}/first", f"{out}/ck_first",
                                       max_files_per_trigger=1)
        tables = jobs.merge_fact_stream(spark, folder, f"{out}/merge", f"{out}/ck_merge",
                                        max_files_per_trigger=1)
        return first, tables["fact"]

    run()
    for ck in ("ck_first", "ck_merge"):
        commits = os.path.join(out, ck, "commits")
        for name in ("1", ".1.crc"):
            if os.path.exists(os.path.join(commits, name)):
                os.remove(os.path.join(commits, name))
    first, fact = run()
    for ck in ("ck_first", "ck_merge"):
        assert os.path.exists(os.path.join(out, ck, "commits", "1"))
    staging_df = read_staging(spark, sf_small)
    assert spark_rows(first) == spark_rows(build_fact_first_seen(staging_df))
    want = build_fact_earliest(staging_df)
    assert spark_rows(fact.select(*want.columns)) == spark_rows(want)


def test_fact_of_one_batch_is_read_as_it_was_written(spark, sf_small, scratch_dir):
    """A batch holds an order once at most, so its rows are not brought together by order again."""
    out = os.path.join(scratch_dir, "one_batch")
    jobs.merge_fact_stream(spark, sf_small, f"{out}/merge", f"{out}/ck", read_fact=False)
    kept = jobs.KeptRows(f"{out}/merge/kept", jobs._KEPT, dedup_earliest, ("order_date", "ingest_seq")).read(spark)
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == kept.select("order_id").distinct().count() == build_fact_earliest(read_staging(spark, sf_small)).count()
