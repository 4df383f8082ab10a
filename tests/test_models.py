"""Held-out quality of the learned models against the per-lane baselines.

Train on orders before 2026, score 2026 orders: the risk score must rank late
deliveries at least as well as the lane's training late rate (AUC - 0.01),
and the day forecast must err no more than the lane's training mean (+0.05).
"""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cargolens.operators import models as operators
from cargolens.plans import facts, models
from given_tables import data_root


def _auc(y, score):
    ranks = pd.Series(score).rank(method="average").to_numpy()
    y = np.asarray(y)
    pos, neg = y.sum(), len(y) - y.sum()
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def split(spark):
    sf = os.path.join(data_root(), "sf0.01")
    fact = facts.fact(spark, sf)
    cols = ["order_id", "carrier_id", "dest_region", "compliance", "actual_days", "delivery_date"]
    train = fact.filter(F.col("order_date") < "2026-01-01").select(*cols).toPandas()
    test = fact.filter(F.col("order_date") >= "2026-01-01").select(*cols).toPandas()
    for d in (train, test):
        d["lane"] = d["carrier_id"].fillna("<null>") + "|" + d["dest_region"].fillna("<null>")
        d["late"] = (d["compliance"] == "Atrasado").astype(int)
    return sf, train, test


def test_late_risk_beats_lane_rate(spark, split):
    sf, train, test = split
    delivered_train = train[train["delivery_date"].notna()]
    delivered_test = test[test["delivery_date"].notna()]
    rate = delivered_train.groupby("lane")["late"].mean()
    baseline = delivered_test["lane"].map(rate).fillna(delivered_train["late"].mean())
    scores = models.late_delivery_risk_model(spark, sf).toPandas()
    assert len(scores) == len(test) and scores["late_probability"].between(0, 1).all()
    scored = delivered_test.merge(scores, on="order_id")
    assert _auc(scored["late"], scored["late_probability"]) >= _auc(delivered_test["late"], baseline) - 0.01


def test_day_forecast_beats_lane_mean(spark, split):
    sf, train, test = split
    known_train = train[train["actual_days"].notna()]
    known_test = test[test["actual_days"].notna()]
    means = known_train.groupby("lane")["actual_days"].mean()
    baseline = known_test["lane"].map(means).fillna(known_train["actual_days"].mean())
    preds = models.delivery_days_forecast_model(spark, sf).toPandas()
    assert len(preds) == len(test) and (preds["predicted_days"] >= 0).all()
    scored = known_test.merge(preds, on="order_id")
    model_mae = (scored["predicted_days"] - scored["actual_days"]).abs().mean()
    assert model_mae <= (baseline - known_test["actual_days"]).abs().mean() + 0.05


def test_training_rows_are_spread_over_tasks(spark):
    """However many rows one stored file holds, a task keeps a bounded number of them in memory."""
    rows = spark.range(10_000, numPartitions=1).selectExpr("cast(id AS string) AS order_id")
    sizes = rows.transform(operators._spread, 1000).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) < 2000
    assert operators._spread(rows, 10_000) is rows
