"""Learned late-delivery risk and lead time for 2026 orders, and a monthly sales forecast."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import models
from cargolens.plans.dimensions import star
from cargolens.plans.facts import base_fact


def late_delivery_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each 2026 order arrives late, learned from earlier deliveries."""
    return models.late_risk_scores(star(spark, data_dir))


def delivery_days_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delivery days of each 2026 order, learned from earlier deliveries."""
    return models.delivery_days_forecast(star(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per carrier for the six months after the data ends."""
    return models.monthly_sales_forecast(base_fact(spark, data_dir))
