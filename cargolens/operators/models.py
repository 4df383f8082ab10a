"""Learned delivery risk and lead time, and a seasonal monthly sales forecast.

Models are Spark ML pipelines: training and scoring run on the executors,
and the fitted model is a few hundred coefficients. Features are only what
is known when the order is placed: carrier, destination, the carrier and
destination as a pair, the customer's segment, the product's category,
promised and SLA days, order month and weekday, and the order's amounts.
Delivery date, lead time, compliance and status are never features.
"""

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens import labels
from cargolens.functions.numeric import money_sum
from cargolens.sources.locations import materialize

CUTOFF = datetime.date(2026, 1, 1)

CATEGORICAL = ["carrier_id", "dest_region", "lane", "segment", "category", "day_name", "month_text",
               "promise_gap_text"]
NUMERIC = ["promised_days_filled", "promise_missing", "sla_days_filled", "promise_gap",
           "log_sales", "shipping_cost_filled"]


def _text(col: str):
    return F.coalesce(F.col(col).cast("string"), F.lit("<null>"))


def order_time_features(star: DataFrame) -> DataFrame:
    """Feature columns of each order, from attributes known at order time."""
    text = _text
    gap = F.col("promised_days") - F.col("sla_days")
    return star.withColumns({
        "lane": F.concat_ws("|", text("carrier_id"), text("dest_region")),
        "month_text": F.coalesce(F.month("order_date").cast("string"), F.lit("<null>")),
        "promised_days_filled": F.coalesce(F.col("promised_days"), F.col("sla_days"), F.lit(0)).cast("double"),
        "promise_missing": F.col("promised_days").isNull().cast("double"),
        "sla_days_filled": F.coalesce(F.col("sla_days"), F.lit(0)).cast("double"),
        "promise_gap": F.coalesce(gap, F.lit(0)).cast("double"),
        "promise_gap_text": F.coalesce(gap.cast("string"), F.lit("<null>")),
        "log_sales": F.log1p(F.greatest(F.coalesce(F.col("sales_amount").cast("double"), F.lit(0.0)),
                                        F.lit(0.0))),
        "shipping_cost_filled": F.coalesce(F.col("shipping_cost").cast("double"), F.lit(0.0)),
        **{c: text(c) for c in ["carrier_id", "dest_region", "segment", "category", "day_name"]},
    })


def _feature_stages() -> list:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    return [indexer, encoder, assembler]


# Columns the models read: key, split date, labels and features.
MODEL_COLUMNS = ["order_id", "order_date", "compliance", "actual_days", *CATEGORICAL, *NUMERIC]


def _split(star: DataFrame, cutoff: datetime.date) -> tuple[DataFrame, DataFrame]:
    # Fitting passes over the rows many times (indexers, every solver
    # iteration, scoring); the feature rows are written once, so no pass
    # rebuilds the star behind them.
    feats = materialize(order_time_features(star).select(*MODEL_COLUMNS))
    train = feats.filter((F.col("order_date") < F.lit(cutoff)))
    score = feats.filter(F.col("order_date") >= F.lit(cutoff))
    return train, score


# Training rows of one task: solvers keep them in memory, where they take far more room than in their files.
TASK_ROWS = 1_000_000


def _spread(rows: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The training rows in tasks of about `task_rows` at most, however many of them a stored file holds."""
    tasks = -(-rows.count() // task_rows)
    return rows.repartition(tasks, "order_id") if tasks > rows.rdd.getNumPartitions() else rows


def late_risk_scores(star: DataFrame, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """Probability of arriving late for each order on or after `cutoff`.

    Trained on earlier orders with a delivery date; label 1 when late.
    """
    train, score = _split(star, cutoff)
    # A fact row always has an order date, so delivery days are set exactly
    # when the delivery date is.
    labelled = train.filter(F.col("actual_days").isNotNull()).withColumn(
        "label", (F.col("compliance") == F.lit(labels.LATE)).cast("double"))
    model = Pipeline(stages=[*_feature_stages(),
                             LogisticRegression(maxIter=100, regParam=0.001,
                                                elasticNetParam=0.0)]).fit(_spread(labelled))
    scored = model.transform(score)
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))


def delivery_days_forecast(star: DataFrame, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """Predicted delivery days (never negative) for each order on or after `cutoff`."""
    train, score = _split(star, cutoff)
    labelled = train.filter(F.col("actual_days").isNotNull()).withColumn(
        "label", F.col("actual_days").cast("double"))
    model = Pipeline(stages=[*_feature_stages(),
                             LinearRegression(maxIter=100, regParam=0.001, loss="huber")]).fit(_spread(labelled))
    scored = model.transform(score)
    return scored.select("order_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"))


def monthly_sales_forecast(fact: DataFrame, by: str = "carrier_id", horizon: int = 6, stray_days: int = 4) -> DataFrame:
    """Sales per group for the `horizon` months after the data ends.

    Corrections may move an order a few days past the end, so a month whose
    orders all lie in its first `stray_days` days has not begun yet.

    Seasonal forecast with trend: the same month a year earlier, scaled by
    the group's last twelve months over the twelve before them (1 when the
    earlier year has no sales). Runs on monthly aggregates only.
    """
    monthly = materialize(fact.groupBy(by, F.trunc("order_date", "month").alias("period")).agg(
        money_sum("sales_amount").alias("sales"), F.max("order_date").alias("order_date")))
    last = monthly.select(F.trunc(F.date_sub(F.max("order_date"), stray_days), "month")).scalar()
    monthly = monthly.drop("order_date").where(F.col("period") <= last)
    recent = F.col("period") > F.add_months(last, -12)
    before = (F.col("period") <= F.add_months(last, -12)) & (F.col("period") > F.add_months(last, -24))
    trend = monthly.groupBy(by).agg(
        F.sum(F.when(recent, F.col("sales"))).alias("_recent"),
        F.sum(F.when(before, F.col("sales"))).alias("_before"))
    growth = F.when(F.col("_before") > 0, F.col("_recent").cast("double") / F.col("_before").cast("double")) \
        .otherwise(F.lit(1.0))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    targets = trend.select(by, growth.alias("growth"), F.explode(steps).alias("_step")) \
        .withColumn("period", F.add_months(last, F.col("_step")))
    base = monthly.withColumn("period", F.add_months(F.col("period"), 12)) \
        .withColumnRenamed("sales", "_base")
    cond = [F.col(f"t.{by}").eqNullSafe(F.col(f"b.{by}")), F.col("t.period") == F.col("b.period")]
    joined = targets.alias("t").join(base.alias("b"), cond, "left")
    fallback = Window.partitionBy(F.col(f"t.{by}"))
    base_sales = F.coalesce(F.col("b._base").cast("double"),
                            F.avg(F.col("b._base").cast("double")).over(fallback), F.lit(0.0))
    return joined.select(F.col(f"t.{by}").alias(by), F.year("t.period").cast("int").alias("year"),
                         F.month("t.period").cast("int").alias("month"),
                         (base_sales * F.col("t.growth")).alias("forecast_sales"))
