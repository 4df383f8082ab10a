"""Order fact builds: the two cleaning routes, and the fact written as a table."""

from pyspark.sql import DataFrame, SparkSession

from cargolens import schema
from cargolens.operators.fact import build_base_fact, build_fact_earliest, build_fact_first_seen
from cargolens.plans.sqlparts import FACT_EARLIEST_SQL, FACT_FIRST_SEEN_SQL
from cargolens.sources.locations import output_path
from cargolens.sources.sinks import read_written, write_table
from cargolens.sources.tables import read_staging

FACT_BUILD_EARLIEST_SQL = FACT_EARLIEST_SQL
FACT_BUILD_FIRST_SEEN_SQL = FACT_FIRST_SEEN_SQL


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest-route order fact as a lazy plan over staging."""
    return build_fact_earliest(read_staging(spark, data_dir))


def base_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest-route fact without the customer sequence and moving average."""
    return build_base_fact(read_staging(spark, data_dir))


def fact_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact_first_seen(read_staging(spark, data_dir))


def fact_build_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean staging into the order fact and write it as a new version."""
    path = write_table(fact(spark, data_dir), output_path(spark, data_dir, "fact_orders"))
    return read_written(spark, path, schema.FACT)


def fact_build_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean staging by the first-seen route and write it as a new version."""
    path = write_table(fact_first_seen(spark, data_dir),
                       output_path(spark, data_dir, "fact_orders_first_seen"))
    return read_written(spark, path, schema.FACT_FIRST_SEEN)
