"""Declared-schema scans of the shipment source tables.

Each table is one Parquet dataset `<data_dir>/<name>.parquet`. The stored
columns are compared with the declared ones first, since a Parquet reader
would widen a narrower type and fill a missing column with NULL. Column
selection and filters applied later reach the Parquet scan through Catalyst.
"""

from pyspark.sql import DataFrame, SparkSession

from cargolens import schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as declared; raises TypeError if a declared column is missing or stored with another type."""
    declared = schema.TABLES[name]
    stored = spark.read.parquet(table_path(data_dir, name))
    types = dict(stored.dtypes)
    wrong = [f"{f.name} is {types.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
             for f in declared if types.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise TypeError(f"{name}: {'; '.join(wrong)}")
    return stored.select(*declared.names)


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shipment rows; dates stay text until the cleaning step types them."""
    return read_table(spark, data_dir, "shipment_staging")


def read_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_master")


def read_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_master")


def read_carrier_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "carrier_master")
