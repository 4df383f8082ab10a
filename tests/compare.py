"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import math
from collections import Counter
from decimal import Decimal


def _norm(value, digits=9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, int) and not isinstance(value, bool):
        return Decimal(value)
    return value


def rows_of(records, columns=None):
    return Counter(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    idx = [names.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in rel.fetchall()])


def diff(spark_counter, duck_counter, limit=5):
    only_spark = spark_counter - duck_counter
    only_duck = duck_counter - spark_counter
    return list(only_spark.items())[:limit], list(only_duck.items())[:limit]
