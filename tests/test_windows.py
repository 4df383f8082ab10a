"""Split-group windows against the plain single-partition windows they replace.

Data is generated for the test: one hot group holds most rows, one group is
NULL, values have NULLs, and several rows share a day.
"""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from cargolens.functions.numeric import round_ratio


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    start = datetime.date(2024, 1, 1)
    data = []
    for i in range(3000):
        group = "hot" if i % 3 else rnd.choice(["a", "b", None])
        day = start + datetime.timedelta(days=rnd.randrange(40))
        value = None if rnd.random() < 0.15 else rnd.randrange(0, 12)
        order = None if i == 17 else f"o{rnd.randrange(10**9):09d}-{i}"
        data.append((group, day, order, value))
    return spark.createDataFrame(data, "g string, d date, o string, v int")


def _plain_order():
    return [F.col("d").asc_nulls_last(), F.col("o").asc_nulls_last()]


def test_round_ratio_is_half_away_from_zero(spark):
    cases = [(201, 200, "1.01"), (1, 8, "0.13"), (-1, 8, "-0.13"), (5, -8, "-0.63"), (2, 3, "0.67"),
             (1, 200, "0.01"), (-1, 200, "-0.01"), (0, 5, "0.00")]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert [str(v) for v in got] == [want for _, _, want in cases]
    assert df.select(round_ratio(F.col("n"), F.lit(0))).collect()[0][0] is None
