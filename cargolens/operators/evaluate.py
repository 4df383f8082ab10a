"""Evaluate the dashboard measures for any slice of the order fact.

Order rows are summed up once, at the finest slice asked for; larger slices
are merged from those sums and never read the orders again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.measures import MEASURE_NAMES, OWN_CONDITIONS, measure_parts, measures_of_parts


def summarize(fact: DataFrame, by: list[str]) -> DataFrame:
    """The measures' parts per distinct value of `by` (exact, NULL a value of its own)."""
    return fact.groupBy(*by).agg(*[part.alias(name) for name, part in measure_parts().items()])


def merged_parts() -> list[Column]:
    """Aggregates that add up the parts of smaller slices."""
    return [F.sum(name).alias(name) for name in measure_parts()]


def measures_from(parts: DataFrame, by: list[str], measures: list[str] | None = None) -> DataFrame:
    """Measures of slices from their parts, one row per slice.

    Where a measure has a condition of its own on a column of `by`, the
    condition replaces the slice's: on-time orders per status and carrier are
    those of the carrier, whatever the row's status, and a ratio of such counts
    may exceed 1. The sums over other slices run on one row per slice.
    """
    replaced = {name: F.sum(name).over(Window.partitionBy(*[c for c in by if c not in own]))
                for name, own in OWN_CONDITIONS.items() if set(own) & set(by)}
    found = measures_of_parts()
    return parts.withColumns(replaced).select(*by, *[found[name].alias(name) for name in measures or MEASURE_NAMES])


def evaluate(fact: DataFrame, by: list[str] | None = None, measures: list[str] | None = None,
             where: Column | None = None) -> DataFrame:
    """Measures, all fifteen by default, per distinct value of `by`.

    `where` filters the orders first and holds for every measure. With no `by`
    there is one row over all orders, also if there are none.
    """
    by = by or []
    return measures_from(summarize(fact if where is None else fact.where(where), by), by, measures)


def measure_cube(fact: DataFrame, slicers: list[str]) -> DataFrame:
    """All measures for every subset of the slicers, the empty one included.

    `grain` names the subset ('a+b', or 'total'), which tells a slicer that is
    not in it from one whose value is NULL. Orders are summed up at the finest
    grain only; all others come from those rows.
    """
    grain = F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in slicers])
    parts = summarize(fact, slicers).cube(*slicers).agg(
        F.when(grain == "", "total").otherwise(grain).alias("grain"), *merged_parts())
    return measures_from(parts, ["grain", *slicers])
