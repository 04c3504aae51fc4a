"""How the values of numeric columns move from month to month, from mergeable sketches.

A sketch holds the distribution of one column in one month in a few kilobytes,
however many rows the month has. Stored sketches stand in for the rows: months
merge into quarters or years, and new months are compared with old ones, without
the old rows being read again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

#: Size of a sketch. The share of values at or below a number is then off by about 0.005.
ACCURACY = 1000
#: Quantiles of each month by which two months are compared.
POINTS = 400


def measured_columns(rows: DataFrame) -> list[str]:
    """The decimal, double and bigint columns."""
    return [f.name for f in rows.schema if isinstance(f.dataType, (DecimalType, DoubleType, LongType))]


def monthly_sketches(rows: DataFrame, date: str, columns: list[str] | None = None, accuracy: int = ACCURACY) -> DataFrame:
    """One row for each column and month with values: (column_name, month, filled, sketch).

    Nulls and NaN aren't values. Rows without a date are left out. All columns are
    sketched in one pass, and each task sketches its own rows before the shuffle, so
    a month with most of the rows costs no more than another.
    """
    columns = measured_columns(rows) if columns is None else columns
    values = [F.nullif(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in columns]
    wide = (rows.filter(F.col(date).isNotNull()).groupBy(F.trunc(date, "month").alias("month"))
            .agg(*[F.struct(F.lit(c).alias("column_name"), F.count(v).alias("filled"),
                            F.kll_sketch_agg_double(v, accuracy).alias("sketch")).alias(f"c{i}")
                   for i, (c, v) in enumerate(zip(columns, values))]))
    each = F.explode(F.array(*[F.col(f"c{i}") for i in range(len(columns))])).alias("one")
    return wide.select("month", each).select("one.column_name", "month", "one.filled", "one.sketch").filter("filled > 0")


def merged_sketches(sketches: DataFrame, period: str = "year") -> DataFrame:
    """Sketches of longer periods from those of months, in the same columns; ``month`` is the period's first day."""
    return (sketches.groupBy("column_name", F.trunc("month", period).alias("month"))
            .agg(F.sum("filled").alias("filled"), F.kll_merge_agg_double("sketch").alias("sketch")))


def greatest_gap(one: Column, other: Column, points: int = POINTS) -> Column:
    """The greatest difference between two sketches' shares of values at or below a number, to within 1 / ``points``."""
    def gaps(first: pd.Series, second: pd.Series) -> pd.Series:
        def gap(a: np.ndarray, b: np.ndarray) -> float:
            places = np.concatenate([a, b])
            ranks = [np.maximum(np.searchsorted(q, places, side="right") - 1, 0) for q in (a, b)]
            return float(np.abs(ranks[0] - ranks[1]).max()) / points
        return pd.Series([None if a is None or b is None else gap(a, b) for a, b in zip(first, second)], dtype="float64")

    shares = F.lit([i / points for i in range(points + 1)])
    return F.pandas_udf(gaps, "double")(*[F.kll_sketch_get_quantile_double(s, shares) for s in (one, other)])


def column_drift(sketches: DataFrame) -> DataFrame:
    """Each column's median per month, and how far its values moved since its previous month with values.

    ``drift`` is 0 where both months have the same distribution and 1 where their
    values don't overlap; null in a column's first month. It may be off by 0.02.
    """
    before = F.lag("sketch").over(Window.partitionBy("column_name").orderBy("month"))
    return sketches.withColumn("before", before).select(
        "column_name", "month", "filled", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"),
        greatest_gap(F.col("sketch"), F.col("before")).alias("drift"))
