"""Grouped and whole-view aggregates.

One aggregation function applies to several columns; outputs keep their input
names. Every function skips nulls. The median is exact and computed by a
distributed selection, so a group of any size is never held by one task. ``sum`` and the counts give 0 over no
values; the others give null. Grouping drops rows whose key is null unless
asked to keep them. Spark computes partial aggregates on each task before the
shuffle on the group keys, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from loanlens.functions.literals import column_type

AGGREGATIONS = ("min", "max", "sum", "count", "mean", "median", "std", "nunique")
_NUMERIC_ONLY = ("sum", "mean", "median", "std")


def aggregate_expr(column: str, aggregation: str, dtype: T.DataType | None = None) -> Column:
    """The aggregate column for one function over one column, named after the column."""
    c = F.col(column)
    if aggregation == "min":
        out = F.min(c)
    elif aggregation == "max":
        out = F.max(c)
    elif aggregation == "sum":
        if isinstance(dtype, T.StringType):
            raise ValueError(f"cannot sum text column {column!r}")
        src = c.cast("int") if isinstance(dtype, T.BooleanType) else c
        out = F.coalesce(F.sum(src), F.lit(0))
    elif aggregation == "count":
        out = F.count(c)
    elif aggregation == "mean":
        out = F.avg(c).cast("double")
    elif aggregation == "median":
        out = F.median(c).cast("double")
    elif aggregation == "std":
        out = F.stddev_samp(c).cast("double")
    elif aggregation == "nunique":
        out = F.count_distinct(c)
    elif aggregation == "approx_median":
        out = F.percentile_approx(c.cast("double"), 0.5, 10000)
    elif aggregation == "approx_nunique":
        out = F.approx_count_distinct(c, 0.02)
    else:
        raise ValueError(f"unknown aggregation {aggregation!r}; expected one of {AGGREGATIONS}")
    return out.alias(column)


def aggregate_group(df: DataFrame, groupby: list[str] | str, columns: list[str] | str,
                    aggregation: str, keep_null_keys: bool = False) -> DataFrame:
    """Apply one aggregation to ``columns`` per group of ``groupby`` keys."""
    keys = [groupby] if isinstance(groupby, str) else list(groupby)
    cols = [columns] if isinstance(columns, str) else list(columns)
    if not keys or not cols:
        raise ValueError("aggregate_group needs group keys and columns")
    for name in keys + cols:
        column_type(df, name)
    src = df if keep_null_keys else df.dropna(subset=keys)
    if aggregation == "median" and not keep_null_keys:
        out = exact_median(src, keys, cols[0])
        for c in cols[1:]:
            out = out.join(exact_median(src, keys, c), keys)
        return out
    return src.groupBy(*keys).agg(*[aggregate_expr(c, aggregation, df.schema[c].dataType)
                                    for c in cols])


def aggregate_per_column(df: DataFrame, groupby: list[str] | str, functions: dict[str, str],
                         order: list[str] | None = None) -> DataFrame:
    """Group with a function of its own for each column: ``{"loan_amount": "sum", ...}``.

    Besides the usual functions there is ``first``: the non-null value of the
    row that comes first by the ``order`` columns.
    """
    keys = [groupby] if isinstance(groupby, str) else list(groupby)
    if "first" in functions.values() and not order:
        raise ValueError("'first' needs columns to order by")

    def one(column: str, function: str) -> Column:
        dtype = column_type(df, column)
        if function == "first":
            return F.min_by(column, F.when(F.col(column).isNotNull(), F.struct(*order))).alias(column)
        return aggregate_expr(column, function, dtype)

    return df.dropna(subset=keys).groupBy(*keys).agg(*[one(c, f) for c, f in functions.items()])


def _numeric(t: T.DataType) -> bool:
    return isinstance(t, (T.NumericType, T.BooleanType))


def aggregate_all(df: DataFrame, aggregation: str) -> DataFrame:
    """Apply one aggregation to every column, giving one row.

    Numeric functions skip non-numeric columns; ``min``, ``max``, ``count`` and
    ``nunique`` apply to every column.
    """
    if aggregation not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {aggregation!r}; expected one of {AGGREGATIONS}")
    fields = [f for f in df.schema.fields
              if aggregation not in _NUMERIC_ONLY or _numeric(f.dataType)]
    return df.agg(*[aggregate_expr(f.name, aggregation, f.dataType) for f in fields])


def aggregate_column(df: DataFrame, column: str, aggregation: str) -> DataFrame:
    """One scalar aggregate of one column as a one-row frame; ``df`` is unchanged."""
    if aggregation not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {aggregation!r}; expected one of {AGGREGATIONS}")
    return df.agg(aggregate_expr(column, aggregation, column_type(df, column)))


def count_rows(df: DataFrame, **conditions: Column) -> DataFrame:
    """Row count of ``df`` plus one count per named condition, in a single pass."""
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs += [F.count(F.when(cond, 1)).alias(name) for name, cond in conditions.items()]
    return df.agg(*exprs)


def exact_median(df: DataFrame, keys: list[str] | str, value: str, out: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values), null for no values.

    A quantile sketch per group gives two values between which the middle ones
    lie. Values below them are only counted; those between are counted by value,
    and the middle ranks are found in these counts. One row per group of ``df``
    with a non-null key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    out = out or value
    keyed = df.dropna(subset=keys).select(*keys, F.col(value).alias("_v"))
    near = keyed.groupBy(*keys).agg(F.count("_v").alias("_n"), F.percentile_approx("_v", [0.49, 0.51], 10000).alias("_near"))
    ranged = keyed.filter(F.col("_v").isNotNull()).join(near, keys)
    low, high = F.col("_near")[0], F.col("_near")[1]
    # all values below the range share one entry, which no middle rank falls on
    counts = (ranged.filter(F.col("_v") <= high)
              .groupBy(*keys, "_n", F.when(F.col("_v") >= low, F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first())
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first, second = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    holds = lambda rank: F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_c") < rank), F.col("_v")))
    medians = (counts.withColumn("_upto", upto).groupBy(*keys)
               .agg(((holds(first) + holds(second)) / 2).cast("double").alias(out)))
    return near.select(*keys).join(medians, keys, "left")
