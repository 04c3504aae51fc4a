"""Differences between two versions of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def compare_tables(old: DataFrame, new: DataFrame, key: str = "loan_number") -> DataFrame:
    """Rows of two tables with the same columns that differ: (key, change, changed_columns).

    ``change`` is ``added``, ``removed`` or ``changed``. Null equals null and NaN
    equals NaN. Each table is computed once and its rows are joined by the key, so
    tables that were grouped by the key aren't shuffled again.
    """
    others = [c for c in old.columns if c != key]
    both = old.withColumn("_present", F.lit(True)).alias("one").join(new.withColumn("_present", F.lit(True)).alias("two"), key, "full")
    same = {c: F.col(f"one.{c}").eqNullSafe(F.col(f"two.{c}")) for c in ("_present", *others)}
    unlike = both.filter(~reduce(lambda a, b: a & b, same.values()))
    names = F.array_compact(F.array(*[F.when(~same[c], F.lit(c)) for c in others]))
    change = F.when(F.col("one._present").isNull(), "added").when(F.col("two._present").isNull(), "removed").otherwise("changed")
    changed = F.when(same["_present"], names).otherwise(F.array().cast("array<string>"))
    return unlike.select(key, change.alias("change"), changed.alias("changed_columns"))
