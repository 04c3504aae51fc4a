"""Derived columns: arithmetic and comparisons between columns or with a literal.

Division is true division and gives null on a zero divisor, so later sums stay
finite. Comparisons give a boolean that is never null: false when a side is
null, except ``!=``, which is true when exactly one side is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from loanlens.functions.literals import column_type, typed_literal

ARITHMETIC = ("+", "-", "*", "/")
COMPARISONS = ("==", "!=", ">", "<", ">=", "<=")
DATE_PARTS = {"year": F.year, "month": F.month, "day": F.dayofmonth}


def _is_date(t: T.DataType) -> bool:
    return isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType))


def _combine(a: Column, b: Column, ta: T.DataType, tb: T.DataType, operator: str) -> Column:
    if operator in COMPARISONS:
        if operator == "!=":
            return F.coalesce(a != b, F.lit(True))
        cmp = {"==": a == b, ">": a > b, "<": a < b, ">=": a >= b, "<=": a <= b}[operator]
        return F.coalesce(cmp, F.lit(False))
    if operator not in ARITHMETIC:
        raise ValueError(f"unknown operator {operator!r}; expected {ARITHMETIC + COMPARISONS}")
    if isinstance(ta, T.StringType) or isinstance(tb, T.StringType):
        if operator != "+":
            raise ValueError(f"operator {operator!r} does not apply to text")
        return F.concat(a.cast("string"), b.cast("string"))
    if _is_date(ta) and _is_date(tb):
        if operator != "-":
            raise ValueError(f"operator {operator!r} does not apply to two dates")
        return F.datediff(a, b).cast("bigint")
    if operator == "/":
        return F.try_divide(a.cast("double"), b.cast("double"))
    if operator == "+":
        return a + b
    if operator == "-":
        return a - b
    return a * b


def derive_from_columns(df: DataFrame, col_1: str, col_2: str, operator: str,
                        new_col: str) -> DataFrame:
    """Add (or replace) ``new_col`` = ``col_1 <operator> col_2``."""
    ta, tb = column_type(df, col_1), column_type(df, col_2)
    return df.withColumn(new_col, _combine(F.col(col_1), F.col(col_2), ta, tb, operator))


def derive_from_value(df: DataFrame, column: str, value, operator: str, new_col: str) -> DataFrame:
    """Add (or replace) ``new_col`` = ``column <operator> value``, the literal on the right.

    ``value`` is read in the column's type, so a date column compares with a
    date and a number column with a number.
    """
    ta = column_type(df, column)
    lit = typed_literal(df, column, value)
    return df.withColumn(new_col, _combine(F.col(column), lit, ta, ta, operator))


def extract_datepart(df: DataFrame, column: str, part: str) -> DataFrame:
    """Add ``<column>_<part>`` holding the year, month or day of a date column."""
    if part not in DATE_PARTS:
        raise ValueError(f"unknown date part {part!r}; expected one of {sorted(DATE_PARTS)}")
    column_type(df, column)
    return df.withColumn(f"{column}_{part}", DATE_PARTS[part](F.to_date(F.col(column))))


def convert_dates(df: DataFrame, marker: str = "Date") -> DataFrame:
    """Parse every text column whose name contains ``marker`` into a timestamp.

    Columns already typed as dates or timestamps are left as they are.
    """
    changes = {f.name: F.to_timestamp_ntz(F.col(f.name)) for f in df.schema.fields
               if marker in f.name and isinstance(f.dataType, T.StringType)}
    return df.withColumns(changes) if changes else df
