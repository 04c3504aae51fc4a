"""Conversion of text literals to a column's type.

Operators receive comparison values as text (from a caller, a form or a
request) and compare them in the type of the column they filter, so that
``'400000'`` compares as a number and ``'2024-01-01'`` as a date. Fractions are
kept: ``'700.5'`` against an integer column compares as 700.5. A value that
cannot be read in the column's type is an error, never an empty result.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

_TRUE = {"true", "t", "yes", "y", "1"}
_FALSE = {"false", "f", "no", "n", "0"}


def parse_literal(dtype: T.DataType, value):
    """Return ``value`` as a Python object of the Spark type ``dtype``.

    Integral columns accept fractional text and return a ``Decimal`` so that the
    comparison keeps the fraction.
    """
    if value is None:
        return None
    text = value if isinstance(value, str) else None
    if isinstance(dtype, T.StringType):
        return value if isinstance(value, str) else str(value)
    if isinstance(dtype, T.BooleanType):
        if isinstance(value, bool):
            return value
        low = str(value).strip().lower()
        if low in _TRUE:
            return True
        if low in _FALSE:
            return False
        raise ValueError(f"cannot read {value!r} as a boolean")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        try:
            num = Decimal(text.strip()) if text is not None else Decimal(str(value))
        except (InvalidOperation, AttributeError):
            raise ValueError(f"cannot read {value!r} as a number") from None
        if not num.is_finite():
            raise ValueError(f"cannot compare with non-finite {value!r}")
        return int(num) if num == num.to_integral_value() and not isinstance(dtype, T.DecimalType) else num
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        try:
            return float(text.strip()) if text is not None else float(value)
        except ValueError:
            raise ValueError(f"cannot read {value!r} as a number") from None
    if isinstance(dtype, T.DateType):
        if isinstance(value, dt.datetime):
            return value.date()
        if isinstance(value, dt.date):
            return value
        try:
            return dt.datetime.fromisoformat(str(value).strip()).date()
        except ValueError:
            raise ValueError(f"cannot read {value!r} as a date") from None
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, dt.datetime):
            return value
        if isinstance(value, dt.date):
            return dt.datetime(value.year, value.month, value.day)
        try:
            return dt.datetime.fromisoformat(str(value).strip())
        except ValueError:
            raise ValueError(f"cannot read {value!r} as a timestamp") from None
    raise ValueError(f"no literal conversion for column type {dtype.simpleString()}")


def typed_literal(df: DataFrame, column: str, value) -> Column:
    """A literal column holding ``value`` read in the type of ``df[column]``."""
    dtype = column_type(df, column)
    parsed = parse_literal(dtype, value)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(parsed).cast(dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.lit(parsed).cast(T.DoubleType())
    return F.lit(parsed)


def column_type(df: DataFrame, column: str) -> T.DataType:
    """The Spark type of ``df[column]``; a missing column is a ``ValueError``."""
    try:
        return df.schema[column].dataType
    except KeyError:
        raise ValueError(f"column {column!r} is not in the view: {df.columns}") from None
