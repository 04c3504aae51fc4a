"""Row filters over a view.

Every filter is a plain Catalyst predicate, so comparisons against literals are
pushed into the Parquet scan where the source allows it. Null handling follows
the reporting convention: ``==`` and the ordering comparisons never match a
null, ``!=`` keeps rows whose value is null, and ``contains`` never matches a
null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from loanlens.functions.literals import column_type, typed_literal

CONDITIONS = ("==", "!=", ">", "<", ">=", "<=", "contains", "is_null", "not_null")

# Named loan milestones and the loans-table date that marks each one as reached.
MILESTONE_DATES = {
    "started": "started_date",
    "pre-approved": "pre_approval_date",
    "greenlit": "greenlight_approval_date",
    "application": "application_date",
    "locked": "lock_date",
    "closed": "closing_date",
    "denied": "denial_date",
}


def predicate(df: DataFrame, column: str, condition: str, value=None) -> Column:
    """The boolean column for ``column <condition> value`` on ``df``."""
    if condition not in CONDITIONS:
        raise ValueError(f"unknown condition {condition!r}; expected one of {CONDITIONS}")
    c = F.col(column)
    column_type(df, column)
    if condition == "is_null":
        return c.isNull()
    if condition == "not_null":
        return c.isNotNull()
    if value is None:
        raise ValueError(f"condition {condition!r} needs a value")
    if condition == "contains":
        return F.lower(c.cast("string")).contains(F.lit(str(value).lower()))
    v = typed_literal(df, column, value)
    if condition == "==":
        return c == v
    if condition == "!=":
        return ~c.eqNullSafe(v)
    if condition == ">":
        return c > v
    if condition == "<":
        return c < v
    if condition == ">=":
        return c >= v
    return c <= v


def filter_rows(df: DataFrame, column: str, condition: str, value=None) -> DataFrame:
    """Keep rows of ``df`` where ``column <condition> value`` holds.

    ``value`` is converted to the column's type first; see
    :mod:`loanlens.functions.literals`. Successive calls combine with AND.
    """
    return df.filter(predicate(df, column, condition, value))


def in_scope(branch: str | None, unrestricted: bool = False, column: str = "branch_code") -> Column:
    """The condition by which :func:`scope_rows` keeps a row."""
    if unrestricted:
        return F.lit(True)
    return F.lit(False) if branch is None else F.col(column) == F.lit(branch)


def scope_rows(df: DataFrame, branch: str | None, unrestricted: bool = False,
               column: str = "branch_code") -> DataFrame:
    """Restrict a dataset to one branch before any other operation.

    Matching is exact; a null ``branch`` matches nothing. An unrestricted user
    sees every row. This is row scoping for reporting, not access control.
    """
    return df if unrestricted else df.filter(in_scope(branch, column=column))


def scope_rows_by_grants(df: DataFrame, grants: DataFrame, column: str = "branch_code",
                         grant_column: str = "branch_code") -> DataFrame:
    """Restrict rows to the branches listed in a grants table (a semi join)."""
    return df.join(grants.select(F.col(grant_column).alias(column)).distinct(),
                   on=column, how="left_semi")


def filter_since_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Keep rows whose date or timestamp ``column`` falls in ``year`` or later.

    Written as a bound on the column (not ``year(column) >= year``) so the scan
    can skip row groups.
    """
    start = dt.date(int(year), 1, 1)
    lit = F.lit(start)
    if column_type(df, column).typeName().startswith("timestamp"):
        lit = lit.cast(column_type(df, column))
    return df.filter(F.col(column) >= lit)


def filter_milestone(df: DataFrame, milestone: str, dates: dict[str, str] | None = None) -> DataFrame:
    """Keep loans that reached ``milestone``, i.e. whose milestone date is set."""
    mapping = dates or MILESTONE_DATES
    key = milestone.strip().lower()
    if key not in mapping:
        raise ValueError(f"unknown milestone {milestone!r}; expected one of {sorted(mapping)}")
    return df.filter(F.col(mapping[key]).isNotNull())


def filter_recent_days(df: DataFrame, column: str, as_of: dt.date | str, days: int) -> DataFrame:
    """Keep rows whose date ``column`` lies in the ``days`` days ending on ``as_of``.

    ``as_of`` is the anchor of relative date filters; in production it is
    today's date, and tests pin it.
    """
    anchor = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    first = anchor - dt.timedelta(days=int(days) - 1)
    return df.filter(F.col(column).between(F.lit(first), F.lit(anchor)))


def today() -> Column:
    """Today's date as the anchor for relative date filters."""
    return F.current_date()
