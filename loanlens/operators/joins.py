"""Equality joins between views.

Joins follow SQL null rules (a null key matches nothing) unless ``null_safe``
is set. The result has one key column, named after the left key, holding the
left key or, for rows only the right side has, the right key. Other column
names the two sides share get a ``_right`` suffix on the right side. Spark
chooses the join strategy; a side is broadcast only through
:func:`broadcast_if_small`, which checks its size first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

JOIN_TYPES = ("inner", "left", "right", "outer")


def join_views(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
               how: str = "inner", null_safe: bool = False,
               suffix: str = "_right") -> DataFrame:
    """Join ``right`` to ``left`` on ``left_on = right_on``."""
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; expected one of {JOIN_TYPES}")
    if left_on not in left.columns or right_on not in right.columns:
        raise ValueError(f"join keys {left_on!r}/{right_on!r} are not in the views")
    rk = "__right_key"
    renamed = right.withColumnRenamed(right_on, rk)
    for c in renamed.columns:
        if c != rk and c in left.columns:
            renamed = renamed.withColumnRenamed(c, c + suffix)
    lk = F.col(left_on)
    cond = lk.eqNullSafe(renamed[rk]) if null_safe else lk == renamed[rk]
    order = [left_on] + [c for c in left.columns if c != left_on] + \
        [c for c in renamed.columns if c != rk]
    if null_safe or how == "inner":
        joined = left.join(renamed, cond, "full" if how == "outer" else how)
        key = F.coalesce(left[left_on], renamed[rk]) if how in ("right", "outer") else left[left_on]
        return _project(joined, left, renamed, left_on, rk, key).select(*order)
    # A null key matches nothing. Rows with null keys are set aside before the
    # shuffle (they would all hash to one task) and added back unmatched.
    lkeyed, rkeyed = left.filter(lk.isNotNull()), renamed.filter(F.col(rk).isNotNull())
    joined = lkeyed.join(rkeyed, lkeyed[left_on] == rkeyed[rk], "full" if how == "outer" else how)
    key = F.coalesce(lkeyed[left_on], rkeyed[rk]) if how in ("right", "outer") else lkeyed[left_on]
    out = _project(joined, lkeyed, rkeyed, left_on, rk, key).select(*order)
    if how in ("left", "outer"):
        out = out.unionByName(left.filter(lk.isNull()), allowMissingColumns=True)
    if how in ("right", "outer"):
        unmatched = renamed.filter(F.col(rk).isNull()).withColumnRenamed(rk, left_on)
        out = out.unionByName(unmatched, allowMissingColumns=True)
    return out.select(*order)


def _project(joined: DataFrame, left: DataFrame, right: DataFrame, left_on: str, rk: str,
             key) -> DataFrame:
    cols = [key.alias(left_on)] + [left[c] for c in left.columns if c != left_on]
    cols += [right[c] for c in right.columns if c != rk]
    return joined.select(*cols)


def anti_join(left: DataFrame, right: DataFrame, on: list[str] | str) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` on ``on`` (a set difference)."""
    return left.join(right, on=on, how="left_anti")


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack two views by column name, filling missing columns with null; repeats stay."""
    return first.unionByName(second, allowMissingColumns=True)


def upsert_by_key(stored: DataFrame, fresh: DataFrame, key: list[str] | str) -> DataFrame:
    """Fresh rows replace stored rows of the same key; other stored rows stay."""
    return stored.join(fresh.select(key if isinstance(key, list) else [key]), on=key,
                       how="left_anti").unionByName(fresh, allowMissingColumns=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Runs a count, so use it for dimension tables, not for fact tables. Larger
    inputs are returned unmarked and Spark shuffles both sides instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
