"""Sorting, top-n, paging and top-k per group.

Every order is total: callers name tie-break keys, so results do not depend on
physical row order. Top-n plans as ``TakeOrderedAndProject`` (each task keeps
its own n best rows), and top-k per group as a ranked window that Spark cuts
with ``WindowGroupLimit`` before the shuffle, so a hot group sends only k rows
per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from loanlens.functions.literals import column_type


def sort_key(column: str, ascending: bool = True) -> Column:
    """A sort key with nulls last in either direction."""
    c = F.col(column)
    return c.asc_nulls_last() if ascending else c.desc_nulls_last()


def _keys(sortby: str, ascending: bool, tie_breakers: list[str]) -> list[Column]:
    return [sort_key(sortby, ascending)] + [F.col(t).asc_nulls_last() for t in tie_breakers]


def top_n(df: DataFrame, sortby: str, ascending: bool, n: int,
          tie_breakers: list[str] | tuple[str, ...] = (), rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows by ``sortby`` (nulls last), cutting the view to them.

    With ``rank_col`` set, adds the 1-based position. The rank is computed over
    the n rows already taken, so it never touches more than n rows.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    column_type(df, sortby)
    keys = _keys(sortby, ascending, list(tie_breakers))
    taken = df.orderBy(*keys).limit(n)
    if rank_col is None:
        return taken
    return taken.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)))


def page_rows(df: DataFrame, order_by: list[str] | str, start: int = 0, n: int = 0,
              total_col: str | None = "total") -> DataFrame:
    """Rows ``start`` to ``start + n - 1`` of ``df`` in ``order_by`` order.

    ``n = 0`` means no limit. With ``total_col`` set, every row carries the
    number of rows in the whole view, computed as a scalar subquery.
    """
    if start < 0 or n < 0:
        raise ValueError("start and n must not be negative")
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    ordered = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    if start:
        ordered = ordered.offset(start)
    if n:
        ordered = ordered.limit(n)
    if total_col is None:
        return ordered
    total = df.select(F.count(F.lit(1))).scalar()
    return ordered.withColumn(total_col, total)


def top_k_per_group(df: DataFrame, groupby: list[str] | str, sortby: str, k: int,
                    ascending: bool = False, tie_breakers: list[str] | tuple[str, ...] = (),
                    rank_col: str = "rank", keep_null_keys: bool = False) -> DataFrame:
    """The first ``k`` rows of every group at once, with their 1-based rank."""
    if k <= 0:
        raise ValueError("k must be positive")
    keys = [groupby] if isinstance(groupby, str) else list(groupby)
    src = df if keep_null_keys else df.dropna(subset=keys)
    w = Window.partitionBy(*keys).orderBy(*_keys(sortby, ascending, list(tie_breakers)))
    return src.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
