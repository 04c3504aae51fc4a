"""Choosing and reshaping the view that later operators work on.

A session works on a current view. It starts from one of the named datasets
(already scoped to the user's branch) and each operator returns a new view;
inputs are never modified, so going back to a dataset is just choosing it
again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

DEFAULT_DATASET = "loans"


def select_base(datasets: Mapping[str, DataFrame], name: str = DEFAULT_DATASET) -> DataFrame:
    """The named dataset as the new current view; an unknown name is an error."""
    if name not in datasets:
        raise ValueError(f"unknown dataset {name!r}; known: {sorted(datasets)}")
    return datasets[name]


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns`` in the given order; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the view: {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns (old name to new name); names may contain spaces."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the view: {df.columns}")
    return df.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in df.columns])
