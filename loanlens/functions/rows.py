"""Row serialisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def rows_to_json(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """``key`` plus ``json``: each row as a JSON object text with nulls written as null.

    Dates are written as ``YYYY-MM-DD``, decimals and numbers as JSON numbers,
    and keys follow the column order.
    """
    cols = columns or df.columns
    payload = F.to_json(F.struct(*[F.col(c) for c in cols]),
                        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return df.select(F.col(key), payload.alias("json"))
