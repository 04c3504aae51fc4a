"""Incremental maintenance of the loans table.

The stored state is the current extract of every loan, kept by the month in
which the loan's file was started. Loans in progress are mostly recent, so an
increment touches few months. Merging rewrites only these: for each loan, the
extract with the greatest ``extracted_at`` among the stored row and the new
extracts wins, and a loan whose start moves to another month leaves the old one.
Each merge writes the touched months to a new folder and then a manifest
naming, for every month, the folder that holds it. The manifest is written
last, so a merge stopped part-way leaves the previous version in force and can
simply run again. Merging the same increment twice gives the same table. Nothing
is overwritten; folders that no manifest names can be deleted.

The loans table is the shaping of the stored state (see
:func:`loanlens.plans.loans.shape_loans`), so it always equals the table built
from all extracts at once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from loanlens.plans.loans import current_extracts, shape_loans

MONTH = "start_month"


class LoanStateTable:
    """A versioned table of the current extract of every loan, by start month."""

    def __init__(self, spark: SparkSession, path: str, key: str = "loan_number",
                 version_col: str = "extracted_at", start_col: str = "file_started_at"):
        self.spark, self.path = spark, path.rstrip("/")
        self.key, self.version_col, self.start_col = key, version_col, start_col

    @property
    def _manifests(self) -> str:
        return f"{self.path}/manifest"

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def manifest(self, version: int | None = None) -> tuple[int, dict[int, str]]:
        """A committed version, the newest by default, and its month -> data folder map.

        A manifest has one row per month (as ``year * 100 + month``), and only
        one is collected.
        """
        try:
            rows = self.spark.read.schema(f"{MONTH} int, folder string, version int").json(self._manifests)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return 0, {}
            raise
        latest = (rows.agg(F.max("version")).first()[0] or 0) if version is None else version
        return latest, {r[MONTH]: r["folder"] for r in rows.filter(F.col("version") == latest).collect()}

    def read_state(self, months: list[int] | None = None, version: int | None = None) -> DataFrame | None:
        """Stored current extracts, optionally only of some start months, or as of an earlier version."""
        _, placement = self.manifest(version)
        by_folder: dict[str, list[int]] = {}
        for month, folder in placement.items():
            if months is None or month in months:
                by_folder.setdefault(folder, []).append(month)
        out = None
        for folder, held in by_folder.items():
            part = self.spark.read.parquet(self._data(folder)).filter(F.col(MONTH).isin(held))
            out = part if out is None else out.unionByName(part)
        return out

    def _by_month(self, extracts: DataFrame) -> DataFrame:
        start = F.col(self.start_col)
        return current_extracts(extracts, self.key, self.version_col).withColumn(
            MONTH, (F.year(start) * 100 + F.month(start)).cast("int"))

    def merge(self, increment: DataFrame) -> int:
        """Merge raw extracts into the table; returns the committed version."""
        version, placement = self.manifest()
        fresh = self._by_month(increment)
        months = fresh.select(MONTH)
        stored = self.read_state()
        if stored is not None:  # reads the loan numbers only
            months = months.unionByName(stored.select(self.key, MONTH).join(fresh.select(self.key), self.key, "left_semi").select(MONTH))
        touched = sorted(r[0] for r in months.distinct().collect())
        if not touched:
            return version
        old = self.read_state(touched)
        merged = fresh if old is None else self._by_month(old.drop(MONTH).unionByName(increment))
        folder = uuid.uuid4().hex
        # few files per month, and several tasks for a large one
        merged.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(self._data(folder))
        rows = sorted((placement | dict.fromkeys(touched, folder)).items())
        (self.spark.createDataFrame(rows, f"{MONTH} int, folder string")
         .coalesce(1).write.mode("append").json(f"{self._manifests}/version={version + 1}"))
        return version + 1

    def loans(self, since_year: int = 2020, retail_label: str = "Retail") -> DataFrame:
        """The loans table over the stored state."""
        state = self.read_state()
        if state is None:
            raise ValueError(f"no committed version at {self.path}")
        return shape_loans(state.drop(MONTH), since_year, retail_label)
