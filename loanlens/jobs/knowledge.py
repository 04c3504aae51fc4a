"""Jobs over the knowledge base: entry parsing and the branch glossary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loanlens.plans import glossary
from loanlens.session import new_location
from loanlens.sources.knowledge import ENTRY_COLUMNS, current_snapshots, knowledge_entries, quarantine_report, write_quarantine
from loanlens.sources.tables import read_table
from loanlens.stored import replace_table


def entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per glossary or recipe entry of every valid current snapshot."""
    return knowledge_entries(read_table(spark, root, "knowledge_files")).select(*ENTRY_COLUMNS)


def load_entries(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored knowledge entries, and the ids of snapshots with bad bodies to a quarantine table."""
    write_quarantine(read_table(spark, root, "knowledge_files"), new_location(spark, "knowledge_quarantine"))
    return replace_table(entries(spark, root), "knowledge_entries")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Current knowledge-file snapshots that can't be loaded, each with the reason."""
    return quarantine_report(read_table(spark, root, "knowledge_files"))


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return entries(spark, root).filter(F.col("file_name") == glossary.GLOSSARY_FILE)


def _fresh(spark: SparkSession, root: str) -> DataFrame:
    return glossary.fresh_branch_entries(read_table(spark, root, "divisions"),
                                         read_table(spark, root, "branch_offices"),
                                         read_table(spark, root, "employees"))


def branch_glossary(spark: SparkSession, root: str) -> DataFrame:
    """The stored branch glossary merged with fresh entries, after writing it as a new snapshot."""
    branch_glossary_snapshot(spark, root)
    return glossary.merge_glossary(_stored(spark, root), _fresh(spark, root))


def branch_glossary_snapshot(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the merged branch glossary as a new JSON snapshot and read it back."""
    stored = _stored(spark, root)
    merged = glossary.merge_glossary(stored, _fresh(spark, root))
    header = (current_snapshots(read_table(spark, root, "knowledge_files"))
              .filter(F.col("file_name") == glossary.GLOSSARY_FILE).select("title", "description"))
    doc = glossary.snapshot_document(merged, stored, header.select("title").scalar(),
                                     header.select("description").scalar())
    target = path or new_location(spark, "glossary_snapshots")
    glossary.write_snapshot(doc, target)
    return glossary.read_snapshot(spark, target)
