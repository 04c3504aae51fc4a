"""The assistant's start-up load: every table it answers from, built in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loanlens.jobs import knowledge, leads, loans
from loanlens.plans import search
from loanlens.plans.glossary import GLOSSARY_FILE
from loanlens.session import materialize, new_location
from loanlens.sources.knowledge import ENTRY_COLUMNS, current_snapshots, knowledge_categories, knowledge_entries, write_quarantine
from loanlens.sources.tables import read_table
from loanlens.stored import replace_table


def glossary_body(glossary: DataFrame) -> Column:
    """The glossary as the body of a knowledge file, in document order.

    It holds one entry per branch, which bounds the one row it is gathered in.
    """
    entry = F.struct("position", "name", F.struct("definition", "description", "aliases").alias("value"))
    ordered = F.array_sort(F.collect_list(entry))
    body = F.map_from_arrays(F.transform(ordered, lambda e: e["name"]), F.transform(ordered, lambda e: e["value"]))
    return glossary.agg(F.to_json(body)).scalar()


def refresh_context(spark: SparkSession, root: str) -> DataFrame:
    """Write the glossary, loans, leads, entries and postings tables; returns (table_name, row_count).

    The refreshed glossary takes the place of the stored one's body before the
    entries are parsed and indexed, so new branches are found at once. Each run
    replaces the stored tables as a whole, so a rerun never adds rows.
    """
    glossary = replace_table(knowledge.branch_glossary_snapshot(spark, root), "glossary")
    body = F.when(F.col("file_name") == GLOSSARY_FILE, glossary_body(glossary)).otherwise(F.col("body"))
    files = materialize(current_snapshots(read_table(spark, root, "knowledge_files")).withColumn("body", body), "knowledge_files")
    write_quarantine(files, new_location(spark, "knowledge_quarantine"))
    entries = knowledge_entries(files)
    postings = search.postings(search.corpus(knowledge_categories(files), entries))
    tables = {
        "glossary": glossary,
        "loans": loans.write_loans(spark, root),
        "leads": leads.write_leads(spark, root),
        "entries": replace_table(entries.select(*ENTRY_COLUMNS), "knowledge_entries"),
        "postings": replace_table(postings.select("file_name", "kind", "category", "name", "gram", "tf", "weight"), "search_index"),
    }
    counts = [table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, table in tables.items()]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out
