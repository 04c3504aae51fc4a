"""loanlens: Spark jobs for mortgage lending and lead-conversion reporting.

The package builds reporting tables from raw loan and lead extracts, offers
composable DataFrame operators (filter, derive, join, aggregate, rank, page,
row scoping), runs lexical and hybrid search over a knowledge base of glossary
and recipe files, and enriches and audits assistant conversation records.

Every function takes and returns Spark DataFrames; nothing collects table rows
to the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
