"""The knowledge base: glossary and recipe files uploaded as snapshots.

Each upload of a file is a snapshot row whose body is a JSON object from entry
name to entry. The current snapshot of a file is its latest upload. A current
snapshot whose body is not such an object is quarantined: it contributes no
entries, and older snapshots of the file are not used in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

ENTRY = T.StructType([
    T.StructField("definition", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("relevant_functions", T.ArrayType(T.StringType())),
    T.StructField("example_prompt", T.StringType()),
    T.StructField("example_solution", T.StringType()),
])
BODY = T.MapType(T.StringType(), ENTRY)

ENTRY_COLUMNS = ("file_name", "kind", "category", "name", "position", "definition", "description",
                 "aliases", "relevant_functions", "example_prompt", "example_solution",
                 "category_title", "category_description")


def current_snapshots(knowledge_files: DataFrame) -> DataFrame:
    """One row per file name: its latest snapshot (ties to the greater file id)."""
    order = F.struct(F.col("loaded_at"), F.col("file_id"))
    others = [c for c in knowledge_files.columns if c != "file_name"]
    return knowledge_files.groupBy("file_name").agg(
        *[F.max_by(F.col(c), order).alias(c) for c in others])


def _with_end(body: Column, kind: T.DataType, end: str) -> Column:
    """The JSON values that ``body`` holds, and ``end``.

    The parser ignores text after a value. So the body is read as the first
    element of an array whose second and last element is ``end``.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit(f",{end}]")), T.ArrayType(kind), {"allowSingleQuotes": "false"})


def _alone(parsed: Column) -> Column:
    """The one value before the end, or null when there are more or none."""
    return F.when(F.size(parsed) == 2, parsed[0])


def entries_of(parsed: Column) -> Column:
    """The parsed body as a map from entry name to entry, or null when it is not one.

    A body that is not valid JSON, not an object, or holds a value that is not
    an object gives null.
    """
    m = _alone(parsed)
    ok = m.isNotNull() & F.forall(F.map_values(m), lambda v: v.isNotNull())
    return F.when(ok, m)


def category_of(file_name: Column) -> Column:
    """A file's category: its name up to the first dot."""
    return F.substring_index(file_name, ".", 1)


def parse_snapshots(knowledge_files: DataFrame) -> DataFrame:
    """Current snapshots with ``category``, ``entries`` (parsed body) and ``names``.

    ``names`` lists entry names once each, in body order; a name repeated in a
    body keeps its first place.
    """
    cur = current_snapshots(knowledge_files)
    # The body is parsed inside a one-element generator, so the parse runs once
    # per snapshot even where later checks, filters and projections use its result.
    parsed = cur.select(
        "file_id", "file_name", "kind", "title", "description", "loaded_at",
        category_of(F.col("file_name")).alias("category"),
        F.explode_outer(F.array(_with_end(F.col("body"), BODY, '{"end of body": {}}'))).alias("parsed"))
    return parsed.withColumn("entries", entries_of(F.col("parsed"))).drop("parsed").withColumn("names", F.array_distinct(F.map_keys("entries")))


def quarantined_snapshots(knowledge_files: DataFrame) -> DataFrame:
    """Current snapshots whose body is not a JSON object of entry objects."""
    return (parse_snapshots(knowledge_files).filter(F.col("entries").isNull())
            .select("file_id", "file_name", "kind", "loaded_at"))


def knowledge_entries(knowledge_files: DataFrame) -> DataFrame:
    """One row per entry of every valid current snapshot.

    ``position`` is the entry's 0-based place in its body. A name repeated in
    one body keeps its last value at its first place. Entry values missing from
    the body are null. Each body is parsed in the task that reads it; only the
    entries of one file meet in the final grouping, so no group outgrows a body.
    """
    snaps = parse_snapshots(knowledge_files).filter(F.col("entries").isNotNull())
    exploded = snaps.select(
        "file_id", "file_name", "kind", "category", "title", "description",
        F.posexplode(F.map_entries("entries")).alias("pos", "entry"))
    latest = (exploded.groupBy("file_name", F.col("entry.key").alias("name"))
              .agg(F.min("pos").alias("first_pos"), F.first("file_id").alias("file_id"),
                   F.max_by(F.col("entry.value"), F.col("pos")).alias("value"),
                   F.first("kind").alias("kind"), F.first("category").alias("category"),
                   F.first("title").alias("category_title"),
                   F.first("description").alias("category_description")))
    place = F.row_number().over(Window.partitionBy("file_name").orderBy("first_pos")) - 1
    return latest.select(
        "file_name", "kind", "category", "name", place.cast("int").alias("position"),
        *[F.col(f"value.{f.name}").alias(f.name) for f in ENTRY.fields],
        "category_title", "category_description", "file_id")


def knowledge_categories(knowledge_files: DataFrame) -> DataFrame:
    """One row per valid current snapshot: kind, category, title, description, entry names."""
    return (parse_snapshots(knowledge_files).filter(F.col("entries").isNotNull())
            .select("file_id", "file_name", "kind", "category", "title", "description", "names"))


def quarantine_report(knowledge_files: DataFrame) -> DataFrame:
    """Quarantined snapshots with the reason: an empty body, invalid JSON, or JSON of another shape."""
    bad = quarantined_snapshots(knowledge_files).select("file_id")
    body = F.col("body")
    reason = (F.when(F.coalesce(body, F.lit("")).rlike(r"^\s*$"), "body is empty")
              .when(_alone(_with_end(body, T.StringType(), '"end of body"')).isNull() & ~F.trim(body).eqNullSafe("null"), "body is not valid JSON")
              .otherwise("body is not a JSON object of entry objects"))
    return (knowledge_files.join(bad, "file_id", "left_semi")
            .select("file_id", "file_name", "kind", reason.alias("reason")))


def write_quarantine(knowledge_files: DataFrame, path: str) -> None:
    """Append quarantined snapshot ids to a table at ``path``."""
    quarantined_snapshots(knowledge_files).write.mode("append").parquet(path)


