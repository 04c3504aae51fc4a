"""The branch glossary: one entry per active division, merged into the stored one.

Fresh entries come from the organisation tables: a division's display name is
its greatest office name, its aliases are all its office names, and its
description names its manager when one is known. Fresh entries replace stored
entries of the same name; other stored entries stay. The merged glossary is
written as a new JSON snapshot; the snapshot that was read is never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from loanlens.operators.joins import upsert_by_key

GLOSSARY_FILE = "branch_codes.json"
GLOSSARY_COLUMNS = ("name", "definition", "description", "aliases")

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("definitions", T.MapType(T.StringType(), T.StructType([
        T.StructField("definition", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
    ]))),
])


def fresh_branch_entries(divisions: DataFrame, offices: DataFrame,
                         employees: DataFrame) -> DataFrame:
    """One glossary entry per active division that has at least one office."""
    per_division = (offices.filter(F.col("division_id").isNotNull())
                    .groupBy("division_id")
                    .agg(F.max("office_name").alias("top_office"),
                         F.sort_array(F.collect_list("office_name")).alias("aliases")))
    managers = (employees.filter(F.col("employee_name").isNotNull())
                .select(F.col("employee_id").alias("manager_id"), "employee_name"))
    active = divisions.filter(F.col("is_active") == F.lit(True))
    joined = (active.join(per_division, "division_id")
              .join(managers, "manager_id", "left"))
    name = F.col("division_name")
    description = F.when(F.col("employee_name").isNotNull(),
                         F.concat(F.lit("branch code "), name, F.lit(", managed by "),
                                  F.col("employee_name"))
                         ).otherwise(F.concat(F.lit("branch code "), name))
    return joined.select(
        name.alias("name"),
        F.concat(F.lit("The "), F.col("top_office"), F.lit(" branch")).alias("definition"),
        description.alias("description"),
        F.col("aliases"))


def merge_glossary(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored entries, each replaced by the fresh entry of the same name, plus new names."""
    return upsert_by_key(stored.select(*GLOSSARY_COLUMNS), fresh.select(*GLOSSARY_COLUMNS), "name")


def snapshot_document(merged: DataFrame, stored: DataFrame, title, description) -> DataFrame:
    """The merged glossary as one JSON document (a single-row frame of text).

    Stored entries keep their stored place; new names follow in ascending
    binary order. The glossary has one entry per branch, so building the one
    document in a single group is bounded by the number of branches.
    """
    placed = merged.join(stored.select("name", F.col("position").alias("_stored_pos")), "name", "left")
    item = F.struct(
        F.col("_stored_pos").isNull().alias("is_new"),
        F.col("_stored_pos").alias("pos"),
        F.col("name").alias("name"),
        F.struct("definition", "description", "aliases").alias("value"))
    doc = placed.agg(F.array_sort(F.collect_list(item)).alias("items"))
    definitions = F.map_from_arrays(F.transform("items", lambda x: x["name"]),
                                    F.transform("items", lambda x: x["value"]))
    payload = F.struct(title.alias("title"), description.alias("description"),
                       definitions.alias("definitions"))
    return doc.select(F.to_json(payload).alias("value"))


def write_snapshot(document: DataFrame, path: str) -> str:
    """Write the one-row JSON document as a single text file under a new ``path``."""
    document.coalesce(1).write.mode("errorifexists").text(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a glossary snapshot back: one row per entry in document order."""
    doc = spark.read.text(path).select(F.from_json("value", SNAPSHOT_SCHEMA).alias("d"))
    return doc.select(
        F.posexplode(F.map_entries("d.definitions")).alias("position", "e"),
        F.col("d.title").alias("title"), F.col("d.description").alias("category_description"),
    ).select(F.col("position").cast("int"), F.col("e.key").alias("name"),
             F.col("e.value.definition").alias("definition"),
             F.col("e.value.description").alias("description"),
             F.col("e.value.aliases").alias("aliases"), "title", "category_description")
