"""Removal of runs of lines that occur earlier in the corpus.

The corpus is a sequence of line ids. Every run of two, three, ... lines is named
from the names of the two runs, one line shorter, that overlap in it. Runs with
the same name are equal; the first of them keeps its lines and the others lose
theirs. Only runs that repeat are named on, so most of the corpus drops out after
the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from loanlens.llm.storage import materialize
from loanlens.llm.words import free_name, numbered_columns, slices

MIN_WORDS = 5
SPACES = r"[\x20\x09-\x0D]+"


def worded(text: str | None) -> list[str]:
    """The lines of a text that hold a word."""
    return [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, removed): numbers of the lines to remove, counting from 0 the lines that hold a word.

    A line goes if it lies in a run of consecutive lines, however many, that holds
    ``min_words`` words or more and also starts earlier: in a document with a
    smaller id, or further up in the same one. Runs of up to ``min_words`` lines
    decide this, as every line holds a word and parts of a repeated run repeat as
    well. A run whose two overlapping parts both hold enough words is covered by
    them, and so is every longer one around it.
    """
    inked = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\r\x0b\x0c"))) > 0)
    runs = (documents.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(inked).alias("at", "line"))
            .select("doc_id", "at", F.xxhash64("line").alias("name"),
                    F.size(F.split(F.btrim("line", F.lit(" \t\n\r\x0b\x0c")), SPACES)).alias("words"))
            .withColumn("last_words", F.col("words")))
    marks = None
    next_line = Window.partitionBy("doc_id").orderBy("at").rangeBetween(1, 1)
    for length in range(1, max(min_words, 1) + 1):
        runs = materialize(runs)
        firsts = (runs.groupBy("name").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max(F.struct("doc_id", "at")).alias("last"))
                  .filter("first <> last").select("name", "first"))
        again = materialize(runs.join(firsts, "name").withColumn("late", F.struct("doc_id", "at") > F.col("first")))
        late = again.filter(F.col("late") & (F.col("words") >= min_words)).select("doc_id", "at", F.lit(length).alias("length"))
        marks = late if marks is None else marks.unionByName(late)
        # ``last_words``: of the run's last line
        runs = (again.dropDuplicates(["doc_id", "at"])
                .withColumns({c + "2": F.first(c).over(next_line) for c in ("name", "words", "last_words")})
                .filter(F.col("name2").isNotNull() & (F.least("words", "words2") < min_words))
                .select("doc_id", "at", F.xxhash64("name", "name2").alias("name"),
                        (F.col("words") + F.col("last_words2")).alias("words"), F.col("last_words2").alias("last_words")))
    each = marks.select("doc_id", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("line"))
    return each.groupBy("doc_id").agg(F.collect_set("line").alias("removed"))


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, drop_emptied: bool = False) -> DataFrame:
    """``documents`` (doc_id, text, ...) without repeated lines; all columns stay, in their order.

    A text that loses lines keeps its other lines that hold a word. A text that
    loses none stays as it is, as do null texts and rows without a doc_id. Rows
    that repeat a doc_id and its text are one document. ``drop_emptied`` drops
    the documents of which no line is left.
    """
    names = documents.columns
    doc, lost = free_name(names, "cut_doc"), free_name(names, "cut_lines")
    removed = repeated_lines(documents, min_words).withColumnsRenamed({"doc_id": doc, "removed": lost})
    joined = documents.join(removed, F.col("doc_id") == F.col(doc), "left").drop(doc)
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, f"c{at}"):
            gone = batch.columns[-1].to_pylist()
            texts = batch.column(at).to_pylist()
            for i, numbers in enumerate(gone):
                if numbers:
                    out = set(numbers)
                    texts[i] = "\n".join([line for k, line in enumerate(worded(texts[i])) if k not in out])
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            kept = pa.array([not (drop_emptied and numbers and not text) for numbers, text in zip(gone, texts)], pa.bool_())
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(kept)

    return numbered_columns(joined).mapInArrow(cut, documents.schema)
