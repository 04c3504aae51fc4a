"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages but
the last return the columns they were given. The last gives training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm import lines, mixing, neardup, packing, quality
from loanlens.llm.storage import materialize
from loanlens.llm.tokens import share, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or the classifier."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    return quality.keep_good(docs, quality.train(docs, labels))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of runs of lines, and documents of which nothing is left."""
    return lines.remove_repeated_lines(docs, drop_emptied=True)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = neardup.near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources gain on large ones, and shuffle them."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack into sequences of up to 2,048 tokens, in random order.

    A row is (sequence_id, doc_ids, ids): the documents in it, and the token ids as
    little-endian unsigned 16-bit integers. Each document ends with id 0.
    """
    pieces = packing.token_pieces(docs, share(spark, tokenizer_file("byte_bpe_50k.json")), with_ids="<u2")
    return packing.shuffled_sequences(pieces)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
