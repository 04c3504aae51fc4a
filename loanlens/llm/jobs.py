"""Runnable jobs over a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from loanlens.llm import importance, lines, mixing, neardup, packing, phrases, quality, search, substrings, suffixes, tokenfiles, toxicity
from loanlens.llm.tokens import share, tokenizer_file


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents, tokenized, into sequences of 2,048 tokens."""
    tokenizer = share(spark, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), tokenizer)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return neardup.near_duplicates(table(spark, folder, "documents"), shingle=2)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out for evaluation."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.score(documents, labels.filter(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 20 words or more that occur earlier; digests of what is left."""
    return substrings.digests(substrings.remove_repeats(table(spark, folder, "documents")))


def documents_without_copied_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 50 bytes that occur in an earlier document; digests of what is left."""
    cleaned = suffixes.remove_copies(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by fixed rules and a classifier trained on the labelled ones."""
    documents = table(spark, folder, "documents")
    found = quality.verdicts(documents, quality.train(documents, table(spark, folder, "labels")))
    return found.select("doc_id", *quality.COUNTS, "base_failed", "kept", "quality")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of lines that occur earlier."""
    return lines.remove_repeated_lines(table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents replicated so that small sources gain on large ones, in random order."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each twentieth vector the 20 others with the largest inner product."""
    vectors = search.grid_vectors(table(spark, folder, "embeddings"))
    return search.top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids in ascending order of doc_id, and read the files back."""
    tokenizer = share(spark, tokenizer_file("word_bpe_49k.json"))
    files = tokenfiles.write_token_files(table(spark, folder, "documents"), tokenizer, end_id=2)
    return tokenfiles.id_digests(tokenfiles.read_token_files(spark, files))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words are like the benchmark's more often than others."""
    documents = table(spark, folder, "documents")
    scored = importance.scores(documents, importance.gains(documents, table(spark, folder, "benchmark")))
    return importance.draw(scored, 10).select("doc_id", "n_features", "weight", "score", "rank")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    found = phrases.best(phrases.collocations(table(spark, folder, "documents")), 2000)
    return found.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
