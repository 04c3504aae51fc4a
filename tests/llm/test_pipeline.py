"""The whole pipeline on a small made-up corpus: sequences decode to the cleaned texts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loanlens.llm import lines, mixing, packing, quality
from loanlens.llm.storage import materialize
from loanlens.llm.tokens import share, tokenizer_file


def test_sequences_decode_to_the_last_texts(spark, scratch):
    rnd = random.Random(9)
    vocabulary = ["".join(rnd.choices("abcdefg", k=rnd.randint(2, 7))) for _ in range(900)]
    prose = lambda n: "\n".join(" ".join(rnd.choices(vocabulary, k=9)) + "." for _ in range(n))
    texts = [prose(rnd.randint(8, 60)) for _ in range(80)] + ["### $$$ %%%"] * 5 + [None, ""]
    texts += texts[:3]
    documents = spark.createDataFrame([(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)],
                                      "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80), 0) for i in range(85)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, scratch))
        assert docs.columns == documents.columns
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    assert {doc for doc, _ in want} <= set(range(80)) and len(want) > 40
    rows = corpus_pipeline.pack_sequences(spark, docs, scratch).collect()
    found = Counter()
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u2")
        assert len(ids) <= packing.CAPACITY
        ends = np.flatnonzero(ids == 0) + 1
        assert len(row["doc_ids"]) == len(ends)  # no text is longer than a sequence
        for doc, part in zip(row["doc_ids"], np.split(ids, ends)):
            found[doc, tokenizer.decode(part[:-1].tolist())] += 1
    assert found == want


def test_length_does_not_tell_the_place(spark):
    texts = [("word " * n, n) for n in range(1, 1500)]  # made-up texts of every length
    documents = spark.createDataFrame(texts, "text string, doc_id bigint")
    pieces = packing.token_pieces(documents, share(spark, tokenizer_file("byte_bpe_50k.json")), with_ids="<u2")
    rows = packing.shuffled_sequences(pieces).collect()
    place = [(i, doc) for i, row in enumerate(rows) for doc in row["doc_ids"]]
    assert abs(np.corrcoef(np.array(place).T)[0, 1]) < 0.15


def test_extra_columns_may_have_any_name(spark):
    taken = ["chance", "steps", "copies", "copy", "order", "row", "rate", "removed", "cut_doc", "Cut_Lines", "open", "saved", "group",
             "size", "weight", "at", "line", "name", "a.b"]
    rows = [(i, f"{i} same words in this line\nshared line of five words", "web", *[f"{c}{i}" for c in taken]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, " + ", ".join(f"`{c}` string" for c in taken))
    want = {r[0]: r[3:] for r in rows}
    for out in (mixing.mix_sources(docs), lines.remove_repeated_lines(docs)):
        assert out.columns == docs.columns and all(tuple(r)[3:] == want[r["doc_id"]] for r in out.collect())
    weights = np.zeros(3 * quality.SLOTS + 1, dtype=np.int64)
    assert quality.keep_good(docs, weights).columns == docs.columns
    packed = packing.pack(docs.withColumn("length", F.lit(900).cast("bigint")), 2048)
    assert packed.columns == [*docs.columns, "length", "sequence_id", "offset"] and packed.select("sequence_id").distinct().count() == 20
    assert all(tuple(r)[3:-3] == want[r["doc_id"]] for r in packed.collect())
