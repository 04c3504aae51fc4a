"""Cached pieces give the ids of one call over the whole text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanlens.llm.tokens import WordCache, tokenizer_file


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_against_whole_texts(name):
    rnd = random.Random(6)
    # made-up texts of words, marks and every kind of white space
    parts = ["Word", "don't", "it's", "é", "é", "Σας", "ÖSTERREICH", "語", "9", "3.14", "x́,", "|", " | ", "a|b", "×", "<|endoftext|>", "'", "''ll", "\x1c", "\x85"]
    parts += [" ", " ", " ", " ", "  ", "\n", "\n", "\n\n", "\r\n", "\t", " \n", "\n ", "\xa0", " ", "　", " ", ".", ",", "?!", "...", ";\n", "—", "😀", "​", "\x00"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(4000)] + [None, "", " ", "\n", "a", "a "]
    definition = open(tokenizer_file(name), encoding="utf-8").read()
    cache, plain = WordCache(definition), Tokenizer.from_str(definition)
    for lo in (0, 0, 1500, 3000):
        some = texts[lo:lo + 1500] + texts[-6:]
        for text, ids in zip(some, cache.encode(pa.array(some, pa.string()))):
            assert np.frombuffer(ids, dtype="<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)
