"""Dense text vectors: encoding with a caller-supplied encoder, and pooling.

Encoding runs in Python workers through ``mapInPandas``: each task builds its
encoder once and encodes its rows in batches, exchanging Arrow batches with the
JVM. The encoder is supplied by the caller as a zero-argument factory returning
a function from a list of texts to a 2-D float array; a deterministic hashing
encoder is provided for environments without a model.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

Encoder = Callable[[list], "object"]

_TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Deterministic stand-in sentence encoder: signed feature hashing of words.

    Lowercased word tokens are hashed with CRC-32 into ``dim`` buckets with a
    hash-derived sign; the sum is scaled to unit length. A text of more than
    ``max_tokens`` tokens is encoded in consecutive pieces, whose vectors are
    averaged by their numbers of tokens.
    It needs no model files, gives identical vectors on every machine, and
    places texts sharing words close together.
    """

    def __init__(self, dim: int = 64, max_tokens: int = 512):
        self.dim = dim
        self.max_tokens = max_tokens

    def __call__(self, texts):
        import numpy as np

        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, text in enumerate(texts):
            tokens = _TOKEN.findall((text or "").lower())
            for start in range(0, len(tokens), self.max_tokens):
                piece = tokens[start:start + self.max_tokens]
                hashes = np.array([zlib.crc32(token.encode("utf-8")) for token in piece])
                vector = np.bincount(hashes % self.dim, np.where(hashes >> 16 & 1, 1.0, -1.0), self.dim).astype(np.float32)
                length = float(np.linalg.norm(vector))
                if length > 0:
                    out[row] += vector / length * (len(piece) / len(tokens))
        return out


def ship_package_with_tasks() -> None:
    """Send this package's code to Python workers inside the task closures.

    Workers then need no installed copy of the package; a cluster that already
    ships it (for example with ``--py-files``) is unaffected.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def encode_texts(df: DataFrame, text_col: str, encoder_factory: Callable[[], Encoder],
                 vector_col: str = "vector", batch_size: int = 256) -> DataFrame:
    """Add ``vector_col`` (``array<float>``) holding the encoding of ``text_col``.

    The factory runs once per task, so a model is loaded once per partition,
    not once per row.
    """
    ship_package_with_tasks()
    schema = T.StructType(df.schema.fields + [T.StructField(vector_col, T.ArrayType(T.FloatType()))])

    def run(batches: Iterator) -> Iterator:
        encode = encoder_factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size].copy()
                vectors = encode(part[text_col].tolist())
                part[vector_col] = [v.astype("float32").tolist() for v in vectors]
                yield part

    return df.mapInPandas(run, schema)


def _token_vector_list(tokens: DataFrame, id_col: str, pos_col: str, mask_col: str,
                       vec_col: str) -> DataFrame:
    """Collect each text's token vectors in position order.

    A text has at most the encoder's token limit of tokens, so a group is small.
    """
    rows = tokens.filter(F.col(vec_col).isNotNull())
    item = F.struct(F.col(pos_col).alias("pos"), F.col(mask_col).cast("double").alias("mask"),
                    F.col(vec_col).alias("vec"))
    return rows.groupBy(id_col).agg(F.array_sort(F.collect_list(item)).alias("tokens"))


def pool_tokens(tokens: DataFrame, id_col: str = "text_id", pos_col: str = "position",
                mask_col: str = "mask", vec_col: str = "embedding") -> DataFrame:
    """Masked mean of token vectors: one vector per text, the divisor floored at 1e-9."""
    grouped = _token_vector_list(tokens, id_col, pos_col, mask_col, vec_col)
    masked = F.transform("tokens", lambda t: F.transform(t["vec"], lambda x: x * t["mask"]))
    first = F.transform(F.col("tokens")[0]["vec"], lambda x: F.lit(0.0))
    summed = F.aggregate(masked, first, lambda acc, v: F.zip_with(acc, v, lambda p, q: p + q))
    denom = F.greatest(F.aggregate("tokens", F.lit(0.0), lambda acc, t: acc + t["mask"]),
                       F.lit(1e-9))
    return grouped.select(id_col, F.transform(summed, lambda x: x / denom).alias("vector"))


def pool_hidden(tokens: DataFrame, id_col: str = "text_id", pos_col: str = "position",
                mask_col: str = "mask", vec_col: str = "embedding") -> DataFrame:
    """One number per token in position order: the mean of its values when unmasked, else 0."""
    grouped = _token_vector_list(tokens, id_col, pos_col, mask_col, vec_col)

    def per_token(t):
        total = F.aggregate(t["vec"], F.lit(0.0), lambda acc, x: acc + x * t["mask"])
        return total / F.greatest(F.size(t["vec"]) * t["mask"], F.lit(1e-9))
    return grouped.select(id_col, F.transform("tokens", per_token).alias("values"))
