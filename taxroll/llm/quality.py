"""Text quality by a factorisation machine.

A text is a row of numbers: its words hashed into buckets, statistics of its structure (capitals,
symbols, repetitions, line lengths) and its length.  The machine gives each number a weight and a
short vector; two numbers that occur together add the product of their vectors.  All pairs are
summed in linear time, since the sum over pairs is half of the squared sum less the sum of squares.

The model is fitted on the driver from a bounded sample of labelled texts, as number rows; every
text is then scored where it lies.
"""

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.llm.common import held_out, learnable, read_raw, unused_name

WORD_BUCKETS = 1024
FACTORS = 8
STATISTICS = 16
#: Labelled texts the model is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 6_000
KEEP_FROM = 0.7

#: Byte classes of a text: capitals, small letters, digits, white space, other ASCII, the rest.
CLASS_OF_BYTE = np.array([0 if chr(b).isupper() else 1 if chr(b).islower() else 2 if chr(b).isdigit()
                          else 3 if chr(b).isspace() else 4 for b in range(128)] + [5] * 128)


def text_features(text: str | None) -> np.ndarray:
    """Word buckets (as a unit vector) followed by statistics, all roughly between 0 and 1."""
    row = np.zeros(WORD_BUCKETS + STATISTICS, np.float32)
    data = (text or "").encode()
    words = data.split()
    if not words:
        return row
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    counts = np.bincount(hashes % WORD_BUCKETS, minlength=WORD_BUCKETS)
    row[:WORD_BUCKETS] = counts / np.sqrt(np.square(counts, dtype=float).sum())
    classes = np.bincount(CLASS_OF_BYTE, np.bincount(np.frombuffer(data, np.uint8), minlength=256), 6)
    letters = max(1, classes[0] + classes[1])
    lines = data.split(b"\n")
    ends = np.fromiter((w[-1] for w in words), np.uint8, len(words))
    marked = CLASS_OF_BYTE[ends] == 4
    row[WORD_BUCKETS:] = (
        1, *(classes / len(data)), classes[0] / letters,
        len(np.unique(hashes)) / len(words),
        (hashes[1:] == hashes[:-1]).mean() if len(words) > 1 else 0,
        marked.mean(),
        (marked[1:] & marked[:-1]).mean() if len(words) > 1 else 0,
        len(set(lines)) / len(lines),
        min(1, len(data) / len(words) / 20),
        min(1, np.log1p(len(data)) / 16),
        min(1, np.log1p(len(words) / len(lines)) / 10),
    )
    return row


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of features."""
        together = np.square(rows @ self.factors) - np.square(rows) @ np.square(self.factors)
        return 1 / (1 + np.exp(-(self.bias + rows @ self.weights + together.sum(axis=1) / 2)))


def fit(rows: np.ndarray, labels: np.ndarray, epochs: int = 40, rate: float = 0.02,
        decay: float = 1e-4) -> FactorisationMachine:
    """Adam on the logistic loss.  Without any labels every text counts as good."""
    random = np.random.default_rng(0)
    share = (labels.sum() + 1) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share + 1e-3)))
    width = rows.shape[1] if rows.ndim == 2 else WORD_BUCKETS + STATISTICS
    params = [np.zeros(width), random.normal(0, 0.05, (width, FACTORS))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    step = 0
    for _ in range(epochs if len(labels) else 0):
        for batch in np.array_split(random.permutation(len(labels)), len(labels) // 256 + 1):
            x, step = rows[batch], step + 1
            model = FactorisationMachine(bias, *params)
            error = (model.score(x) - labels[batch]) / len(batch)
            slopes = (x.T @ error,
                      x.T @ (error[:, None] * (x @ params[1])) - params[1] * (np.square(x).T @ error)[:, None])
            for p, slope, (first, second) in zip(params, slopes, moments):
                slope = slope + decay * p
                first += 0.1 * (slope - first)
                second += 0.01 * (slope ** 2 - second)
                p -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return FactorisationMachine(bias, *(p.astype(np.float32) for p in params))


@F.pandas_udf(T.BinaryType())
def feature_bytes(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t).astype(np.float16).tobytes() for t in texts], dtype=object)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
                        ) -> FactorisationMachine:
    """Fits on at most ``sample_rows`` labelled rows of ``docs`` outside the held-out quarter."""
    chosen = (labels.where(learnable(F.col("doc_id")) & F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the limit
            .select("quality", feature_bytes("text")).collect())
    features = np.frombuffer(b"".join(r[1] for r in rows), np.float16).astype(np.float32)
    return fit(features.reshape(-1, WORD_BUCKETS + STATISTICS), np.array([r[0] for r in rows], float))


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """Score from 0 to 1, higher for better texts; NULL and empty texts get one too."""
    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        scores = [np.empty(0)]
        for at in range(0, len(texts), 256):
            scores.append(model.score(np.stack([text_features(t) for t in texts[at:at + 256]])))
        return pd.Series(np.concatenate(scores), dtype="float64")

    return score(text)


def keep_good_texts(docs: DataFrame, model: FactorisationMachine, text_col: str = "text",
                    keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores ``keep_from`` or more, with the same columns."""
    name = unused_name(docs, "quality_score")
    return (docs.withColumn(name, quality_score(F.col(text_col), model))
            .where(F.col(name) >= keep_from).drop(name))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it would be kept."""
    docs = read_raw(spark, root, "documents")
    model = train_quality_model(docs, read_raw(spark, root, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))
