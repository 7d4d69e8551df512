"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts: how often each byte followed the last few bytes in its
training texts.  A byte's probability comes from the longest context seen before; where the byte
never followed that context, an escape probability leads on to the next shorter one.  The bits a
language needs for a whole text are summed, and the language with the shortest code wins.

The counts are frozen after training, so a byte's cost depends on the few bytes before it alone.
A language's tree is a sorted table for each depth; a batch of texts looks up each of its different
byte sequences once.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.llm.common import held_out, learnable, read_raw

#: Training texts for each language at most, on average, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 4_000
#: Bytes of context at most.
ORDER = 4
#: Sequences kept for each language, the most frequent ones; 12 bytes each are sent to all tasks.
SEQUENCES = 100_000
#: Texts are looked up together up to this many bytes.
BATCH_BYTES = 1 << 20


def sequences(text: str | None) -> np.ndarray:
    """For each byte of a text, the number of the sequence that it ends, ``ORDER + 1`` bytes long.

    Spaces stand before the text.
    """
    data = np.frombuffer(b" " * ORDER + (text or "").encode(), np.uint8).astype(np.int64)
    numbers = np.zeros(len(data) - ORDER, np.int64)
    for i in range(ORDER + 1):
        numbers = numbers << 8 | data[i:len(data) - ORDER + i]
    return numbers


def endings(numbers: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each sequence."""
    return numbers & (1 << 8 * length) - 1


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and the values of those."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(0)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, values[at[found]]


@dataclass(frozen=True)
class ContextTree:
    """Bits for each byte after each context, and for escaping from it, by length of the context."""

    seen: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of_counts(cls, lengths: np.ndarray, numbers: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """The tree of one language from how often each sequence of each length occurred."""
        seen, escapes = [], []
        for order in range(ORDER + 1):
            own = lengths == order + 1
            keys, n = numbers[own], counts[own]
            keys, n = keys[np.argsort(keys)], n[np.argsort(keys)]
            contexts, of, kinds = np.unique(keys >> 8, return_inverse=True, return_counts=True)
            total = np.bincount(of, n, len(contexts)) + kinds
            seen.append((keys, np.log2(total[of] / n).astype(np.float32)))
            escapes.append((contexts, np.log2(total / kinds).astype(np.float32)))
        return cls(seen, escapes)

    def bits(self, numbers: np.ndarray) -> np.ndarray:
        """The cost of the last byte of each full sequence."""
        bits, left = np.zeros(len(numbers)), np.arange(len(numbers))
        for order in range(ORDER, -1, -1):
            wanted = endings(numbers[left], order + 1)
            found, cost = look_up(*self.seen[order], wanted)
            bits[left[found]] += cost
            left, wanted = left[~found], wanted[~found]
            escaped, cost = look_up(*self.escapes[order], wanted >> 8)
            bits[left[escaped]] += cost
        bits[left] += 8
        return bits


def train_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE
                         ) -> tuple[list[str], list[ContextTree]]:
    """Languages and their trees, from a sample of ``docs`` outside the held-out quarter.

    The sample takes each language's texts with the same chance, so that about ``per_language``
    of them are used, or all where there are fewer.
    """
    labelled = docs.where(learnable(F.col("doc_id")) & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], []
    chance = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chance[F.col("lang")] * 1_000_000)

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                numbers, n = np.unique(np.concatenate([sequences(t) for t in texts]), return_counts=True)
                for length in range(1, ORDER + 2):
                    some, of = np.unique(endings(numbers, length), return_inverse=True)
                    yield pd.DataFrame({"lang": lang, "length": length, "sequence": some,
                                        "n": np.bincount(of, n, len(some)).astype(np.int64)})

    often = Window.partitionBy("lang").orderBy(F.desc("n"), "length", "sequence")
    rows = (chosen.select("lang", "text").mapInPandas(count, "lang string, length int, sequence long, n long")
            .groupBy("lang", "length", "sequence").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(often)).where(F.col("rank") <= SEQUENCES).drop("rank")
            .toArrow().to_pandas())
    languages, trees = sorted(sizes), []
    for lang in languages:
        own = rows[rows["lang"] == lang]
        trees.append(ContextTree.of_counts(*(own[c].to_numpy("int64") for c in ("length", "sequence", "n"))))
    return languages, trees


def predicted_language(text: Column, languages: list[str], trees: list[ContextTree]) -> Column:
    """``struct(lang_pred, score)``: the language with the shortest code and its probability.

    A text without a letter, NULL included, is ``und`` with score 0.  Of languages with equal
    codes the first in alphabetical order wins.
    """
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(trees)  # their size depends on the languages' number alone

    @F.pandas_udf(T.StructType([T.StructField("lang_pred", T.StringType()),
                                T.StructField("score", T.DoubleType())]))
    def predict(texts: pd.Series) -> pd.DataFrame:
        lengths, found = np.zeros((len(texts), len(languages))), []
        rows, held, size = [], [], 0

        def settle():
            different, of = np.unique(np.concatenate(held), return_inverse=True)
            owner = np.repeat(rows, [len(h) for h in held])
            for number, tree in enumerate(shared.value):
                lengths[:, number] += np.bincount(owner, tree.bits(different)[of], len(texts))

        for row, text in enumerate(texts):
            numbers = sequences(text)
            for at in range(0, len(numbers), BATCH_BYTES):
                rows.append(row)
                held.append(numbers[at:at + BATCH_BYTES])
                size += len(held[-1])
                if size >= BATCH_BYTES:
                    settle()
                    rows, held, size = [], [], 0
        if held:
            settle()
        for bits in lengths:
            best = int(bits.argmin())
            found.append((languages[best], 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from its text alone."""
    docs = read_raw(spark, root, "documents")
    found = predicted_language(F.col("text"), *train_language_model(docs))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.*"))
