"""Training texts that contain passages of a benchmark.

Benchmark items are cut into windows of consecutive words, and the set of all windows is sent to
every task.  A document's words are numbered by the benchmark's vocabulary; only where enough known
words follow each other is a window looked up, by its exact words, so that every hit is verified.

The set is broadcast only up to a stated size.  A larger benchmark is matched by a join on window
hashes instead, with the same result.
"""

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.llm.common import read_raw, stored, unused_name

WINDOW_WORDS = 10
#: Benchmark text that is sent to all tasks at most.  The set takes some 50 bytes a character in each worker.
BROADCAST_CHARS = 4_000_000

#: ASCII letters, small, and digits stay, as do all other alphabets; the rest of ASCII separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))

HITS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                     T.StructField("items", T.ArrayType(T.StringType()))])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class WindowSet:
    """Windows of benchmark items, by length, each with the items that hold it."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set]] = {}
        for item, text in items:
            row = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.int32)
            length = min(size, len(row))
            for at in range(len(row) - length + 1 if length else 0):
                self.windows.setdefault(length, {}).setdefault(row[at:at + length].tobytes(), set()).add(item)

    def find(self, text: str | None) -> tuple[int, np.ndarray, set]:
        """Number of words, which of them are hit, and the items found."""
        words = words_of(text)
        row = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        hit, items = np.zeros(len(row), bool), set()
        known = np.append(0, np.cumsum(row > 0))
        for length, windows in self.windows.items():
            for at in np.flatnonzero(known[length:] - known[:-length] == length):
                if found := windows.get(row[at:at + length].tobytes()):
                    hit[at:at + length] = True
                    items |= found
        return len(row), hit, items


def hit_column(text: Column, windows: WindowSet) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(windows)

    @F.pandas_udf(HITS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.find(t) for t in texts]
        return pd.DataFrame({"n_words": [n for n, _, _ in rows], "n_hit": [int(h.sum()) for _, h, _ in rows],
                             "items": [sorted(i for i in items if i is not None) for _, _, items in rows]})

    return find(text)


def hits_by_join(docs: DataFrame, items: DataFrame, text_col: str, name: str, size: int) -> DataFrame:
    """``docs`` with the same column as :func:`hit_column`, for a benchmark of any size.

    Windows of both sides, of the lengths that the items have, meet in a join on their hashes; the
    words at each place found are then compared themselves.  ``items`` has ``item`` and ``text``.
    """
    def words(text):
        upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()),
                                    F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))

    def window(at, length):
        return F.array_join(F.slice("words", at + 1, length), " ")

    def places(length):
        return F.sequence(F.lit(0), F.size("words") - length)

    length = F.least(F.lit(size), F.size("words"))
    wanted = (items.select("item", words(F.col("text")).alias("words")).where(F.size("words") > 0)
              .select("item", length.alias("length"), F.explode(F.transform(
                  places(length), lambda at: window(at, length))).alias("window"))
              .distinct().withColumn("hash", F.xxhash64("window")))
    wanted = stored(wanted, "benchmark-windows")
    lengths = F.array(*(F.lit(r.length) for r in wanted.select("length").distinct().collect())).cast("array<int>")
    texts = stored(docs.select(F.col(text_col).alias("text"), F.sha2(text_col, 256).alias("of")).distinct()
                   .select("of", words(F.col("text")).alias("words")), "text-words")
    placed = (texts.select("of", "words", F.explode(F.filter(lengths, lambda n: n <= F.size("words"))).alias("length"))
              .select("of", "length", F.posexplode(F.transform(
                  places(F.col("length")), lambda at: F.xxhash64(window(at, F.col("length"))))).alias("at", "hash")))
    met = placed.join(wanted.select("length", "hash").distinct(), ["length", "hash"], "left_semi")
    hits = (met.groupBy("of").agg(F.collect_list(F.struct("at", "length")).alias("places")).join(texts, "of")
            .select("of", F.explode(F.transform("places", lambda p: F.struct(
                p["at"].alias("at"), p["length"].alias("length"), window(p["at"], p["length"]).alias("window")))).alias("p"))
            .select("of", "p.*"))
    key, found_items, n_hit = (unused_name(docs, n) for n in ("text_hash", "found_items", "found_words"))
    found = (hits.join(wanted.drop("hash"), ["length", "window"])
             .groupBy("of").agg(F.collect_set("item").alias("items"),
                                F.collect_set(F.struct("at", "length")).alias("places"))
             .select(F.col("of").alias(key), F.array_sort("items").alias(found_items),
                     F.size(F.array_distinct(F.flatten(F.transform(
                         "places", lambda p: F.sequence(p["at"], p["at"] + p["length"] - 1))))).alias(n_hit)))
    result = F.struct(F.size(words(F.col(text_col))).cast("long").alias("n_words"),
                    F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(found_items, F.array().cast("array<string>")).alias("items"))
    return (docs.join(found, F.sha2(text_col, 256) == F.col(key), "left")
            .select(*docs.columns, result.alias(name)))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", name: str = "hits",
                   size: int = WINDOW_WORDS, broadcast_chars: int = BROADCAST_CHARS) -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_words``, ``n_hit`` and ``items``.

    ``benchmark`` has ``item_id`` and ``text``.  A window is ``size`` consecutive words of an item,
    or a shorter item as a whole.  ``n_hit`` counts the document's words inside any window that
    occurs in it, ``items`` has the ids of the items with such windows as sorted strings, each once
    (an item without an id counts in ``n_hit`` only).  NULL and empty texts have no words.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    if (items.agg(F.sum(F.length("text"))).first()[0] or 0) <= broadcast_chars:
        return docs.withColumn(name, hit_column(F.col(text_col), WindowSet(items.collect(), size)))
    return hits_by_join(docs, items, text_col, name, size)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with the same columns."""
    name = unused_name(docs, "benchmark_hits")
    return benchmark_hits(docs, benchmark, text_col, name).where(F.col(name)["n_hit"] == 0).drop(name)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many words stand in benchmark passages and from which items."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_raw(spark, root, "benchmark"))
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"))
