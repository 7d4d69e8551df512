"""Exact top-k search by inner product on a bit-sliced index.

Vector components are whole numbers.  Within a block of rows each component is stored as bit slices:
one bitmap per binary digit, with a bit for each row.  A query's scores for all rows of a block come
from adding slices, shifted by the query's own digits, with bitmap arithmetic: three bitmaps of one
weight become a sum of that weight and a carry of the next.  The sums are bit slices again, and the
best rows are picked from the highest slice downwards.  Rows that tie at the boundary are resolved
by their id, and the few chosen rows' scores are read back from the slices.

Rows are dealt out in blocks of a fixed size, once.  A task builds a block's index and then answers
all queries as they stream past, so memory depends on neither the number of rows nor that of queries.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll.llm.common import read_raw

BLOCK_ROWS = 65_536
#: Vectors with a component from this size on, either way, have blocks of their own: more digits to add.
LARGE = 1 << 26
#: Components beyond this size are held at it.
LARGEST = 1 << 57


def quantised(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; NULL for a vector that is NULL or holds a component
    that is NULL or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(
        F.lit(float(LARGEST)), x.cast("double") * scale))).cast("long")))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors go on with zeros."""
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector
    return matrix


class BitSlicedBlock:
    """One block of rows; components are stored less their smallest value, so that none is negative."""

    def __init__(self, matrix: np.ndarray):
        self.rows, self.least = len(matrix), matrix.min(axis=0, initial=0)
        above = (matrix - self.least).astype(np.uint64)
        self.digits = max(1, int(above.max(initial=0)).bit_length())
        self.words = -(-self.rows // 64)
        padded = np.zeros((self.digits, matrix.shape[1], self.words * 64), np.uint8)
        for digit in range(self.digits):
            padded[digit, :, :self.rows] = ((above >> np.uint64(digit)) & np.uint64(1)).T
        #: digit, component, then 64 rows a word
        self.slices = np.packbits(padded, axis=-1, bitorder="little").view("<u8")
        self.all_rows = np.packbits(np.arange(self.words * 64) < self.rows, bitorder="little").view("<u8")

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of all rows' scores, lowest first, and the number to add to each score.

        Where the query is negative, the inverted slices stand for the largest value less the
        component, which keeps all terms positive.
        """
        largest = (1 << self.digits) - 1
        offset = sum(int(q) * (int(low) + (largest if q < 0 else 0)) for q, low in zip(query, self.least))
        flip = np.where(query < 0, self.all_rows[:, None], np.uint64(0)).T[None]
        terms, size = self.slices ^ flip, np.abs(query)
        stacks: dict[int, list[np.ndarray]] = defaultdict(list)
        for shift in range(int(size.max(initial=0)).bit_length()):
            some = (size >> shift) & 1 == 1
            for digit in range(self.digits):
                stacks[shift + digit].append(terms[digit, some])
        sums, weight = [], 0
        while weight <= max(stacks, default=-1):
            stack = np.concatenate(stacks[weight]) if stacks[weight] else np.zeros((1, self.words), np.uint64)
            while len(stack) > 1:
                if len(stack) == 2:
                    stack = np.concatenate([stack, np.zeros((1, self.words), np.uint64)])
                n = len(stack) // 3
                a, b, c = stack[:n], stack[n:2 * n], stack[2 * n:3 * n]
                odd = a ^ b
                stacks[weight + 1].append((a & b) | (odd & c))
                stack = np.concatenate([odd ^ c, stack[3 * n:]])
            sums.append(stack[0] if len(stack) else np.zeros(self.words, np.uint64))
            weight += 1
        return sums, offset

    def top(self, query: np.ndarray, k: int, ids: np.ndarray, own_id: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(row, score)`` besides the query's own, ties to the smaller id."""
        sums, offset = self.scores(query)
        sure, maybe = np.zeros(self.words, np.uint64), self.all_rows.copy()
        for row in np.flatnonzero(ids == own_id):
            maybe[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        for digit in reversed(sums):
            higher = maybe & digit
            if np.bitwise_count(sure | higher).sum() >= k:
                maybe = higher
            else:
                sure, maybe = sure | higher, maybe & ~digit
        found = self.rows_of(sure)
        ties = self.rows_of(maybe)
        found = np.concatenate([found, ties[np.argsort(ids[ties], kind="stable")][:k - len(found)]])
        return [(int(row), offset + sum(int(s[row // 64] >> np.uint64(row % 64)) % 2 << w
                                        for w, s in enumerate(sums))) for row in found]

    def rows_of(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_matches(vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, <id_col>, score)``: the ``k`` best rows for each row where ``queries`` holds.

    The score is the inner product of the components as ``floor(256 * x)``.  A query does not match
    rows of its own id.  Equal scores go to the smaller id.  Fewer than ``k`` other rows are all
    returned.  Rows whose id or vector is NULL, or with a component that is NULL or not finite, take no
    part; shorter vectors count as followed by zeros, and components of 2^49 or more either way are held
    there.  A score beyond 64 bits is ranked exactly but returned as NULL.  Rows repeated in full count
    once.
    """
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col)).alias("v"),
                             F.coalesce(queries, F.lit(False)).alias("asks"))
              .where("id IS NOT NULL AND v IS NOT NULL").distinct()
              .withColumn("large", F.exists("v", lambda x: F.abs(x) >= LARGE)))
    total, large, width = usable.agg(F.count("*"), F.count_if("large"), F.max(F.size("v"))).first()
    small_blocks, large_blocks = -(-(total - large) // BLOCK_ROWS), -(-large // BLOCK_ROWS)
    number = F.xxhash64("id", "v")
    rows = usable.select("id", "v", F.lit(False).alias("asks"), F.when(
        F.col("large"), small_blocks + F.pmod(number, F.lit(max(1, large_blocks))))
        .otherwise(F.pmod(number, F.lit(max(1, small_blocks)))).alias("block"))
    asked = usable.where("asks").select("id", "v", "asks", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(max(1, small_blocks + large_blocks) - 1).cast("long"))).alias("block"))

    def search(batches):
        block, held, index, ids = None, [], None, None
        for batch in batches:
            for (at, asks), part in batch.groupby(["block", "asks"]):
                if at != block:
                    block, held, index = at, [], None
                if not asks:
                    held.append((part["id"].to_numpy("int64"), as_matrix(part["v"], width)))
                elif held:
                    if index is None:
                        ids, index = np.concatenate([i for i, _ in held]), BitSlicedBlock(np.concatenate([m for _, m in held]))
                    found = [(query_id, ids[row], Decimal(score)) for query_id, query in
                             zip(part["id"], as_matrix(part["v"], width)) for row, score in index.top(query, k, ids, query_id)]
                    yield pd.DataFrame(found, columns=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (rows.unionByName(asked).repartition("block").sortWithinPartitions("block", "asks")
            .mapInPandas(search, "query_id long, id long, score decimal(38,0)")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), F.col("score").try_cast("long").alias("score")))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return top_matches(read_raw(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)
