"""Documents ranked for each item of a set by the words they share, weighted by rarity.

Every posting list (the documents with one term) is cut into blocks of similar documents.  A block's
summary has, for each term, the largest weight that any of its documents gives it, so an item's
score over the summary is a bound for all of them.  Blocks are read from the highest bound downwards,
and left unread only where the bound lies below the scores already found.

Documents are searched where they lie, in shards of fixed size; a task carries its best scores from
shard to shard, which lets it skip more and more.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll.llm.common import read_raw, stored

#: ASCII letters, small, and digits stay, as do all other alphabets; the rest of ASCII separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
SHARD_ROWS, BLOCK_ROWS, LEADERS = 1024, 64, 16
#: Terms of the items that are searched together; each shard has a table of so many columns.
GROUP_TERMS = 4096
#: Text of items that is sent to all tasks at once.  More items are searched in several passes.
PASS_CHARS = 10_000_000


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def term_counts(text: Column, terms: list[bytes]) -> Column:
    """Number of terms of a text, and which of ``terms`` it has (as their places) how often."""
    numbers = SparkSession.active().sparkContext.broadcast({t: n for n, t in enumerate(terms)})

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = terms_of(text)
            found = np.fromiter(map(numbers.value.get, words, repeat(-1)), np.int32, len(words))
            rows.append((len(words), *np.unique(found[found >= 0], return_counts=True)))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return count(text)


class BlockedPostings:
    """Posting lists of a shard: ``weights`` has a row per document and a column per term."""

    def __init__(self, weights: np.ndarray):
        # Similar documents follow each other: those nearest to one of a few leaders of the shard.
        leaders = weights[::max(1, len(weights) // LEADERS)][:LEADERS].astype(np.float32)
        leaders /= np.linalg.norm(leaders, axis=1)[:, None] + 1
        nearest = (weights.astype(np.float32) @ leaders.T).argmax(axis=1)
        self.order = np.argsort(nearest, kind="stable")
        self.weights, cluster = weights[self.order], nearest[self.order]
        terms, rows = np.nonzero(self.weights.T)
        # A block ends with its term, with its cluster, and after so many documents.
        new = np.ones(len(terms), bool)
        new[1:] = (np.diff(terms) != 0) | (np.diff(cluster[rows]) != 0)
        runs = np.flatnonzero(new)
        new |= (np.arange(len(terms)) - runs[np.cumsum(new) - 1]) % BLOCK_ROWS == 0
        self.rows, self.starts = rows, np.append(np.flatnonzero(new), len(terms))
        self.first = np.searchsorted(terms[self.starts[:-1]], np.arange(weights.shape[1] + 1))  # block of a term
        # In steps of 16, rounded up: half the memory, and bounds stay bounds.
        steps = (self.weights + 15 >> 4).astype(np.uint16)
        self.summaries = np.empty((len(self.starts) - 1, weights.shape[1]), np.uint16)
        for block, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            steps[rows[start:end]].max(axis=0, out=self.summaries[block])

    def best(self, terms: np.ndarray, factors: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores among which are the ``k`` best, ties included, of at least ``least``."""
        blocks = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        bounds = self.summaries[blocks[:, None], terms] @ (16 * factors)
        order = np.argsort(-bounds, kind="stable")
        blocks, bounds = blocks[order], bounds[order]
        seen, rows, scores = np.zeros(len(self.weights), bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = 0, 4
        while at < len(blocks) and bounds[at] >= least:
            take = blocks[at:at + step][bounds[at:at + step] >= least]
            fresh = np.zeros(len(seen), bool)
            for block in take:
                fresh[self.rows[self.starts[block]:self.starts[block + 1]]] = True
            fresh = np.flatnonzero(fresh & ~seen)
            seen[fresh] = True
            rows = np.concatenate([rows, fresh])
            scores = np.concatenate([scores, self.weights[fresh[:, None], terms] @ factors])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            at, step = at + step, 2 * step
        good = scores >= least
        return self.order[rows[good]], scores[good]


def search_pass(docs: DataFrame, items: dict, k: int) -> DataFrame:
    """The best documents of each of ``items`` (number: terms), with more than the best ``k`` left in."""
    terms = sorted(set().union(*items.values()))
    place = {t: n for n, t in enumerate(terms)}
    counted = stored(docs.select("id", term_counts(F.col("text"), terms).alias("c")).select("id", "c.*")
                     .where("n > 0"), "term-counts")
    documents, total = counted.agg(F.count("*"), F.sum("n")).first()
    having = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * having.get(n, 0) + 1)))
                       for n in range(len(terms))], np.int64)
    # Items whose terms fit one table are searched together.
    groups: list[tuple[set, list]] = []
    for item, own in items.items():
        own = {place[t] for t in own}
        if not groups or len(groups[-1][0] | own) > GROUP_TERMS:
            groups.append((set(), []))
        groups[-1][0].update(own)
        groups[-1][1].append((item, np.array(sorted(own))))
    tables = [(np.array(sorted(columns)), members) for columns, members in groups]

    def search(batches):
        found = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in items}
        for batch in batches:
            for at in range(0, len(batch), SHARD_ROWS):
                shard = batch.iloc[at:at + SHARD_ROWS]
                ids = shard["id"].to_numpy("int64")
                row = np.repeat(np.arange(len(shard)), shard["terms"].map(len))
                term = np.concatenate(shard["terms"].to_list())
                often = np.concatenate(shard["counts"].to_list()).astype(np.int64)
                length = 50 + 50 * shard["n"].to_numpy("int64") * documents // total
                weight = 1_000_000_000 * often // (1000 * often + 20 * length[row])
                for columns, members in tables:
                    column = np.searchsorted(columns, term)
                    own = columns[np.minimum(column, len(columns) - 1)] == term
                    weights = np.zeros((len(shard), len(columns)), np.int32)
                    weights[row[own], column[own]] = weight[own]
                    postings = BlockedPostings(weights)
                    del weights
                    for item, wanted in members:
                        old_ids, old = found[item]
                        least = int(old.min()) if len(old) == k else 1
                        rows, scores = postings.best(np.searchsorted(columns, wanted), rarity[wanted], k, least)
                        scores, those = np.concatenate([old, scores]), np.concatenate([old_ids, ids[rows]])
                        best = np.lexsort((those, -scores))[:k]
                        found[item] = those[best], scores[best]
        for item, (those, scores) in found.items():
            if len(those):
                yield pd.DataFrame({"item": item, "id": those, "score": scores})

    return counted.mapInPandas(search, "item long, id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(item_id, rank, <id_col>, score)``: the ``k`` best documents for each row of ``items``
    (``item_id``, ``text``).

    Terms are runs of letters and digits, lower-cased in A-Z, and each term of an item counts once.
    Documents without one of them are not returned, so there may be fewer than ``k``.  Equal scores
    go to the smaller id.  NULL and empty texts have no terms.  Repeated rows of ``docs`` are ranked
    each on their own; rows without an id take no part.  Rows of ``items`` with one id are one item,
    those without an id are left out.
    """
    asked = items.where("item_id IS NOT NULL").select("item_id", "text")
    passes = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS + 1
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                         F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], "item long, id long, score long")
    for part in range(passes):
        wanted: dict[int, set] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect():
            wanted.setdefault(item, set()).update(terms_of(text))
        wanted = {item: terms for item, terms in wanted.items() if terms}
        if wanted:
            found = found.unionByName(search_pass(texts, wanted, k))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("item").alias("item_id"), "rank", F.col("id").alias(id_col), "score"))


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents nearest to each benchmark item."""
    return ranked_documents(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))
