"""Removal of lines that many documents share, kept up to date as documents come and go.

Exact tables tell which documents refer to a line, how many they are and which of them keeps it.
Lines with two or more references also stand in cuckoo filters, dealt out to shards by the line's hash: small tables that can forget a line again.
To clean texts, their lines are looked up in the filters; only lines found there meet the exact
counts in a join, which also corrects false finds.  When documents are deleted, lines that only one
other document holds leave the filters, and that document keeps them from then on.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.common import read_raw, stored, unused_name

LEAST_CHARS = 10
SPACE = b" \t\n\x0b\x0c\r"
#: Lines for which a shard's filter is made at first.
SHARD_LINES = 500_000
#: Filters are sent to all tasks up to this size; beyond it all lines meet the exact table.
BROADCAST_BYTES = 128 << 20
#: A line held by more than this share of all references is joined by broadcast: at most 10,000 are.
FREQUENT_SHARE = 1 / 10_000
SLOTS = 4


class CuckooFilter:
    """A set of hashes in two bytes each: it may find one that is not in it, but misses none.

    A hash has two buckets, and each follows from the other and the stored two bytes, so that
    entries can move and be deleted.  All operations take arrays.
    """

    def __init__(self, table: np.ndarray):
        self.table = table  # a power of two of buckets

    @classmethod
    def sized(cls, count: int) -> CuckooFilter:
        """An empty filter with room for twice ``count`` hashes."""
        return cls(np.zeros((1 << max(2, int(np.ceil(np.log2(2 * count / SLOTS + 1)))), SLOTS), np.uint16))

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (hashes >> np.uint64(48)).astype(np.uint16)
        return np.maximum(prints, 1), (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def other(self, prints: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (prints.astype(np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        prints, at = self.places(hashes)
        return ((self.table[at] == prints[:, None]).any(axis=1)
                | (self.table[self.other(prints, at)] == prints[:, None]).any(axis=1))

    def insert(self, hashes: np.ndarray) -> bool:
        """Adds hashes that are not in the filter; False if it is too full for them."""
        prints, at = self.places(hashes)
        for turn in range(1000):
            if not len(prints):
                return True
            now = np.unique(at, return_index=True)[1]  # one newcomer a bucket and turn
            later = np.ones(len(prints), bool)
            later[now] = False
            bucket = self.table[at[now]]
            free = bucket == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            moved = bucket[np.arange(len(now)), slot]
            self.table[at[now], slot] = prints[now]
            gone = moved > 0
            prints, at = (np.concatenate([prints[later], moved[gone]]),
                          np.concatenate([at[later], self.other(moved, at[now])[gone]]))
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Removes hashes that were inserted."""
        prints, at = self.places(hashes)
        for stored_print, first, second in zip(prints, at, self.other(prints, at)):
            bucket = first if (self.table[first] == stored_print).any() else second
            self.table[bucket, np.argmax(self.table[bucket] == stored_print)] = 0


def line_keys(text: str) -> list[bytes | None]:
    """A 128-bit key for each line of a text; None for lines that are too short to be compared.

    White space at both ends and the case of A-Z make no difference.
    """
    bare = [line.strip(SPACE) for line in text.encode().lower().split(b"\n")]  # bytes: only A-Z change
    return [md5(line).digest() if len(line) >= 4 * LEAST_CHARS or len(line.decode()) >= LEAST_CHARS else None
            for line in bare]


def as_hashes(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8")[::2]


def shared_lines(references: DataFrame) -> DataFrame:
    """Lines of two or more documents: the smallest id, which keeps the line, and the references."""
    return (references.groupBy("line").agg(F.min("id").alias("keeper"), F.max("id").alias("last"),
                                           F.count("*").alias("documents"))
            .where("keeper < last").drop("last"))


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which lines.  Changes give a new index and leave the old one as it is."""

    references: DataFrame  # line, id: one row for each line of a document
    lines: DataFrame       # line, keeper, documents: those with several references
    filters: DataFrame     # shard, filter: the same lines (NULL if it was too full)
    shards: int

    @classmethod
    def build(cls, references: DataFrame) -> LineIndex:
        lines = stored(shared_lines(references), "shared-lines")
        shards = lines.count() // SHARD_LINES + 1

        def fill(rows: pd.DataFrame) -> pd.DataFrame:
            made = CuckooFilter.sized(len(rows))
            while not made.insert(as_hashes(rows["line"])):
                made = CuckooFilter(np.zeros((2 * len(made.table), SLOTS), np.uint16))
            return pd.DataFrame({"shard": rows["shard"].iloc[:1], "filter": [made.table.tobytes()]})

        filters = (lines.select("line", cls.shard_of(F.col("line"), shards).alias("shard"))
                   .groupBy("shard").applyInPandas(fill, "shard long, filter binary"))
        return cls(references, lines, stored(filters, "line-filters"), shards)

    @staticmethod
    def shard_of(line: Column, shards: int) -> Column:
        return F.pmod(F.xxhash64(line), F.lit(shards))

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """The index with ``docs`` added, whose ids it must not hold yet."""
        new = stored(references_of(docs, id_col, text_col), "line-references")
        return self.changed(self.references.unionByName(new), new)

    def remove(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ids stand in the only column of ``ids``."""
        ids = ids.toDF("id")
        left = stored(self.references.join(ids, "id", "left_anti"), "line-references")
        return self.changed(left, self.references.join(ids, "id", "left_semi"))

    def changed(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """The index of ``references``, which differ from the present ones in lines of ``touched``."""
        touched = stored(touched.select("line").distinct(), "touched-lines")
        now = shared_lines(references.join(touched, "line", "left_semi"))
        lines = stored(self.lines.join(touched, "line", "left_anti").unionByName(now), "shared-lines")
        changes = (self.lines.select("line", F.lit(-1).alias("sign"))
                   .unionByName(lines.select("line", F.lit(1).alias("sign")))
                   .groupBy("line").agg(F.sum("sign").alias("sign")).where("sign <> 0")
                   .withColumn("shard", self.shard_of(F.col("line"), self.shards)))

        def update(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            if not len(old):
                return pd.DataFrame({"shard": rows["shard"].iloc[:1], "filter": [None]})
            changed = CuckooFilter(np.frombuffer(old["filter"].iloc[0], np.uint16).reshape(-1, SLOTS).copy())
            changed.delete(as_hashes(rows["line"][rows["sign"] < 0]))
            fits = changed.insert(as_hashes(rows["line"][rows["sign"] > 0]))
            return pd.DataFrame({"shard": old["shard"], "filter": [changed.table.tobytes() if fits else None]})

        filters = stored(self.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
                         .applyInPandas(update, "shard long, filter binary"), "line-filters")
        if filters.where("filter IS NULL").isEmpty():
            return LineIndex(references, lines, filters, self.shards)
        return LineIndex.build(references)  # a shard is new or full

    def possible(self) -> DataFrame:
        """References to lines that the filters hold; all of them if the filters are too large to send."""
        if (self.filters.agg(F.sum(F.length("filter"))).first()[0] or 0) > BROADCAST_BYTES:
            return self.references
        tables = self.references.sparkSession.sparkContext.broadcast(
            {r["shard"]: bytes(r["filter"]) for r in self.filters.collect()})

        @F.pandas_udf("boolean")
        def held(lines: pd.Series, shards: pd.Series) -> pd.Series:
            found, hashes, shards = np.zeros(len(lines), bool), as_hashes(lines), shards.to_numpy()
            for shard in np.unique(shards):
                if shard in tables.value:
                    table = np.frombuffer(tables.value[shard], np.uint16).reshape(-1, SLOTS)
                    found[shards == shard] = CuckooFilter(table).holds(hashes[shards == shard])
            return pd.Series(found)

        return self.references.where(held("line", self.shard_of(F.col("line"), self.shards)))

    def dropped(self) -> DataFrame:
        """``(id, lines)``: keys of the lines that documents lose."""
        least, possible = self.references.count() * FREQUENT_SHARE, self.possible()
        frequent = F.broadcast(self.lines.where(F.col("documents") > least))
        rare = self.lines.where(F.col("documents") <= least)
        kept_elsewhere = (possible.join(frequent, "line").unionByName(
            possible.join(frequent, "line", "left_anti").join(rare, "line")).where(F.col("keeper") < F.col("id")))
        return kept_elsewhere.groupBy("id").agg(F.collect_set("line").alias("lines"))

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              name: str = "line_counts") -> DataFrame:
        """``docs``, which are in the index, without the lines that a document with a smaller id keeps.

        A struct column ``name`` has the lines before (``n_lines``) and those dropped (``n_dropped``).
        """
        of, lines, result = (unused_name(docs, n) for n in ("of_document", "dropped_lines", "without_lines"))
        dropped = self.dropped().toDF(of, lines)
        text = F.coalesce(text_col, F.lit(""))

        @F.pandas_udf("text string, n_dropped long")
        def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
            rows = []
            for text, gone in zip(texts, dropped):
                if text is None:
                    rows.append((None, 0))
                else:
                    gone, keys = set(gone), line_keys(text)
                    kept = [line for line, key in zip(text.split("\n"), keys) if key not in gone]
                    rows.append(("\n".join(kept), len(keys) - len(kept)))
            return pd.DataFrame(rows, columns=["text", "n_dropped"])

        n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
        return (docs.join(dropped, F.col(id_col) == F.col(of), "left")
                .withColumn(result, without(F.when(F.col(lines).isNotNull(), text), lines))
                .withColumn(name, F.struct(n_lines.cast("long").alias("n_lines"), F.col(result)["n_dropped"]))
                .withColumn(text_col, F.coalesce(F.col(result)["text"], text))
                .select(*docs.columns, name))


def references_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    @F.pandas_udf("array<binary>")
    def different(texts: pd.Series) -> pd.Series:
        return pd.Series([list({k for k in line_keys(t or "") if k}) for t in texts], dtype=object)

    return docs.where(F.col(id_col).isNotNull()).select(
        F.explode(different(text_col)).alias("line"), F.col(id_col).alias("id"))


def line_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index of all lines of ``docs`` with at least ten characters.

    NULL and empty texts hold one empty line.  Rows with equal ids count as one document.  Documents
    without an id are not in the index and keep all their lines.
    """
    return LineIndex.build(stored(references_of(docs, id_col, text_col), "line-references"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text that stays."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    return line_index(docs).clean(docs).select(
        "doc_id", "line_counts.n_lines", "line_counts.n_dropped", F.sha2("text", 256).alias("kept_sha256"))
