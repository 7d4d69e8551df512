import hashlib

import numpy as np
from pyspark.sql import functions as F

from taxroll.llm import line_dedup
from taxroll.llm.line_dedup import CuckooFilter, document_lines, line_index


def by_hand(rows):
    """Every document's number of lines, dropped lines and kept text."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    keeper = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                keeper[key(line)] = min(keeper.get(key(line), i), i)
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if i is None or keeper.get(key(line), i) == i]
        found.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=str)


def cleaned(index, docs):
    return sorted((tuple(r) for r in index.clean(docs).select(
        "doc_id", "line_counts.n_lines", "line_counts.n_dropped", "text").collect()), key=str)


def test_documents_match_a_plain_pass(spark, root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in by_hand(rows)]
    assert sorted((tuple(r) for r in document_lines(spark, root).collect()), key=str) == sorted(want, key=str)


ROWS = [(1, "A shared line\nown words here\nA shared line"), (2, "  a SHARED line\t\nshort\nshort"), (3, "short\n\n"),
        (4, None), (5, ""), (6, "a shared line\nanother one that two have"), (7, "another one that two have\r\nÉcole d'été"),
        (8, "école d'été\nÉcole d'été"), (None, "a shared line"), (9, "x" * 2_000_000 + "\nA shared line"),
        (2, "  a SHARED line\t\nshort\nshort")]


def test_documents_come_and_go(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id long, text string, of_document int")
    whole = line_index(docs)
    assert cleaned(whole, docs) == by_hand(ROWS)
    late = F.coalesce(F.col("doc_id"), F.lit(0)) < 6
    assert cleaned(line_index(docs.where(~late)).add(docs.where(late)), docs) == by_hand(ROWS)
    left = [r for r in ROWS if r[0] not in (1, 7)]
    rest = docs.where("doc_id IS NULL OR doc_id NOT IN (1, 7)")
    fewer = whole.remove(spark.createDataFrame([(1,), (7,)], "id long"))
    assert cleaned(fewer, rest) == by_hand(left)  # document 2 keeps the shared line now
    assert cleaned(whole, docs) == by_hand(ROWS)
    assert cleaned(line_index(docs.limit(0)), docs.limit(0)) == []


def test_without_filters_all_lines_meet_the_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", 0)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert cleaned(line_index(docs), docs) == by_hand(ROWS)


def test_lines_missing_in_the_filters_are_kept(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    index = line_index(docs)
    empty = index.filters.withColumn("filter", F.lit(CuckooFilter.sized(1).table.tobytes()))
    blind = line_dedup.LineIndex(index.references, index.lines, empty, index.shards)
    assert all(dropped == 0 for _, _, dropped, _ in cleaned(blind, docs))


def test_filters_miss_nothing_and_forget():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 30_000, np.uint64)
    known, other = hashes[:10_000], hashes[10_000:]
    made = CuckooFilter.sized(len(known))
    assert made.insert(known) and made.holds(known).all() and made.holds(other).mean() < 0.001
    made.delete(known[:5_000])
    assert made.holds(known[5_000:]).all() and made.holds(known[:5_000]).mean() < 0.001
    assert not CuckooFilter.sized(100).insert(known)  # too full
