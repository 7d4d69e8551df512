import random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from taxroll.llm.common import read_raw
from taxroll.llm.near_duplicates import (CELL_ROWS, document_components, fingerprint_links, keep_one_of_each,
                                         near_duplicates, simhash)
from taxroll.operators.graph import edge_components


def plain_simhash(text):
    words = [w for w in text.translate({c: 32 for c in range(9, 14)} | {c: c + 32 for c in range(65, 91)}).split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(prints):
    """Smallest id reachable over links of three bits, by comparing all pairs."""
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                ra, rb = root(a), root(b)
                group[max(ra, rb)] = min(ra, rb)
    return {i: root(i) for i in prints}


def test_documents_match_a_comparison_of_all_pairs(spark, root):
    texts = {r.doc_id: r.text or "" for r in read_raw(spark, root, "documents").collect()}
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    found = document_components(spark, root).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == groups_by_brute_force(prints)


def test_links_in_several_cells_and_a_dense_group(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(3 * CELL_ROWS)}
    center = rng.getrandbits(64)
    prints |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(900)}
    chain = rng.getrandbits(64)
    for b in range(0, 60, 3):
        chain ^= 7 << b
        prints.add(chain)
    ids = {i: p for i, p in enumerate(sorted(prints))}
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in ids.items()],
                                 "fingerprint long, id long")
    found = {r.node: r.component for r in edge_components(fingerprint_links(rows, 3)).collect()}
    assert {i: found.get(i, i) for i in ids} == groups_by_brute_force(ids)


def test_long_text_has_the_plain_fingerprint():
    text = " ".join(str(i * i % 977) for i in range(70_000))
    assert simhash(text, 3) % (1 << 64) == plain_simhash(text)


def test_odd_rows(spark):
    rows = [(3, None, "x"), (2, "", "x"), (5, " \t", None), (7, "One two", "x"), (7, "One two", "x"),
            (None, "one TWO", "x"), (None, "alone here", "x"), (8, "É two", "x"), (9, "é two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = [(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(f for f in found if f[0]) == [(2, 2), (3, 2), (5, 2), (7, 7), (7, 7), (8, 8), (9, 9)]
    assert {c for d, c in found if not d} == {7, None}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 2, 7, 8, 9]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == [] and keep_one_of_each(docs).where(F.lit(True)).collect() == []
