import re

from taxroll.llm.common import read_raw
from taxroll.llm.decontamination import benchmark_hits, document_contamination, remove_contaminated


def hits_by_brute_force(text, items, size=10):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own = words(text)
    hit, found = set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        n = min(size, len(theirs))
        wanted = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for at in range(len(own) - n + 1 if n else 0):
            if tuple(own[at:at + n]) in wanted:
                hit |= set(range(at, at + n))
                found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


ITEMS = [(1, "One two three four five six seven eight nine ten eleven."), (2, "Short one"), (10, "short-ONE"), (3, None),
         (4, "..."), (None, "no id here"), (5, "Éa éa"), (5, "x y z")]
TEXTS = [None, "", "a short one, a short one", "one two three four five six seven eight nine ten", "no id here",
         "zero one two three four five six seven eight nine TEN eleven twelve short", "éa éa Éa éa", "short",
         "x y z x y z " * 3000]


def test_small_rows_by_both_ways(spark):
    docs = spark.createDataFrame([(i % 3 or None, t, "x") for i, t in enumerate(TEXTS + TEXTS[:3])],
                                 "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    wanted = sorted((t or "", *hits_by_brute_force(t, ITEMS)) for t in TEXTS + TEXTS[:3])
    for limit in (10_000, 0):
        rows = benchmark_hits(docs, benchmark, broadcast_chars=limit).collect()
        assert sorted((r.text or "", r.hits.n_words, r.hits.n_hit, list(r.hits["items"])) for r in rows) == wanted
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {None, "", "short"}
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS) + 3
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0


def test_documents_match_brute_force(spark, root):
    items = [tuple(r) for r in read_raw(spark, root, "benchmark").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in read_raw(spark, root, "documents").where("doc_id < 150").collect()}
    found = {r.doc_id: r for r in document_contamination(spark, root).collect()}
    assert any(r.contaminated for r in found.values())
    for i, text in texts.items():
        words, hit, ids = hits_by_brute_force(text, items)
        assert (found[i].n_words, found[i].n_hit, found[i].n_items) == (words, hit, len(ids))
