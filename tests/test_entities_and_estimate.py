"""Owner groups against a brute-force union-find; the value estimate on held-out 2025 values."""

import re
from collections import Counter

from pyspark.sql import functions as F

from taxroll.operators.graph import connected_components
from taxroll.plans.core import clean_account_info, clean_account_values
from taxroll.plans.entities import owner_entity_groups
from taxroll.plans.estimate import mass_appraisal_estimate


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, key in links:
        if key is None:
            continue
        if key in first:
            a, b = find(node), find(first[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[key] = node
    return {n: find(n) for n in nodes}


def test_components_chain_through_keys(spark):
    # made-up owners: a-b share a name, b-c share an address, d stands alone, e-f share both
    nodes = ["a", "b", "c", "d", "e", "f", "g"]
    links = [("a", "n:X"), ("b", "n:X"), ("b", "m:1"), ("c", "m:1"), ("d", "n:Y"),
             ("e", "n:Z"), ("f", "n:Z"), ("e", "m:2"), ("f", "m:2"), ("g", None)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links, "node string, key string"))
    want = union_find(nodes, links)
    assert {r.node: r.component for r in got.collect()} == want


def test_long_chain_is_one_component(spark):
    nodes = [f"{i:04}" for i in range(300)]
    links = [(n, f"k{i + d}") for i, n in enumerate(nodes) for d in (0, 1)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links, "node string, key string"))
    assert {tuple(r) for r in got.collect()} == {(n, "0000") for n in nodes}


def test_owner_groups_match_union_find(spark, root):
    info = clean_account_info(spark, root).where("appraisal_yr = 2025").collect()

    def norm(text):
        return re.sub(" +", " ", text or "").strip(" ").upper()

    links = []
    for r in info:
        street = norm(r.owner_address_line3)
        links += [(r.account_num, "n" + norm(r.owner_name1) if norm(r.owner_name1) else None),
                  (r.account_num, f"m{street} {(r.owner_zipcode or '')[:5]}" if street else None)]
    want = union_find([r.account_num for r in info], links)
    sizes = Counter(want.values())
    got = {r.account_num: (r.group_id, r.group_size) for r in owner_entity_groups(spark, root).collect()}
    assert got == {a: (g, sizes[g]) for a, g in want.items()}


def test_estimate_accuracy_on_held_out_year(spark, root):
    predicted = mass_appraisal_estimate(spark, root)
    actual = (clean_account_values(spark, root).where("appraisal_yr = 2025 AND tot_val >= 1000")
              .select("account_num", F.col("tot_val").cast("double").alias("t")))
    j = predicted.join(actual, "account_num", "full_outer")
    r = j.agg(F.count(F.lit(1)).alias("n"), F.count("predicted_val").alias("p"),
              F.count("t").alias("t"), F.min("predicted_val").alias("lo"),
              F.median(F.abs(F.col("predicted_val") - F.col("t")) / F.col("t")).alias("mape")
              ).first()
    assert r.n == r.p == r.t
    assert r.lo > 0
    assert r.mape <= 0.25
