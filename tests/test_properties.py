"""Properties of deduplication and orphan removal on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.operators import dedup
from taxroll.operators import integrity as ig
from taxroll.operators.dedup import keep_least_per_key
from taxroll.plans import integrity

accounts = st.sampled_from(["00000000000000001", "00000000000000002", "00000000000000003"])
years = st.sampled_from(["2024", "2025", "2025.0", "", None])
objs = st.sampled_from(["1R", "1C", "2R"])


def core_frames(spark, info, bridge, details):
    frames = {t: None for t in specs.CORE_ORDER}
    mk = {
        "account_info": (info, "account_num string, appraisal_yr string"),
        "taxable_object": (bridge, "account_num string, appraisal_yr string, tax_obj_id string"),
        "res_detail": (details, "account_num string, appraisal_yr string, tax_obj_id string"),
    }
    empty_key = "account_num string, appraisal_yr string"
    for t in specs.CORE_ORDER:
        rows, schema = mk.get(t, ([], empty_key if specs.CORE_TABLES[t].parent_key ==
                                  (specs.ACCOUNT, specs.YEAR) else
                                  "account_num string, appraisal_yr string, tax_obj_id string"))
        frames[t] = ig.with_int_year(spark.createDataFrame(rows, schema))
    return frames


SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(accounts, years), max_size=6),
       st.lists(st.tuples(accounts, years, objs), max_size=8),
       st.lists(st.tuples(accounts, years, objs), max_size=10))
def test_remove_orphans_splits_and_is_idempotent(spark, info, bridge, details):
    frames = core_frames(spark, info, bridge, details)
    kept, rejected = ig.remove_orphans(frames)
    for t in ("taxable_object", "res_detail"):
        assert kept[t].count() + rejected[t].count() == frames[t].count()
    again, rejected_again = ig.remove_orphans(kept)
    assert all(rejected_again[t].count() == 0 for t in ("taxable_object", "res_detail"))
    assert sorted(again["res_detail"].collect()) == sorted(kept["res_detail"].collect())


@SETTINGS
@given(st.lists(st.tuples(accounts, years, st.sampled_from(["a", "b", None])), max_size=12),
       st.integers(min_value=1, max_value=5))
def test_dedup_survivor_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "account_num string, appraisal_yr string, v string")
    key = [F.col("account_num"), F.col("appraisal_yr")]
    a = keep_least_per_key(df, key).collect()
    b = keep_least_per_key(df.repartition(parts), key).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    # the survivor is the least row: NULL sorts after text
    for r in a:
        same = [x for x in rows if (x[0], x[1]) == (r.account_num, r.appraisal_yr)]
        assert r.v == min((x[2] for x in same), key=lambda v: (v is None, v or ""))


def test_dedup_ranks_rows_that_share_a_number_with_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(dedup, "SLOTS", 1)  # every key looks repeated
    df = spark.createDataFrame([("a", "2"), ("a", "1"), ("b", "3"), (None, "5"), (None, "4")], "k string, v string")
    kept = keep_least_per_key(df, ["k"])
    assert sorted(kept.collect(), key=str) == sorted([("a", "1"), ("b", "3"), (None, "4")], key=str)
    relations = [line for line in kept._jdf.queryExecution().executedPlan().toString().splitlines()
                 if "BroadcastExchange" in line]
    assert relations and all("bigint" in line for line in relations)  # numbers, not the keys themselves


def test_dedup_ranks_few_other_rows_beside_many_repeated_keys(spark, monkeypatch):
    ranked, first = [], dedup.keep_first_per_key
    monkeypatch.setattr(dedup, "keep_first_per_key", lambda df, *rest: ranked.append(df.count()) or first(df, *rest))
    df = spark.range(400_000).selectExpr("if(id < 200000, id div 2, id) AS k", "id AS v")
    assert keep_least_per_key(df, ["k"]).count() == 300_000
    assert 200_000 <= ranked[0] < 210_000


def test_fixpoint_checks_again_only_where_parents_lost_rows(spark, small, monkeypatch):
    def row(account, **more):
        return {"account_num": account, "appraisal_yr": "2024"} | more

    bridge = [row("1", tax_obj_id="R"), row("2", tax_obj_id="R")]
    tables = {t: [] for t in specs.CORE_ORDER} | {"account_info": [row("1")], "taxable_object": bridge,
                                                  "res_detail": bridge, "land": [row("1", section_num="1")]}
    checked, with_parent = [], ig.with_parent
    monkeypatch.setattr(ig, "with_parent", lambda df, parent, t: checked.append(t) or with_parent(df, parent, t))
    found = {r[0]: (r[1], r[2]) for r in integrity.remove_orphans_to_fixpoint(spark, small(**tables)).collect()}
    assert found == {t: (0, 0) for t in specs.CORE_ORDER} | {
        "account_info": (1, 0), "taxable_object": (1, 1), "res_detail": (1, 1), "land": (1, 0)}
    assert sorted(checked) == sorted([*specs.ACCOUNT_LEVEL_CHILDREN, *specs.DETAIL_CHILDREN, *specs.DETAIL_CHILDREN])


def test_parents_of_a_growing_table_are_not_copied_to_every_executor(spark):
    frames = core_frames(spark, [("1", "2024")], [("1", "2024", "1R"), ("2", "2024", "1R")], [("2", "2024", "1R")])
    kept, rejected = ig.remove_orphans(frames)
    for df in (kept["res_detail"], rejected["taxable_object"], ig.orphan_counts(frames)):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
    assert [r.account_num for r in rejected["taxable_object"].collect()] == ["2"]
