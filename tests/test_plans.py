"""Physical plans: no nested-loop joins, no Python in cleaning, filters reach the scan."""

from taxroll.plans import analytics, core, integrity, protests


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_integrity_joins_are_hash_or_sort_merge(spark, root):
    for df in (integrity.orphan_counts(spark, root),
               integrity.check_foreign_keys_new_rows(spark, root),
               integrity.property_details(spark, root)):
        text = plan_text(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_cleaning_stays_in_the_jvm(spark, root):
    for df in (core.clean_account_values(spark, root), protests.loaded_protests(spark, root)):
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_account_lookup_pushes_the_account_filter_into_the_scan(spark, root):
    text = plan_text(analytics.account_lookup(spark, root))
    assert "PushedFilters: [IsNotNull(account_num), EqualTo(account_num," in text


def test_projection_is_pruned_at_the_scan(spark, root):
    # deduplication reads every raw column to rank rows; a report on the raw
    # feed reads only the columns it uses
    text = plan_text(protests.null_key_check(spark, root))
    assert "ReadSchema: struct<protest_yr:string,account_num:string>" in text


def test_dedup_limits_each_key_before_the_shuffle(spark, root):
    df = core.clean_account_info(spark, root)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
