"""Joins without a shuffle and searches that skip files."""

from taxroll.plans.store_layout import SEARCHED, AccountStore, index_store


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_on_account_move_nothing_and_searches_skip_files(spark, root, tmp_path):
    files = index_store(spark, root, str(tmp_path / "store"), buckets=4, file_rows=40).collect()
    store = AccountStore(spark, str(tmp_path / "store"), 4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = store.read("land").join(store.read("account_info").select("account_num", "owner_name1"), "account_num")
        assert "Exchange" not in plan_of(joined) and joined.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for t in [r for r in spark.catalog.listTables() if r.name.startswith(store.name.lower())]:
        spark.sql(f"DROP TABLE {t.name}")  # another session knows only the folder
    assert store.read("land").count() == sum(f.rows for f in files if f.table_name == "land")

    homes = [f for f in files if f.table_name == "homes"]
    everything = spark.read.parquet(f"{store.path}/homes")
    assert sum(f.rows for f in homes) == everything.count() and len(homes) > 20
    for low, high, share in ((0.4, 0.6, 0.5), (0.1, 0.2, 0.25), (0.8, 0.9, 0.25)):
        ends = everything.approxQuantile(list(SEARCHED), [low, high], 0.0)
        wanted = dict(zip(SEARCHED, map(tuple, ends)))
        touched = [f for f in homes if all(r.least is not None and r.least <= wanted[r.column][1]
                                           and r.largest >= wanted[r.column][0] for r in f.ranges)]
        assert len(touched) < share * len(homes)
    found = store.find_homes(**wanted)
    rows = everything.collect()
    assert found.count() == sum(all(r[c] is not None and lo <= r[c] <= hi for c, (lo, hi) in wanted.items()) for r in rows)
    assert "PushedFilters: [IsNotNull(tot_val)" in plan_of(found)


def test_values_of_homes_are_not_copied_to_every_executor(spark, tmp_path):
    store = AccountStore(spark, str(tmp_path / "store"), 2)
    store.write("res_detail", spark.createDataFrame(
        [("1", 2024, 7), ("1", 2025, 7), ("2", 2025, 8), ("3", 2025, 9)], "account_num string, appraisal_yr int, tax_obj_id int"))
    store.write("account_apprl_year", spark.createDataFrame(
        [("1", 2025, 100), ("2", 2025, 200), ("4", 2025, 400)], "account_num string, appraisal_yr int, tot_val int"))
    homes = store.homes()
    assert "Broadcast" not in plan_of(homes)
    assert sorted(map(tuple, homes.collect())) == [("1", 2025, 7, 100), ("2", 2025, 8, 200)]
