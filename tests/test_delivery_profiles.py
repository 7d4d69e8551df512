"""Column dictionary, join columns and yearly profiles, on made-up rows."""

import random

from pyspark.sql import functions as F

from taxroll.operators.containment import value_shares
from taxroll.operators.value_types import common_type, least_hashed
from taxroll.plans.data_dictionary import describe_columns
from taxroll.plans.join_columns import attribute_values
from taxroll.plans.yearly_profile import YearlyProfile
from taxroll.sources.csv_texts import table_files


def test_one_type_fits_all_values(spark):
    cases = {"integer": ["1", " 20 ", "-3", "1,234", "0"], "decimal": ["1", "2.50", "-1,234.5", "0.5"],
             "date": ["1/2/2020", "12/31/1999", " 02/29/2024"],
             "text": ["1", "007"], None: [None, None]}
    odd = {"a": ["2/30/2020"], "b": ["1", "x"], "c": ["12,34"], "d": ["1.", "2"], "e": ["1/2/2020", "5"], "f": ["-"]}
    rows = [(str(k), v) for k, values in (cases | odd).items() for v in values]
    found = dict(spark.createDataFrame(rows, "k string, v string").groupBy("k").agg(common_type(F.col("v"))).collect())
    assert found == {str(k): k for k in cases} | {k: "text" for k in odd}


def test_samples_do_not_depend_on_order_or_partitions(spark):
    values = spark.range(500).select((F.col("id") % 3).alias("k"), F.col("id").cast("string").alias("v"))
    first = {tuple(r) for r in least_hashed(values, ["k"], "v", 5).collect()}
    again = {tuple(r) for r in least_hashed(values.orderBy(F.rand(3)).repartition(7), ["k"], "v", 5).collect()}
    assert first == again and len(first) == 15


def test_columns_of_delivered_files(spark):
    files = [("x/ROLL2023_CURRENT/land.csv", "ACCOUNT_NUM,Area Size,ZONING,\r\n0012,1.5,\"a,\nb\"\r\n0013,,\"say \"\"hi\"\"\"\r\n"),
             ("x/ROLL2024_CURRENT/LAND.CSV", "account_num,zoning,extra\n77, ,1\n88\n"),
             ("x/ROLL2025/LAND.CSV", "account_num\n"), ("x/BACKUP2024/LAND.CSV", "other\n1\n"), ("x/ROLL2024/LAND.CSV", "")]
    found = {r.column_name: tuple(r)[2:] for r in describe_columns(
        table_files(spark.createDataFrame(files, "path string, content string"), ["land"])).collect()}
    assert found == {
        "account_num": ("text", 3, 4, 0, ["0012", "0013", "77", "88"]),  # leading zeros in one file keep it text
        "area_size": ("decimal", 1, 1, 1, ["1.5"]), "extra": ("integer", 1, 1, 1, ["1"]),
        "zoning": ("text", 2, 2, 2, ["a,\nb", 'say "hi"'])}


def test_shares_of_common_values(spark):
    random.seed(2)
    def values(**columns):
        rows = [(c, v) for c, numbers in columns.items() for v in numbers]
        return spark.createDataFrame(rows, "column string, v long").select("column", F.xxhash64("v").alias("value"))

    few, many = range(50), range(40, 60_000)
    left, right = value_shares(values(few=few, half=range(0, 40_000, 2)), values(many=many, none=[-1]))
    left, right = ({(r.own, r.other): r.share for r in s.collect()} for s in (left, right))
    assert left["few", "many"] == 0.2 and abs(left["half", "many"] - 0.999) < 0.01 and left["few", None] == 0
    assert right["many", "half"] - 1 / 3 < 0.05 and right.get(("many", "few"), 0) < 0.05 and right["none", None] == 0


def test_attribute_texts(spark):
    layer = spark.createDataFrame([([("ID", '"0\\u00e91"'), ("N", "1.50"), ("E", "null"), ("S", None)],)],
                                  "properties array<struct<key:string,value:string>>")
    assert dict(attribute_values(layer).collect()) == {"ID": "0é1", "N": "1.50", "E": None, "S": None}


def test_years_arrive_in_any_order_and_again(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame(values, "appraisal_yr string, owner string")

    first, second = rows(("2020", "a"), ("2020", "b"), ("2020", None), ("x", "z")), rows((" 2021", ""), ("2021", "b"), ("2021", "b"))
    profile = YearlyProfile(spark, str(tmp_path / "profile"))
    for part in (second, first, rows(("2020", "only"), ("2020", "only")), first):
        profile.add("t", part)
    found = {(r.column_name, r.appraisal_yr): (r.total_values, r.max_length, r.distinct_values) for r in profile.to_date().collect()}
    assert found == {("owner", 2020): (2, 1, 2), ("owner", 2021): (5, 1, 3),
                     ("appraisal_yr", 2020): (3, 4, 1), ("appraisal_yr", 2021): (6, 5, 3)}
