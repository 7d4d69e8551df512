"""JDBC read and append against an embedded in-memory Derby database (no server)."""

from taxroll.sources import jdbc

URL = "jdbc:derby:memory:taxroll_test;create=true"
PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_append_then_filtered_read(spark):
    df = spark.createDataFrame([("00000000000000001", 2024, "10.00"),
                                ("00000000000000002", 2025, "20.00")],
                               "ACCOUNT_NUM string, APPRAISAL_YR int, TOT_VAL string")
    assert jdbc.append_table(df, URL, "ROLL_VALUES", PROPS) == 2
    # columns are matched by name, whatever their order
    assert jdbc.append_table(df.select("TOT_VAL", "APPRAISAL_YR", "ACCOUNT_NUM"), URL,
                             "ROLL_VALUES", PROPS) == 2
    got = jdbc.scan_jdbc(spark, URL, "ROLL_VALUES", where="APPRAISAL_YR = 2025",
                         properties=PROPS).collect()
    assert sorted(r.ACCOUNT_NUM for r in got) == ["00000000000000002"] * 2
    split = jdbc.scan_jdbc(spark, URL, "ROLL_VALUES", properties=PROPS,
                           predicates=jdbc.year_predicates([2024, 2025], "APPRAISAL_YR"))
    assert split.rdd.getNumPartitions() == 2 and split.count() == 4
