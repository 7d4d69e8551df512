import pytest
from pyspark.sql import functions as F

from taxroll.llm.url_filter import LABELLED_URLS_SQL, judge_urls, page_url_verdicts, train_url_model


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(spark.sql(LABELLED_URLS_SQL))


def test_rules_and_parts(spark, model):
    cases = [
        ("http://A.Example.COM/EN/1?q#f", "a.example.com", "/EN/1", "com/", "allow"),
        ("https://a.example.com/en/1?x=/y", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://x.net/es/2", "x.net", "/es/2", "net/es/", "block"),
        ("http://x.com", "x.com", "", None, None), ("http://x.com?a/b", "x.com", "", None, None),
        ("x.com/a", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
        ("http://É.com/é\n/b", "É.com", "/é\n/b", "com/", "allow"),
        ("http://x.org/" + "a" * 200_000, "x.org", "/" + "a" * 200_000, None, None),
    ]
    urls = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "id int, url string, HOST string")
    found = judge_urls(urls, model).orderBy("id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [c[1:4] for c in cases]
    assert all(r.verdict == c[4] for r, c in zip(found, cases) if c[4])
    assert {r.verdict for r in found} == {"allow", "block"}
    assert judge_urls(urls.limit(0), model).collect() == []


def test_model_tells_sites_apart_that_it_has_not_seen(spark, model):
    urls = [("http://ads-shop.example.org/en/2", "block"), ("https://mega-casino.example.org/en/5", "block"),
            ("http://pills-4u.example.org/en/5", "block"), ("http://gardening.example.org/en/6", "allow"),
            ("https://the-library.example.org/de/6", "allow"), ("http://blog.science.example.org/en/6", "allow")]
    found = judge_urls(spark.createDataFrame(urls, "url string, wanted string"), model)
    assert found.where(F.col("verdict") != F.col("wanted")).collect() == []


def test_every_page_is_judged(spark, root):
    found = page_url_verdicts(spark, root)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict", "score"]
    assert found.count() == spark.read.parquet(f"{root}/pages.parquet").count()
