"""Allow or block URLs: by rules for sites and paths, and else by a model of how URLs look.

The model is a logistic regression on hashed three-character sequences of host and path, trained
from a small table of labelled URLs.  It learns spellings ("casino", "pills", "track"), not single
sites.  Everything runs as DataFrame expressions and Spark's own regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.common import read_raw

#: (verdict, host and path).  A rule holds for its host and all subdomains.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Host and path of made-up sites: 1 for spam, adverts and gambling, 0 for ordinary pages.
LABELLED_URLS_SQL = """
SELECT url, CAST(label AS DOUBLE) AS label FROM VALUES
  ('http://casino-royal.example.org/en/1', 1), ('https://www.best-casino.example.net/play', 1),
  ('http://win-big.example.com/en/slots', 1), ('https://m.jackpot-win.example.org/de/7', 1),
  ('http://poker-bets.example.net/fr/12', 1), ('https://free-bets-today.example.com/en/3', 1),
  ('http://sports-bets.example.org/odds', 1), ('https://cheap-meds.example.net/en/44', 1),
  ('http://www.pills-online.example.com/es/5', 1), ('https://discount-pills.example.org/buy', 1),
  ('http://cheap-watches.example.net/sale', 1), ('https://free-ringtones.example.com/get', 1),
  ('http://spam-links.example.org/en/9', 1), ('https://link-farm.example.net/en/81', 1),
  ('http://m.content-farm.example.com/fr/2', 1), ('https://ads-server.example.org/click', 1),
  ('http://track-ads.example.net/pixel', 1), ('https://click-track.example.com/en/6', 1),
  ('http://adult-cams.example.org/live', 1), ('https://payday-loans.example.net/apply', 1),
  ('http://news.example.org/en/science/21', 0), ('https://www.library.example.net/catalogue', 0),
  ('http://blog.gardener.example.com/en/31', 0), ('https://university.example.org/courses/4', 0),
  ('http://museum.example.net/de/17', 0), ('https://m.weather.example.com/fr/8', 0),
  ('http://cooking.example.org/recipes/55', 0), ('https://www.history.example.net/en/901', 0),
  ('http://blog.travel.example.com/es/62.html', 0), ('https://health.example.org/en/advice', 0),
  ('http://city-council.example.net/minutes', 0), ('https://the-reader.example.com/en/14', 0),
  ('http://www.mathematics.example.org/notes', 0), ('https://theatre.example.net/en/230', 0),
  ('http://orchestra.example.com/de/71', 0), ('https://blog.engineering.example.org/en/5', 0),
  ('http://farmers.example.net/en/market', 0), ('https://m.tradition.example.com/fr/33', 0),
  ('http://astronomy.example.org/es/90', 0), ('https://www.parliament.example.net/en/7', 0)
AS urls(url, label)"""

HASHED_FEATURES = 4096


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased in A-Z, and path; both empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules=SITE_RULES) -> Column:
    """``struct(verdict, rule)`` of the longest rule that fits, else NULL.  Of two equally long
    ones the first in alphabetical order counts."""
    def fits(rule: str) -> Column:
        site, slash, start = rule.partition("/")
        return (((host == site) | host.endswith(f".{site}"))
                & path.startswith(slash + start))

    ordered = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"),
                                                    F.lit(rule).alias("rule")))
                        for verdict, rule in ordered),
                      F.lit(None).cast("struct<verdict:string,rule:string>"))


def with_character_grams(urls: DataFrame, host: Column, path: Column, name: str) -> DataFrame:
    """Adds all runs of three characters of ``^host/path$``, found in one pass over it."""
    text = F.concat(F.lit("^"), host, path, F.lit("$"))
    return urls.withColumn(name, F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), F.lit(1)))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """A regression from ``url`` and ``label`` (1 for block) on the array column ``url_grams``."""
    grams = with_character_grams(labelled, *url_parts(F.col("url")), "url_grams")
    return Pipeline(stages=[
        HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=HASHED_FEATURES,
                  binary=True),
        LogisticRegression(featuresCol="url_features", labelCol="label", regParam=0.01, maxIter=30,
                           rawPredictionCol="url_raw", probabilityCol="url_probability",
                           predictionCol="url_prediction"),
    ]).fit(grams)


def judge_urls(urls: DataFrame, model: PipelineModel, url_col: str = "url", rules=SITE_RULES
               ) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score``.

    ``score`` is the model's probability of a URL to block; it decides (from 0.5) where no rule
    fits.  A NULL or malformed URL has an empty host and path, and the model judges those.
    Columns of ``urls`` that already have one of these names are replaced.
    """
    made = ("host", "path", "rule", "verdict", "score")
    row = urls.select(F.struct(*(F.col(f"`{c}`") for c in urls.columns)).alias("row"),
                      *(part.alias(name) for part, name in
                        zip(url_parts(F.col(f"`{url_col}`")), made)))
    scored = model.transform(with_character_grams(row, F.col("host"), F.col("path"), "url_grams"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    score = vector_to_array("url_probability")[1]
    return (scored.select("row", "host", "path", rule.alias("found"), score.alias("score"))
            .select(*(F.col("row")[c].alias(c) for c in urls.columns if c.lower() not in made),
                    "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("score") >= 0.5, "block")
                               .otherwise("allow")).alias("verdict"),
                    "score"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages to keep by their URL alone."""
    model = train_url_model(spark.sql(LABELLED_URLS_SQL).coalesce(1))
    return judge_urls(read_raw(spark, root, "pages").select("page_id", "url"), model).drop("url")
