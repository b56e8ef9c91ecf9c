"""URL filter: block and allow rules, and a model for the URLs no rule covers.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small labelled table of URLs. Splitting, hashing,
training and scoring are Spark's own DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.text import ascii_lower

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 16

#: (rule, verdict): a host with its subdomains and the beginning of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: A starter table of made-up hosts and paths to block: gambling, pills, adult content, trackers, spam.
BLOCKED_URLS = (
    "casino-royal.test/play", "www.casino-win.test/en/102.html", "online-casino.test/bonus", "slots-casino.test/free-spins",
    "poker-bets.test/tables", "free-bets.test/en/2231", "m.sport-bets.test/odds/", "betting-tips.test/today", "jackpot-win.test/claim",
    "cheap-pills.test/order", "pills-online.test/en/77/", "discount-pharmacy.test/pills", "cheap-meds.test/buy-now",
    "adult-x.test/videos", "xxx-adult.test/en/514", "adult-cams.test/live", "hot-singles-adult.test/join",
    "ads-track.test/pixel.gif", "track-ads.test/click?id=9", "m.ads-server.test/banner/", "popup-ads.test/en/31",
    "spam-farm.test/links", "link-farm.test/en/9001", "seo-spam.test/page/2", "free-download-spam.test/keygen", "cheap-loans-win.test/apply",
)
#: Made-up ordinary hosts and paths.
ALLOWED_URLS = (
    "www.riverton.test/news/2041.html", "blog.anderson.test/en/7817", "library.hastings.test/catalogue/", "m.thornton.test/fr/4163",
    "www.stonebridge.test/about", "docs.eastland.test/de/1882/guide", "shop.millerand.test/shoes/42", "garden.ashford.test/roses.html",
    "weather.northing.test/today", "www.teachers.test/lessons/5", "recipes.heather.test/en/913/", "blog.thehistorian.test/essays/rome",
    "university.test/physics/courses", "museum.orient.test/es/2210", "forum.gardening.test/thread/81", "m.stationary.test/en/5462",
    "www.interesting.test/en/1291/", "hospital.test/departments", "theatre.nation.test/programme", "www.other.test/de/6652.html",
    "travel.athens.test/hotels", "science.this-week.test/articles/12", "en.handbook.test/wiki/Bread", "council.test/meetings/2024",
    "music.sheets.test/piano/easy", "www.inner-harbour.test/map", "therein.test/en/12", "www.another.test/fr/731", "m.athenian.test/en/88.html",
    "blog.motherhood.test/en/5120/", "whether.test/de/402", "m.thresher.test/es/97", "northern.test/en/3310", "blog.intention.test/fr/6/",
    "www.threading.test/en/704", "m.hearth.test/de/55.html", "stations.test/en/1201", "blog.oriented.test/es/808", "lentil.test/fr/2",
    "www.ostrich.test/de/9134/", "m.tension.test/en/640.html", "wherever.test/en/77", "blog.thirteen.test/de/318", "ancestor.test/en/45/",
    "www.sherwood.test/es/1009", "m.antler.test/en/2", "hatter.test/fr/560.html", "blog.nested.test/en/19", "relation.test/de/7", "www.earnest.test/en/3004",
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path begins the url's; else NULL."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    longest_first = sorted((r for r, _ in rules), key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The starter table: ``host``, ``path`` and ``label`` (1: block)."""
    rows = [(u, 1.0) for u in BLOCKED_URLS] + [(u, 0.0) for u in ALLOWED_URLS]
    url = F.concat(F.lit("http://"), F.col("url"))
    return spark.createDataFrame(rows, "url string, label double").select(host_of(url).alias("host"), path_of(url).alias("path"), "label")


def _features(urls: DataFrame) -> DataFrame:
    """Add ``_features``, the hashed character n-grams of ``host`` and ``path``.

    A run of digits counts as one sign, as page numbers say nothing.
    """
    text = F.concat(F.lit("^"), F.col("host"), F.col("path"), F.lit("$"))
    rows = urls.withColumn("_chars", F.split(F.regexp_replace(text, "[0-9]+", "0"), ""))
    for n in NGRAMS:
        rows = NGram(n=n, inputCol="_chars", outputCol=f"_grams{n}").transform(rows)
    names = [f"_grams{n}" for n in NGRAMS]
    rows = rows.withColumn("_grams", F.concat(*names)).drop("_chars", *names)
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_grams", outputCol="_features").transform(rows).drop("_grams")


def train(urls: DataFrame) -> LogisticRegressionModel:
    """Fit the model to a small table of ``host``, ``path`` and ``label`` (0 allow, 1 block)."""
    regression = LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_blocked", maxIter=30, regParam=0.01)
    model = regression.fit(_features(urls.coalesce(1)))
    # The training summary holds the session, which can't be sent to tasks once the session has observed a write.
    model._java_obj.setSummary(urls.sparkSession._jvm.scala.Option.empty())
    return model


def judge_urls(
    pages: DataFrame,
    model: LogisticRegressionModel,
    rules: Sequence[tuple[str, str]] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Verdict on every row's URL: its longest fitting rule's, else the model's.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict`` (``allow`` or
    ``block``). A NULL URL, or one without ``://``, has an empty host and path and gets the model's
    verdict on those. Repeated rows are judged each; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    judged = model.transform(_features(rows)).withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules], F.lit(None).cast("string"))
    by_model = F.when(F.col("_blocked") > 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(F.col("_id").alias(id_col), "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"))
