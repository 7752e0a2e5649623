"""Allow or block web addresses by rules and, where none fits, by a learned model.

The model is a logistic regression on hashed character n-grams of host and path, fitted
to a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import read_table

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Made-up addresses of unwanted and of ordinary sites, to train the model on.
UNWANTED = """
http://casino-royal.test/slots/42 https://www.best-casino.test/en/17 http://m.online-casino.test/play
https://casino-club.test/en/9 http://blog.casino-bonus.test/de/3 http://free-slots.test/spin/7
http://www.free-bets-now.test/fr/12 https://sports-bets.test/en/31 http://bets-online.test/odds
https://m.live-bets.test/es/8 http://poker-win.test/tables https://www.win-jackpot.test/en/2
http://adult-video.test/en/55 https://www.adult-chat.test/live http://m.adult-cams.test/de/4
http://xxx-adult.test/fr/60 https://sex-cams.test/en/18 http://blog.porn-hub.test/watch/1
http://cheap-meds.test/en/5 https://www.cheap-viagra.test/buy http://pills-online.test/es/14
https://m.diet-pills.test/en/23 http://cheap-pharma.test/pills/8 http://buy-pills.test/fr/2
http://spam-links.test/en/7 https://www.link-farm.test/en/88 http://seo-farm.test/links
https://spam-blog.test/de/10 http://m.spam-mail.test/en/6 http://content-farm.test/es/41
http://ads-server.test/banner/9 https://www.ads-click.test/en/12 http://ad-track.test/pixel
https://track-clicks.test/fr/3 http://m.ads-network.test/en/77 http://click-track.test/de/5
http://fast-loans.test/en/11 https://free-crack.test/download http://warez-free.test/en/8
""".split()
ORDINARY = """
http://city-library.test/en/42 https://www.morning-news.test/en/17 http://m.weather-report.test/today
https://river-museum.test/en/9 http://blog.garden-notes.test/de/3 http://open-courses.test/maths/7
http://www.train-times.test/fr/12 https://mountain-guides.test/en/31 http://recipes-daily.test/soups
https://m.school-portal.test/es/8 http://history-archive.test/maps https://www.town-hall.test/en/2
http://science-letters.test/en/55 https://www.language-forum.test/live http://m.bird-watchers.test/de/4
http://music-theory.test/fr/60 https://health-institute.test/en/18 http://blog.travel-diary.test/post/1
http://bookshop.test/en/5 https://www.law-review.test/read http://theatre.test/es/14
https://m.photography.test/en/23 http://farmers-market.test/stalls/8 http://university.test/fr/2
http://thornton.test/en/7 https://www.northern.test/en/88 http://weather.test/links
https://blog.eastern.test/de/10 http://m.anderson.test/en/6 http://the-nation.test/es/41
http://together.test/index/9 https://www.mother.test/en/12 http://interest.test/notes
https://stationer.test/fr/3 http://m.heather.test/en/77 http://another.test/de/5
http://thinking.test/en/11 https://blog.breathe.test/about http://fathers.test/en/8
""".split()

FEATURES = 1 << 15
GRAMS = (3, 4, 5)
BLOCK_FROM = 0.7  # probability of being unwanted; a doubtful address stays


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule whose host, or a subdomain of it, and path start match; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(on_host & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def ngrams(part: Column, mark: str, n: int) -> Column:
    """Every run of ``n`` characters of ``part``, led by ``mark``."""
    starts = F.when(F.length(part) >= n, F.sequence(F.lit(1), F.length(part) - n + 1))
    found = F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(part, i, F.lit(n))))
    return F.coalesce(found, F.array().cast("array<string>"))


def grams() -> Column:
    """Character n-grams of the host, with its ends marked, and of the path, digits alike."""
    host = F.concat(F.lit("."), "host", F.lit("."))
    path = F.regexp_replace("path", "[0-9]+", "0")
    return F.concat(*(ngrams(part, mark, n) for mark, part in (("h", host), ("p", path)) for n in GRAMS))


def split_url(urls: DataFrame) -> DataFrame:
    host, path = host_and_path(F.col("url"))
    return urls.withColumns({"host": host, "path": path}).withColumn("grams", grams())


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model to ``labelled`` (url, unwanted 0 or 1), a table of a few hundred rows."""
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(labelCol="unwanted", regParam=0.02, maxIter=60, threshold=BLOCK_FROM),
    ]
    return Pipeline(stages=stages).fit(split_url(labelled).coalesce(1).cache())


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = [(u, 1.0) for u in UNWANTED] + [(u, 0.0) for u in ORDINARY]
    return spark.createDataFrame(rows, "url string, unwanted double")


def judge(pages: DataFrame, rules: dict[str, str], model: PipelineModel) -> DataFrame:
    """One row for each row of ``pages`` (page_id, url): host, path, rule and verdict.

    An address without a host that no rule fits is allowed.  Other columns are ignored.
    """
    scored = model.transform(split_url(pages.select("page_id", "url")))
    learned = F.when((F.col("prediction") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    ruled = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), learned)
    return scored.withColumn("rule", fitting_rule(rules)).select("page_id", "host", "path", "rule", ruled.alias("verdict"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge(read_table(spark, root, "pages"), RULES, train(labelled_urls(spark)))
