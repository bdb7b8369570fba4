"""URL filter: explicit rules first, else logistic regression on character n-grams.

Rules name a host and the start of a path and hold for all subdomains; the
longest that fits decides. Other URLs are judged by a model of hashed character
n-grams of host and path, trained from a small table of labelled URLs.

Defined results: a null URL or one without ``://`` has an empty host and path,
fits no rule and is allowed or blocked by the model's prior alone. Rows are
judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.tables import lower_ascii
from headroom.sources.tables import read_table

#: (host, start of path, verdict) of the site list that overrides the model.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Labelled URLs the model learns from by default: sites that sell gambling,
# medicine, adult content or bulk links, that count visitors, and others.
BLOCKED_URLS = """
casino-royal.com/en/12 online-casino.net/de/7 www.casino-bonus.org/fr/3.html casinowin24.com/en/5/ m.slots-casino.net/es/9
best-bets.com/en/31 sports-bets.org/de/4 www.free-bet.net/en/8.html betting-tips.com/fr/2 freebets-now.net/es/77/
cheap-meds.org/en/6 pills-online.com/de/15 www.cheap-viagra.net/fr/1.html diet-pills.com/en/28 blog.pills4you.org/es/3
adult-video.com/en/4 www.adult-chat.net/de/9 xxx-adult.org/fr/5.html hot-adult-x.com/es/6 m.adultdating.net/en/2/
ad-track.com/en/1 ads-server.net/de/3 www.click-ads.org/fr/8.html track-clicks.com/es/4 ads-network.net/en/19/
spam-links.com/en/7 link-farm.net/de/2 www.seo-spam.org/fr/6.html content-farm.com/es/8 blog.spamsite.net/en/40/
win-money.com/en/3 free-prizes.org/de/5 www.cheap-loans.net/fr/9.html lottery-win.com/es/1 m.poker-win.net/en/16/
"""
ALLOWED_URLS = """
gardening.com/en/12 city-library.net/de/7 www.weather.org/fr/3.html otherland.com/en/5/ m.theatre.net/es/9
northern-times.com/en/31 history-notes.org/de/4 www.kitchen.net/en/8.html motherboard.com/fr/2 nation-post.net/es/77/
the-station.org/en/6 healthcentre.com/de/15 www.orchestra.net/fr/1.html mathsforum.com/en/28 blog.anthony.org/es/3
river-trust.com/en/4 www.education.net/de/9 astronomy.org/fr/5.html leather-works.com/es/6 m.thinking.net/en/2/
earth-news.com/en/1 translation.net/de/3 www.northshore.org/fr/8.html thesis-help.com/es/4 information.net/en/19/
mothers.com/en/7 breathing.net/de/2 www.authors.org/fr/6.html gathering.com/es/8 blog.thermal.net/en/40/
together.com/en/3 athens-guide.org/de/5 www.southern.net/fr/9.html method.com/es/1 m.herald.net/en/16/
another-day.com/en/12 thirteen.org/de/7 www.tradition.net/fr/3.html stations.com/es/2 blog.weather-report.net/en/33/
"""

GRAMS = (3, 4)
SLOTS = 1 << 14


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def character_grams(host: str = "host", path: str = "path") -> Column:
    """Character n-grams of the host, with its ends marked, and of the path."""
    def grams(text: str, mark: str, n: int) -> str:
        return (f"IF(length({text}) < {n}, array(), transform(sequence(1, greatest(length({text}) - {n - 1}, 1)), "
                f"i -> concat('{mark}', substr({text}, i, {n}))))")

    host_text = f"IF({host} = '', '', concat('^', {host}, '$'))"
    return F.expr("concat(" + ", ".join([grams(host_text, "h", n) for n in GRAMS] + [grams(path, "p", n) for n in GRAMS]) + ")")


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = [(f"http://{url}", float(label)) for label, urls in enumerate((ALLOWED_URLS, BLOCKED_URLS)) for url in urls.split()]
    return spark.createDataFrame(rows, "url string, label double")


def learn_filter(labelled: DataFrame) -> PipelineModel:
    """Fit the model to labelled URLs (url, label; 1 means block)."""
    host, path = url_parts(F.col("url"))
    grams = labelled.select("label", host.alias("host"), path.alias("path")).select("label", character_grams().alias("grams"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=SLOTS, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50, standardization=False),
    ]).fit(grams)


def matching_rule(rules=RULES) -> Column:
    """The longest rule (rule, verdict) that fits host and path, or null."""
    fitting = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
                      F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
               for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fitting)


def judge_urls(pages: DataFrame, model: PipelineModel, rules=RULES, id_col: str = "page_id") -> DataFrame:
    """(id, host, path, rule, verdict) for every row."""
    host, path = url_parts(F.col("url"))
    parts = pages.select(id_col, host.alias("host"), path.alias("path")).withColumn("grams", character_grams())
    judged = model.transform(parts).withColumn("fits", matching_rule(rules))
    return judged.select(
        id_col, "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"), learn_filter(labelled_urls(spark)))
