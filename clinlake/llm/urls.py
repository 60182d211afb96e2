"""Decide from its URL alone whether a page is worth keeping.

Rules name hosts (with their subdomains) and path prefixes; the longest rule
that fits decides.  Where none fits, a logistic regression on hashed character
n-grams of host and path decides.  It is trained on a small labelled URL table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import Shared

BUCKETS = 1 << 16
GRAMS = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# URLs labelled by hand (invented hosts): the first group is not worth keeping.
BLOCKED_URLS = """
https://casino-royal.test/slots/bonus  https://www.bestcasino.test/jackpot  http://online-casino-bonus.test/play
https://sportsbets.test/odds/today  http://free-bet-tips.test/football  https://m.betting-king.test/live
https://poker-win.test/tables  https://lotto-winner.test/claim-prize  https://win-big-now.test/spin
http://cheap-meds.test/order  https://discount-pills.test/no-prescription  https://www.pillstore.test/viagra
http://buy-cheap-watches.test/replica  https://cheap-loans.test/payday  http://weightloss-pills.test/offer
https://adult-chat.test/cams  http://www.adultvideos.test/watch  https://xxx-tube.test/free
https://sexy-singles.test/join  https://porn-hd.test/top  http://hot-adult-dating.test/signup
https://ads-server.test/click?id=1  http://track.adnetwork.test/pixel  https://click-tracker.test/redirect
https://popup-ads.test/banner  http://adclicks.test/banner/728  https://tracking-pixel.test/collect
http://spam-links.test/seo  https://linkfarm.test/backlinks  http://free-traffic-farm.test/exchange
https://seo-spam.test/keywords  http://free-downloads-crack.test/keygen  https://torrent-free.test/movies
""".split()
KEPT_URLS = """
https://www.citylibrary.test/catalogue/history  http://news.harbourtimes.test/2021/05/council-meeting
https://blog.gardening.test/roses/pruning.html  https://university.test/physics/lectures/3
https://museum.test/en/exhibitions  http://www.weatherstation.test/forecast/north  https://docs.compiler.test/guide
https://recipes.kitchen.test/soup/lentil  https://health.ministry.test/advice/vaccines  http://birdwatch.test/species/44
https://www.theatre.test/programme  https://travelnotes.test/en/mountains  http://schoolboard.test/minutes/2019.html
https://mathforum.test/question/5512  https://www.railway.test/timetable  https://archive.letters.test/page/12
http://localhistory.test/fr/village  https://www.astronomy.test/de/planeten  https://oceanresearch.test/data/tides
https://blog.thatcher.test/notes/7781  http://m.thornton.test/en/1204  https://www.therapy.test/fr/articles/88
https://reading.test/es/libros  https://openlaw.test/cases/2011/33  http://www.farmersmarket.test/produce
https://wiki.languages.test/grammar/verbs  https://theatlantic-birds.test/en/5521.html  https://www.winter-sports.test/ski
https://station.test/de/3313  https://nation.test/en/6120  http://www.otherthings.test/en/921/
https://blog.heron.test/en/4471.html  https://m.northern.test/fr/2210
""".split()


def host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path prefix``) that fits, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, prefix = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + prefix), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def features(host: str, path: str) -> np.ndarray:
    """Distinct buckets of the character n-grams; those of host and path differ."""
    out = set()
    for part, text in (("h", f"^{host}$"), ("p", f"^{path}$")):
        for n in GRAMS:
            out.update(zlib.crc32((part + text[i:i + n]).encode()) % BUCKETS for i in range(len(text) - n + 1))
    return np.fromiter(sorted(out), np.int64, len(out))


class UrlModel:
    """Logistic regression: ``weights`` has one value per bucket and the intercept last."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def probability(self, host: str, path: str) -> float:
        """Probability that the page is not worth keeping."""
        x = features(host, path)
        z = self.weights[x].sum() / np.sqrt(max(len(x), 1)) + self.weights[-1]
        return float(1 / (1 + np.exp(-z)))


def train(labelled: DataFrame, epochs: int = 200, rate: float = 0.5, penalty: float = 1e-3,
          max_rows: int = 20_000) -> UrlModel:
    """Fit on (url, blocked), a small table of at most ``max_rows`` rows; rows with a null are left out.

    An empty table gives a model that blocks nothing.
    """
    parsed = labelled.where("url is not null and blocked is not null").select(
        host(F.col("url")), path(F.col("url")), F.col("blocked").cast("double"))
    rows = parsed.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"the labelled table has over {max_rows} rows")
    rows.sort()
    weights = np.zeros(BUCKETS + 1)
    if not rows:
        weights[-1] = -10.0
        return UrlModel(weights)
    found = [features(h, p) for h, p, _ in rows]
    flat, owner = np.concatenate(found), np.repeat(np.arange(len(rows)), [len(x) for x in found])
    scale = 1 / np.sqrt([max(len(x), 1) for x in found])
    y = np.array([r[2] for r in rows])
    for _ in range(epochs):
        z = np.bincount(owner, weights[flat], len(rows)) * scale + weights[-1]
        error = 1 / (1 + np.exp(-z)) - y
        slope = np.bincount(flat, (error * scale)[owner], BUCKETS)
        weights[:-1] -= rate * (slope + penalty * weights[:-1])
        weights[-1] -= rate * error.mean()
    return UrlModel(weights)


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel, id_column: str = "page_id",
               url_column: str = "url", threshold: float = 0.5) -> DataFrame:
    """Id, host, path, the rule that decided (or null), the model's ``blocked`` probability and the verdict.

    ``rules`` maps a rule to ``allow`` or ``block``.  Null URLs have an empty host and path.
    """
    shared = Shared(pages.sparkSession, model)

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            yield pd.Series([shared.value.probability(h, p) for h, p in zip(hosts, paths, strict=True)], dtype=float)

    parsed = pages.select(F.col(id_column).alias("id"), host(F.col(url_column)).alias("host"),
                          path(F.col(url_column)).alias("path"))
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    scored = ruled.withColumn("blocked", score("host", "path"))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    by_model = F.when(F.col("blocked") >= threshold, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(by_rule, by_model)).withColumnRenamed("id", id_column)
