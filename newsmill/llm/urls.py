"""URL filter: host and path rules first, a small text model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path.  It is trained from a short table of labelled addresses and knows
advertising and gambling hosts by how their names are put together.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.labelled import fit_logistic, sigmoid
from newsmill.sources.tables import read_table

#: (verdict, host and path): a rule covers the host, its subdomains and all paths below; the longest that fits decides.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

#: Labelled addresses, made up to show typical names of either kind.
BLOCKED = """cheap-pills.example/buy discount-pills.example/order online-casino.example/bonus free-casino-bonus.example/spin
win-big-casino.example/slots best-poker-bonus.example/join hot-singles.example/chat adult-cams.example/live xxx-videos.example/free
free-money-now.example/claim make-money-fast.example/start payday-loans.example/apply cheap-loans-online.example/quick
replica-watches.example/shop cheap-watches.example/sale buy-followers.example/cheap free-download-crack.example/keygen
warez-crack.example/full lottery-winner.example/prize weight-loss-miracle.example/pills buy-viagra-online.example/cheap
seo-backlinks-cheap.example/buy ad-tracker.example/pixel track-ads.example/click link-spam.example/farm click-here-win.example/prize bet-and-win.example/odds""".split()
ALLOWED = """www.city-library.example/books news.example/politics/article blog.gardening.example/2021/roses www.university.example/research
m.weather.example/forecast docs.software.example/guide/install museum.example/exhibitions www.daily-news.example/world
recipes.example/bread/sourdough shop.bookstore.example/novels forum.cycling.example/thread/81 www.hospital.example/departments
blog.travel-notes.example/italy school.example/calendar www.railway.example/timetable encyclopedia.example/wiki/history
theatre.example/tickets www.football-club.example/results m.radio.example/live science-journal.example/volume/12
charity.example/about www.town-hall.example/services music.example/albums/jazz photography.example/gallery""".split()

BUCKETS = 1 << 12
LENGTHS = (3, 4, 5)


def features(addresses: list[str]) -> np.ndarray:
    """Hashed character n-grams of each address, scaled to length one."""
    out = np.zeros((len(addresses), BUCKETS), np.float32)
    for row, address in zip(out, addresses):
        text = f"^{re.sub('[0-9]+', '0', address)}$".encode()
        for n in LENGTHS:
            for i in range(len(text) - n + 1):
                row[zlib.crc32(text[i:i + n]) % BUCKETS] += 1
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)


def fit_urls(blocked: list[str], allowed: list[str]) -> np.ndarray:
    """Weights of the regression from labelled addresses (host and path)."""
    return fit_logistic(features(blocked + allowed), np.repeat([1.0, 0.0], [len(blocked), len(allowed)]).astype(np.float32))


def host(url: Column) -> Column:
    """What stands after the first '://' up to '/', '?' or '#', with A-Z in lower case; '' where there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to '?' or '#'; '' where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], weights: np.ndarray, url: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """Add host, path, rule (null where none fits) and verdict ('allow' or 'block').

    Null urls and urls without '://' have an empty host and path; the model
    judges them like any other address.  Input columns of these names are
    replaced.
    """
    out = pages.withColumn("_url", F.col(url)).withColumn("host", host(F.col("_url"))).withColumn("path", path(F.col("_url"))).drop("_url")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):  # the longest comes last and so decides
        name, slash, below = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{name}") & F.col("path").startswith(slash + below)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)

    @F.pandas_udf("double")
    def blocked(address):
        import pandas as pd

        scores = [sigmoid(features(address[i:i + 1000].tolist()) @ weights[:-1] + weights[-1]) for i in range(0, len(address), 1000)]
        return pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    guess = F.when(blocked(F.concat("host", "path")) >= threshold, "block").otherwise("allow")
    return out.withColumn("rule", rule).withColumn("verdict", F.coalesce(verdict, guess))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the pages' addresses may enter a corpus, and the rule that says so."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, RULES, fit_urls(BLOCKED, ALLOWED)).select("page_id", "host", "path", "rule", "verdict")
