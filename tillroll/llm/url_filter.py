"""URL filtering with rules that are found by their rarest word.

A rule list may hold many thousands of patterns, and trying each on each URL is
slow. Every rule therefore names words that any matching URL must contain. The
one that is rarest among the URLs at hand becomes its index word. The words of a
URL then fetch the few rules that can match, and only those run their regular
expression.

Two kinds of rules exist. A site rule covers a host with all its subdomains and
a path prefix; the longest that fits decides. Where none does, any pattern rule
that matches blocks the URL, and all others are allowed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_COLUMNS = ("rule", "site", "pattern", "size", "verdict", "words")


@dataclass(frozen=True)
class SiteRule:
    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PatternRule:
    """Blocks URLs that match ``pattern`` in lower case and contain ``words`` as whole words."""

    pattern: str
    words: tuple[str, ...]


SITE_RULES = (SiteRule("allow", "org", "/"), SiteRule("block", "example.org", "/es/"),
              SiteRule("block", "example.org", "/en/1"), SiteRule("allow", "com", "/fr/"),
              SiteRule("block", "com", "/de/"))

# Words that alone tell a page without text worth keeping.
SINGLE_WORDS = ("casino", "porn", "xxx", "login", "signin", "checkout", "cart")

# Words that only tell in a row: any of the first group, then any of the next, and so on.
PHRASES = (
    # adult
    (("adult", "sex"), ("x", "cam", "cams", "chat", "dating", "movies", "pics", "shop", "toys", "tube", "video", "videos")),
    (("hot", "naked", "nude", "sexy"), ("babes", "cams", "celebs", "girls", "milfs", "pics", "wives")),
    (("free", "live"), ("cams", "escorts", "nudes", "sex")),
    # betting
    (("bonus", "free", "live", "mobile", "online", "sports", "sure"),
     ("bet", "bets", "betting", "blackjack", "bookmaker", "bookmakers", "gambling", "poker", "roulette", "slots", "spins")),
    (("no",), ("deposit",), ("bonus", "bets", "spins")),
    # pharmacy
    (("buy", "cheap", "discount", "generic", "online", "order"),
     ("cialis", "levitra", "meds", "pharmacy", "pills", "steroids", "tramadol", "valium", "viagra", "xanax")),
    (("diet", "slimming", "enhancement"), ("pills",)),
    (("no", "without"), ("prescription",), ("meds", "needed", "pharmacy", "pills", "required")),
    # spam
    (("backlink", "click", "content", "link", "seo", "spam"), ("farm", "farms", "spam")),
    (("buy", "cheap", "free"), ("backlinks", "followers", "likes", "replicas", "traffic")),
    (("instant", "payday", "quick"), ("cash", "loan", "loans")),
    (("earn", "make"), ("easy", "fast", "quick"), ("cash", "money")),
    (("earn", "make"), ("cash", "money"), ("fast", "now", "online")),
)


def phrase_rule(words: tuple[str, ...]) -> PatternRule:
    """Blocks URLs with these words in a row, whatever signs part them."""
    return PatternRule(rf"(?<![a-z0-9]){'[^a-z0-9]+'.join(words)}(?![a-z0-9])", words)


PATTERN_RULES = tuple(phrase_rule(words) for words in (
    *((word,) for word in SINGLE_WORDS), *(words for groups in PHRASES for words in product(*groups))))


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _rule_rows(sites: tuple[SiteRule, ...], patterns: tuple[PatternRule, ...]) -> list[tuple]:
    rows = []
    for rule in sites:
        # a prefix may end inside a word of the URL, so its last word counts only if it is closed
        closed = re.sub("[A-Za-z0-9]+$", "", rule.path)
        rows.append((rule.host + rule.path, True, rf"^(?:[^/]*\.)?{re.escape(rule.host)}{re.escape(rule.path)}",
                     len(rule.host) + len(rule.path), rule.verdict, _words(rule.host) + _words(closed)))
    return rows + [(x.pattern, False, x.pattern, 0, "block", list(x.words)) for x in patterns]


def filtered_urls(pages: DataFrame, sites: tuple[SiteRule, ...] = SITE_RULES,
                  patterns: tuple[PatternRule, ...] = PATTERN_RULES) -> DataFrame:
    """One row per row of ``pages``: page_id, url, host, path, rule (that decided, a site rule) and verdict.

    The host is lowered for A-Z. A NULL url, or one without ``://``, has neither
    host nor path, and only pattern rules can block it. Other columns are ignored.
    """
    spark = pages.sparkSession
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    urls = pages.select("url").distinct().select(
        "url", F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))
    words = urls.select("*", F.explode_outer(F.array_distinct(
        F.regexp_extract_all(F.lower("url"), F.lit("([a-z0-9]+)")))).alias("word"))

    rows = [F.struct(*(F.lit(value).alias(name) for name, value in zip(RULE_COLUMNS, row, strict=True)))
            for row in _rule_rows(sites, patterns)]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    used = rules.select("rule", F.explode("words").alias("word"))
    common = (words.join(F.broadcast(used.select("word").distinct()), "word", "left_semi")  # a rule list is short
              .groupBy("word").count())
    index = (used.join(common, "word", "left").groupBy("rule")
             .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
             .join(rules.drop("words"), "rule"))

    target = F.when(F.col("site"), F.concat("host", "path")).otherwise(F.lower("url"))
    best = F.max(F.when(F.col("matches"), F.struct("site", "size", "rule", "verdict"))).alias("best")
    judged = (words.join(index, "word", "left").withColumn("matches", F.rlike(target, F.col("pattern")))
              .groupBy("url").agg(F.first("host").alias("host"), F.first("path").alias("path"), best))
    return (pages.select("page_id", F.col("url").alias("_url"))
            .join(judged, F.col("_url").eqNullSafe(F.col("url")))
            .select("page_id", "url", "host", "path", F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))


def url_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return filtered_urls(spark.read.parquet(f"{sf_dir}/pages.parquet")).drop("url")
