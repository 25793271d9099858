"""Judge URLs by many pattern rules, with DataFrame functions only.

A rule can only match a URL that has the rule's literal tokens. Each rule is
filed under the one of them that is rarest among the URLs. A URL's tokens
fetch the rules filed under them, and only those run their regular expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glosswork.session import materialize


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose host and path, joined, match ``pattern``.

    Every match contains all ``tokens``: runs of letters or digits in small
    letters, bounded by other characters. Rules named by site and path prefix
    go before pattern rules, and longer names before shorter ones.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    prefix: bool = False


def prefix_rule(name: str, verdict: str) -> UrlRule:
    """A rule for a host, its subdomains and a path prefix, such as ``example.org/es/``."""
    host, slash, path = name.partition("/")
    whole = path.split("/")[:-1]
    tokens = [t for part in (*host.split("."), *whole) for t in _literal_tokens(part)]
    return UrlRule(name, verdict, r"^(?:[^/]*\.)?" + _literal(host + slash + path), tuple(tokens), True)


def _literal(text: str) -> str:
    return "".join(c if c.isalnum() or c in "/-_" else "\\" + c for c in text)


def _literal_tokens(text: str) -> list[str]:
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()


def word_rule(*words: str) -> UrlRule:
    """Block hosts or paths in which the words follow each other, with one other character between them."""
    return UrlRule("-".join(words), "block", r"(?i)(?:^|[^a-z0-9])" + "[^a-z0-9]".join(words) + r"(?:$|[^a-z0-9])", words)


#: Sites of the usual spam trades.
SPAM_RULES = tuple(word_rule(*w.split()) for w in (
    "casino win", "online casino", "casino bonus", "free bets", "sports bets", "free spins", "cheap pills",
    "buy pills", "buy viagra", "cheap viagra", "cheap meds", "payday loans", "fast loans", "adult cams", "free porn",
    "xxx videos", "hot singles", "replica watches", "free followers", "crypto doubler", "miracle diet"))


def host_of(url: Column) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in small letters; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


RULE_SCHEMA = "rule_no long, rule string, verdict string, pattern string, tokens array<string>, by_prefix boolean"


def rule_table(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    """A few rules as a table; of two that fit equally well, the first one decides."""
    return spark.createDataFrame([(i, r.name, r.verdict, r.pattern, list(r.tokens), r.prefix) for i, r in enumerate(rules)],
                                 RULE_SCHEMA)


def site_rule_table(listed: DataFrame) -> DataFrame:
    """Rules for sites and path prefixes from a list of any length, with columns ``rule`` and ``verdict``.

    Each is what :func:`prefix_rule` makes of it. Rows with a null are left out, and if a
    rule is listed with both verdicts, it blocks. The result can be joined by
    ``unionByName`` with that of :func:`rule_table`.
    """
    rules = listed.where("rule IS NOT NULL AND verdict IS NOT NULL").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    pattern = F.concat(F.lit(r"^(?:[^/]*\.)?"), F.regexp_replace("rule", r"([^\p{L}\p{N}/_-])", r"\\$1"))
    whole = F.lower(F.regexp_replace("rule", "/[^/]*$", ""))
    return rules.select(F.lit(0).cast("long").alias("rule_no"), "rule", "verdict", pattern.alias("pattern"),
                        F.array_remove(F.split(whole, "[^a-z0-9]+"), "").alias("tokens"), F.lit(True).alias("by_prefix"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] | DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge each URL: the best matching rule decides, and without one the URL is allowed.

    ``rules`` may be a table of any size, see :func:`site_rule_table`.
    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``,
    ``by_prefix`` (whether a site rule decided) and ``verdict``. Null URLs and
    those without ``://`` have an empty host and path and are allowed. Equal
    URLs are judged once. Columns other than key and url are not looked at.
    """
    table = rules if isinstance(rules, DataFrame) else rule_table(pages.sparkSession, rules)
    rows = pages.select(F.col(key).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    site = F.concat("host", "path")
    places = materialize(rows.select(site.alias("site")).distinct(), "sites")
    found = places.select("site", F.explode(F.array_distinct(F.split(F.lower("site"), "[^a-z0-9]+"))).alias("token"))
    literal = table.withColumn("token", F.explode("tokens")).drop("tokens")
    counts = found.join(literal.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    filed = (literal.join(counts, "token", "left").groupBy("rule_no", "rule", "verdict", "pattern", "by_prefix")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
    matching = found.join(filed, "token").where("regexp_like(site, pattern)")
    rank = F.struct("by_prefix", F.length("rule"), -F.col("rule_no"), "rule")
    best = matching.groupBy("site").agg(F.max_by(F.struct("rule", "verdict", "by_prefix"), rank).alias("best"))
    judged = rows.withColumn("site", site).join(best, "site", "left")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.by_prefix", F.lit(False)).alias("by_prefix"),
                         F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
