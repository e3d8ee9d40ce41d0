"""Allow and block rules for URLs, found by hashed host and path expressions.

A URL is expanded into every host suffix combined with every path prefix that
ends in a slash.  Expressions meet the rules in an equi-join on a short hash
prefix; the full digest, the rest of the rule's path and the precedence of
the rules are checked on what meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.sources.files import read_source

DEFAULT_VERDICT = "allow"
HASH_PREFIX_DIGITS = 8
# Host, path and verdict of the rules for the crawl.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _fold(host: Column | str) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return _fold(host), path


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path).cast("binary"), 256)


def _hashed(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", _digest(F.col("key_host"), F.col("key_path"))).withColumn(
        "short", F.substring("digest", 1, HASH_PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` per row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains if the URL's path starts with the rule's path.  The
    longest fitting rule decides, then the one with the longer host, then
    ``block``.  Without a rule the verdict is ``allow``.  Null URLs have an
    empty host and path; rules with a null are ignored; keys may be null or
    repeat.
    """
    host, path = url_parts(F.col(url))
    pages = pages.select(F.col(key).alias("page_id"), host.alias("host"), path.alias("path"))
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        _fold("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        _fold("host").alias("key_host"), F.regexp_extract("path", r"(?s)^.*/", 0).alias("key_path"))
    # Deeper expressions than any rule has cannot meet one.
    deepest = rules.agg(F.max(F.size(F.split("key_host", r"\."))), F.max(F.size(F.split("key_path", "/")))).first()
    most_labels, most_folders = (F.lit(n or 1) for n in deepest)

    labels, folders = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), most_labels)),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.sequence(F.lit(1), F.least(F.size(folders), most_folders)),
                           lambda n: F.when(n == 1, F.lit("")).otherwise(
                               F.concat(F.array_join(F.slice(folders, 1, n - 1), "/"), F.lit("/"))))
    # Equal URLs are judged once.
    targets = pages.select("host", "path").distinct()
    expressions = (targets.withColumn("key_host", F.explode(suffixes))
                          .withColumn("key_path", F.explode(prefixes)))
    fitting = (_hashed(expressions).select("host", "path", "short", "digest")
               .join(_hashed(rules).withColumnRenamed("digest", "rule_digest"), "short")
               .where(F.col("digest") == F.col("rule_digest")).where(F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    best = (fitting.groupBy("host", "path")
                   .agg(F.max(F.struct(F.length(rule), F.length("rule_host"), F.col("rule_verdict") == "block",
                                       rule.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best")))
    return (pages.join(best, ["host", "path"], "left")
                 .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")))


def crawl_url_verdicts(spark, sf_dir: str) -> DataFrame:
    """The crawl's rules applied to every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_source(spark, sf_dir, "pages"), rules)
