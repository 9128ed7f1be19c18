"""URL filtering by pattern rules that are looked up by their rarest token.

A rule is a regular expression over ``host + path`` together with the letter-and-digit tokens
that any URL it fits must hold. Each rule is filed under the one of its tokens that the fewest
URLs have; a URL's tokens fetch the rules filed under them, and only those expressions run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
BROADCAST_RULES = 50_000  # beyond so many rules, Spark joins them without a broadcast


@dataclass(frozen=True)
class UrlRule:
    """``tokens`` are whole runs of ASCII letters and digits that every fitting URL holds."""

    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    site: str | None = None  # what a rule for a site is called; such rules beat general ones


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains and all paths that begin alike, as ``host/path``."""
    host, slash, path = site.partition("/")
    whole = site if re.search(r"[^A-Za-z0-9]$", site) else re.sub("[A-Za-z0-9]+$", "", site)  # its last token may go on
    tokens = tuple(dict.fromkeys(re.findall("[A-Za-z0-9]+", whole)))
    return UrlRule(rf"^([^/]*\.)?\Q{host.lower()}{slash}{path}\E", verdict, tokens, site)


def word_rule(verdict: str, word: str) -> UrlRule:
    """A general rule for URLs with a lower-case word anywhere in host or path."""
    return UrlRule(rf"(^|[^A-Za-z0-9]){word}([^A-Za-z0-9]|$)", verdict, (word,))


SITE_RULES = (
    site_rule(ALLOW, "com/"),
    site_rule(BLOCK, "example.com/en/"),
    site_rule(ALLOW, "www.example.com/en/"),
    site_rule(BLOCK, "net/es/"),
    site_rule(BLOCK, "net/fr/"),
)
#: Words that mark sites made for link spam, gambling and adult content.
SPAM_WORDS = ("spam", "casino", "poker", "porn", "xxx", "viagra", "escort")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty if the URL is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), upper, lower), F.regexp_extract(url, parts, 2)


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = ALLOW, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on each page's URL, by the longest fitting site rule, else a general rule.

    Returns a row per input row: the id, host, path, rule (the deciding site rule's name or null),
    verdict and pattern (the deciding expression or null). Among general rules that fit, the
    earliest decides; where none fits, or the URL is null, empty or no URL, ``default`` holds.
    Repeated rows each get their row; ids may be null; other columns are not read.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    urls = urls.groupBy(id_col, "host", "path").agg(F.count("*").alias("copies"))
    # Every URL also has the empty token, under which rules without tokens are filed.
    words = F.array_union(F.array(F.lit("")), F.split(F.concat("host", "path"), "[^A-Za-z0-9]+"))
    tokens = urls.withColumn("token", F.explode(words))

    order = sorted(rules, key=lambda r: (r.site is not None, len(r.site or "")), reverse=True)
    rows = [(len(order) - k, r.site, r.verdict, r.pattern, list(r.tokens) or [""]) for k, r in enumerate(order)]
    table = pages.sparkSession.createDataFrame(rows, "rank int, rule string, verdict string, pattern string, tokens array<string>")
    sent = F.broadcast if len(rows) <= BROADCAST_RULES else lambda df: df
    literal = table.select("rank", "pattern", F.explode("tokens").alias("token"))
    counts = tokens.join(sent(literal.select("token").distinct()), "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token"))
    index = literal.join(counts, "token", "left").groupBy("rank", "pattern").agg(rarest.alias("token"))

    # The URLs are still partitioned by these keys: this grouping moves no rows.
    fitting = F.when(F.regexp_like(F.concat("host", "path"), F.col("pattern")), F.col("rank"))
    best = tokens.join(sent(index), "token", "left").groupBy(id_col, "host", "path", "copies").agg(F.max(fitting).alias("rank"))
    return (
        best.join(sent(table.drop("tokens")), "rank", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"), "pattern")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page: site rules first, then spam words."""
    rules = [*SITE_RULES, *(word_rule(BLOCK, word) for word in SPAM_WORDS)]
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


#: The hosts, paths and site rules of ``judged_pages`` (DuckDB dialect).
JUDGED_PAGES_SQL = r"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 1, 's'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 2, 's') AS path
    FROM pages
), rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
)
SELECT p.page_id, p.host, p.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
    max_by(r.verdict, length(r.host || r.path)) AS site_verdict
FROM parts p LEFT JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY ALL
"""
