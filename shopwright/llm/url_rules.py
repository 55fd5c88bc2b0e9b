"""Allow and block rules for URLs.

A rule names a host and the start of a path. It fits the host itself and all its
subdomains, where the URL's path starts with the rule's; the longest fitting rule decides.

Each URL has only a few places where a rule can be listed: one for each suffix of its host
joined with each folder of its path. These keys are tested against a blocked Bloom filter
of the listed rules (all bits of a key lie in one 64-bit word), and only possible hits go
on to an exact hash join, which also removes the filter's false positives. Everything runs
as SQL expressions, and each distinct URL is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm.listed_keys import possibly_listed

#: Rules of the crawl: host, path, verdict.
CRAWL_RULES_SQL = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""

#: The same verdicts by comparing every page with every rule.
PAGE_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), split AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
), fitting AS (
  SELECT s.*, r.*, row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC NULLS LAST) AS place
  FROM split s LEFT JOIN rules r
    ON (s.host = rule_host OR ends_with(s.host, '.' || rule_host)) AND starts_with(s.path, rule_path)
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict FROM fitting WHERE place = 1
"""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def folder_of(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """The pages with ``host, path, rule, verdict``; columns of these names are replaced.

    ``rules`` has ``host`` (lower case), ``path`` (empty or starting with a slash) and
    ``verdict``. The longest host and path together win, then the longer host, then the
    later verdict in the alphabet. Pages that no rule fits have a null ``rule`` and the
    ``default`` verdict, as have null URLs and texts without ``://``, whose host and path are
    empty. Rules with a null host, path or verdict never fit. Repeated pages keep one row each.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    listed = rules.select(
        F.concat("host", folder_of(F.col("path"))).alias("key"), F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    sizes = rules.agg(
        F.count(F.lit(1)), F.max(F.size(F.split("host", r"\."))), F.max(F.length("path") - F.length(F.replace("path", F.lit("/"))))
    ).first()
    count, labels, folders = (int(x or 0) for x in sizes)
    url = F.col(url_column)
    pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})

    sites = pages.select("host", "path").where(F.col("host") != "").distinct()
    hosts = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, labels + 1)))) if labels else F.array(F.lit(""))
    stems = [F.substring_index("path", "/", n) for n in range(1, folders + 1)]
    paths = F.array_distinct(F.array(F.lit(""), *(F.when(F.startswith("path", F.concat(s, F.lit("/"))), F.concat(s, F.lit("/"))).otherwise("") for s in stems)))
    keys = sites.select("host", "path", F.explode(hosts).alias("site")).select("host", "path", "site", F.explode(paths).alias("stem"))
    keys = keys.select("host", "path", F.concat("site", "stem").alias("key"))

    possible = possibly_listed(keys, listed, count)
    fitting = possible.join(listed, "key").where(F.startswith("path", F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    decided = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule).alias("size"), F.length("rule_host").alias("host_size"), F.col("rule_verdict").alias("verdict"), rule.alias("rule"))).alias("best")
    )
    kept = [c for c in pages.columns if c not in ("rule", "verdict")]
    return pages.select(*kept).join(decided, ["host", "path"], "left").select(
        *kept, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def run_judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """The crawl's rules applied to every page: host, path, deciding rule and verdict."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.sql(CRAWL_RULES_SQL)).select("page_id", "host", "path", "rule", "verdict")
