"""Allow and block rules for URLs, matched by digests of host and path expressions.

Each URL stands for a small set of expressions: suffixes of its host with
folder prefixes of its path, as long as the longest rule. Rules are indexed by the same expression, so
matching any number of rules is an equi-join on a short digest prefix. Hits
are confirmed on the full digest and on the rule's own path, and the most
specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.llm.columns import ascii_lower, or_empty

PREFIX_HEX = 8


def host_of(url: Column) -> Column:
    """Lower-cased text between the first '://' and the next '/', '?' or '#'; empty if there is none."""
    return ascii_lower(F.regexp_extract(or_empty(url), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """Text after the host up to '?' or '#'; empty if there is none."""
    return F.regexp_extract(or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _depths(host: Column, path: Column) -> list[Column]:
    """Labels of a host and folders of a path."""
    return [F.size(F.split(host, r"\.", -1)), F.size(F.split(_folder(path), "/", -1)) - 1]


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with all path prefixes of up to ``folders`` folders (none included).

    Longer ones can match no rule, and spelling them out would take the square of a URL's length.
    """
    parts = F.split(host, r"\.", -1)
    ends = F.slice(parts, F.greatest(F.lit(1), F.size(parts) - labels + 1), F.lit(labels))
    suffixes = F.transform(F.sequence(F.lit(1), F.size(ends)), lambda i: F.array_join(F.slice(ends, i, F.size(ends)), "."))
    names = F.split(_folder(path), "/", folders + 1)
    prefixes = F.transform(F.sequence(F.lit(1), F.size(names)),
                           lambda i: F.when(i == 1, F.lit("")).otherwise(
                               F.concat(F.array_join(F.slice(names, 1, i - 1), "/"), F.lit("/"))))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat_ws("\n", s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` (starting with '/') and ``verdict``. A
    rule covers its host and all subdomains where the URL's path starts with
    the rule's. The longest rule wins, then the longer host, then 'block'. Rows no rule covers
    get ``default`` and a NULL ``rule``. NULL URLs and text without '://' have an empty host and path
    and match nothing. Input columns named like a result column are replaced.
    """
    named = pages.withColumns({"host": host_of(F.col(f"`{url}`")), "path": path_of(F.col(f"`{url}`"))})
    named = named.drop("rule", "verdict")

    digests = lambda d, e: d.withColumn("digest", F.sha2(e, 256)).withColumn(
        "short", F.substring("digest", 1, PREFIX_HEX))
    listed = digests(rules.select(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"),
                                  "verdict").distinct(),
                     F.concat_ws("\n", "rule_host", _folder(F.col("rule_path"))))
    deepest = listed.select(*_depths(F.col("rule_host"), F.col("rule_path"))).toDF("labels", "folders").agg(
        F.max("labels").alias("labels"), F.max("folders").alias("folders")).first()
    places = named.where("host <> ''").select("host", "path").distinct()
    asked = digests(places.withColumn("expression", F.explode(F.array_distinct(
        _expressions(F.col("host"), F.col("path"), deepest["labels"] or 1, deepest["folders"] or 0)))), F.col("expression")).drop("expression")

    hits = (asked.alias("a").join(listed.alias("r"), "short")
            .where((F.col("a.digest") == F.col("r.digest")) & F.startswith("path", "rule_path")))
    text = F.concat("rule_host", "rule_path")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(
        F.length(text).alias("size"), F.length("rule_host").alias("host_size"), F.col("verdict"),
        text.alias("rule"))).alias("best")).select("host", "path", "best.rule", "best.verdict")
    return (named.join(best, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
