"""Allow and block rules for URLs, applied as a sort-merge range join.

A host is written back to front (``en.example.net`` becomes ``net.example.en.``), so a rule's host
and all its subdomains form one interval of keys.  Such intervals nest or are disjoint.  Rules and
URLs are sorted together; the last interval border before a URL says which nested rules are open
there, and the longest of them whose path fits decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.session import checkpoint_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The rules applied to crawled pages: (host, path, verdict).
PAGE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rules_frame(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table of ``host``, ``path`` and ``verdict``."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def _borders(rules: DataFrame) -> DataFrame:
    """One row per interval border: ``key`` and the rules open from there on (``open``)."""
    hosts = (
        rules.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.collect_set(F.struct(F.coalesce("path", F.lit("")).alias("path"), "verdict")).alias("own"))
        .select("host", F.expr("transform(own, r -> struct(length(host) + length(r.path) as size, length(host) as host_size, concat(host, r.path) as rule, r.path as path, r.verdict as verdict))").alias("own"))
    )
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("suffix"))
    stacks = (
        above.join(hosts.select(F.col("host").alias("suffix"), "own"), "suffix")
        .groupBy("host")
        .agg(
            F.flatten(F.collect_list("own")).alias("inside"),
            F.flatten(F.collect_list(F.when(F.col("suffix") != F.col("host"), F.col("own")))).alias("outside"),
        )
    )
    start = _reversed_host(F.col("host"))
    # "/" is the character after ".", so it closes the interval of keys that start with the host.
    end = F.concat(F.expr("substring(k, 1, length(k) - 1)"), F.lit("/"))
    both = stacks.withColumn("k", start).select(
        F.explode(F.array(F.struct(F.col("k").alias("key"), F.col("inside").alias("open")), F.struct(end.alias("key"), F.col("outside").alias("open")))).alias("b")
    )
    # Where nested intervals end together, the outermost border, with the fewest open rules, holds.
    return both.select("b.*").groupBy("key").agg(F.min_by("open", F.size("open")).alias("open"))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per row of ``urls``: the id, ``host``, ``path``, the deciding ``rule`` (null if none fits) and ``verdict``.

    A rule fits its host and all subdomains when the path starts with the rule's path.  The longest
    rule wins; of equally long ones, that with the longer host, then the later text.  Null URLs and
    URLs without ``://`` have an empty host and path and get ``default``.  Repeated rows stay, and
    other columns of ``urls`` are ignored.  All rules of one host travel in one row.
    """
    checkpoint_root(urls.sparkSession)
    parsed = urls.select(F.col(id_col).alias("_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    parsed = parsed.select("*", _reversed_host(F.col("host")).alias("key"))
    borders = _borders(rules)
    events = parsed.withColumn("is_url", F.lit(True)).unionByName(borders.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
    # Sorting on the path and id too splits a host with many pages over several partitions.
    swept = (
        events.repartitionByRange("key", "is_url", "path", "_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    # The last border of each partition, carried on to later ones: one row per partition.
    last = swept.where(~F.col("is_url")).groupBy("part").agg(F.max_by("open", "key").alias("carried"))
    parts = swept.select("part").distinct().join(last, "part", "left")
    carry = parts.select("part", F.last("carried", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    here = F.last("open", ignorenulls=True).over(Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0))
    judged = swept.withColumn("here", here).where("is_url").join(F.broadcast(carry), "part")
    fitting = F.filter(F.coalesce("here", "carried"), lambda r: F.startswith(F.col("path"), r["path"]))
    return judged.withColumn("best", F.array_max(fitting)).select(
        F.col("_id").alias(id_col),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
