"""Allowing or blocking URLs by stated rules, and by templates of paths where no rule fits.

Per host the path segments form a tree.  A segment value that few of the host's
URLs share at its place becomes a wildcard, unless its share of bad URLs differs
from its siblings', so pages of one kind fall under one template.  Templates that differ only in fixed words, and whose share of bad URLs
could be the same by chance, are counted together.  A template is blocked when
its smoothed share of URLs labelled bad reaches a half.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table

# Words that label a URL as bad when one stands alone in its host or path.
BAD_WORDS = (
    "ad", "ads", "adserver", "adult", "bet", "bets", "betting", "bingo", "casino", "escort", "gambling", "jackpot", "malware",
    "nude", "phishing", "pill", "pills", "poker", "popups", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx",
)

LITERAL_SHARE = 0.05
LITERAL_HOST_SHARE = 0.001


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(F.col(url), r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host, path = (F.coalesce(F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return _lower(host), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain of it and starts the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def path_templates(pages: DataFrame, bad: Column) -> DataFrame:
    """``pages`` (host, path and more) with ``template``, its path with variable segments as wildcards, and ``shape``.

    ``shape`` is the path with every segment reduced to its kind.  A segment stays
    literal when two URLs and at least a twentieth of those with segments of the same
    kinds before it have it, and a thousandth of the host's URLs.  A rarer one does, too,
    when its share of ``bad`` URLs is further from that of its siblings than chance
    explains; one URL alone never is.
    """
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    kinds = F.transform("_parts", lambda s: F.regexp_replace(F.regexp_replace(s, r"[0-9]+", "0"), r"\p{L}+", "a"))
    keys = F.transform("_parts", lambda s, i: F.concat_ws("/", F.xxhash64(F.slice("_kinds", F.lit(1), i)).cast("string"), s))
    cut = pages.withColumn("_parts", parts).withColumn("_kinds", kinds).withColumn("_keys", keys)
    counts = (
        cut.select("host", bad.cast("long").alias("bad"), F.posexplode("_keys").alias("at", "key"))
        .groupBy("host", "at", "key")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("bad").alias("bad"))
        .withColumn("above", F.regexp_extract("key", "^(.*/)?", 0))
    )
    totals = counts.groupBy("host", "at", "above").agg(F.sum("count").alias("total"), F.sum("bad").alias("total_bad"))
    hosts = counts.where("at = 0").groupBy("host").agg(F.sum("count").alias("all"))
    least = F.greatest(F.lit(2), LITERAL_SHARE * F.col("total"), LITERAL_HOST_SHARE * F.col("all"))
    rate = (F.col("total_bad") - F.col("bad") + 1) / (F.col("total") - F.col("count") + 2)  # of the siblings
    differs = F.abs(F.col("bad") - F.col("count") * rate) > 3 * F.sqrt(F.col("count") * rate * (1 - rate)) + 1
    kept = counts.join(totals, ["host", "at", "above"]).join(hosts, "host").where((F.col("count") >= least) | differs)
    literals = kept.groupBy("host").agg(F.collect_set("key").alias("_literal"))
    fixed_part = F.zip_with("_parts", "_keys", lambda s, key: F.when(F.array_contains("_literal", key), s).otherwise("*"))
    return (
        cut.join(literals, "host", "left")
        .withColumn("_literal", F.coalesce("_literal", F.array().cast("array<string>")))
        .withColumn("template", F.array_join(fixed_part, "/"))
        .withColumn("shape", F.array_join("_kinds", "/"))
        .drop("_parts", "_kinds", "_keys", "_literal")
    )


def template_verdicts(pages: DataFrame, bad: Column, expected: float = 0.1) -> DataFrame:
    """One row per host and template: its share of URLs labelled ``bad``, smoothed by one more URL with the ``expected`` share."""
    counted = pages.groupBy("host", "shape", "template").agg(F.count(F.lit(1)).alias("n"), F.sum(bad.cast("double")).alias("bad"))
    pooled = counted.groupBy("host", "shape").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    rate = (F.col("all_bad") + 1) / (F.col("all_n") + 2)
    alike = F.abs(F.col("bad") - F.col("n") * rate) <= 2 * F.sqrt(F.col("n") * rate * (1 - rate)) + 0.5
    n, n_bad = F.when(alike, F.col("all_n")).otherwise(F.col("n")), F.when(alike, F.col("all_bad")).otherwise(F.col("bad"))
    return counted.join(pooled, ["host", "shape"]).select("host", "shape", "template", ((n_bad + expected) / (n + 1)).alias("purity"))


def judge_urls(pages: DataFrame, rules: dict[str, str], bad_words: tuple[str, ...] = BAD_WORDS) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) for every row.

    ``rules`` maps ``host/path`` to a verdict; the longest fitting one decides, and
    its template's purity where none fits.  A null URL or one without ``://`` has
    an empty host and path; it is judged like any other.
    """
    host, path = split_url("url")
    split = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    words = F.split(F.concat_ws("/", "host", _lower(F.col("path"))), "[^a-z]+")
    marked = path_templates(split.withColumn("_bad", F.arrays_overlap(words, F.array(*map(F.lit, bad_words)))), F.col("_bad"))
    judged = marked.join(template_verdicts(marked, F.col("_bad")), ["host", "shape", "template"], "left")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = reduce(lambda rest, r: F.when(F.col("rule") == r, rules[r]).otherwise(rest), rules, F.lit(None).cast("string"))
    by_template = F.when(F.col("purity") >= 0.5, "block").otherwise("allow")
    return judged.withColumn("rule", rule).select(
        F.col("page_id").cast("long").alias("page_id"), "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"), "template", "purity"
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by four domain rules and, beyond them, by its path template."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return judge_urls(read_table(spark, folder, "pages"), rules)
