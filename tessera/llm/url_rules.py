"""Allow and block rules for URLs, looked up by their rarest word.

Running every rule on every URL takes rules times URLs regular expressions.  Here
each rule is filed under one word that any matching URL must hold, the one that the
fewest URLs have.  The words of a URL fetch the rules filed under them, and only
those run their regular expression.  A rule without such a word is filed under the
empty word, which every URL has.

Two kinds of rule share the index.  A site rule names a host, which stands for its
subdomains too, and the start of a path; the longest that fits decides.  Where none
fits, patterns decide: ``*`` is any run of characters, and ``^`` is one character
that is no letter or digit, or the end.  Everything runs on built-in functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import broadcast_if_small
from tessera.session import shared_dir

ALLOW, BLOCK = "allow", "block"

#: Patterns of pages that are of no use as training text: spam, shops' and users' own pages.
UNWANTED = ["^spam^", "^pills^", "^casino^", "^viagra^", "^porn^", "^xxx^", "^torrent^",
            "/login^", "/signup^", "/checkout^", "/cart^", "/wp-admin/*"]


def _lower(text: Column) -> Column:
    """A to Z in lower case, all else unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address() -> Column:
    """Host and path after a dot, so that a dot stands before every part of the host."""
    return F.concat(F.lit("."), "host", "path")


def _quoted(text: Column) -> Column:
    """A regular expression for exactly this text."""
    return F.regexp_replace(text, r"([\p{Punct}\s])", r"\\$1")


def _rules(sites: DataFrame, patterns: DataFrame) -> DataFrame:
    """Both kinds of rule: name, verdict, weight, regular expression, and words any match holds."""
    host, path = F.concat(F.lit("."), _lower(F.col("host"))), F.col("path")
    whole = path == ""
    site = sites.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("name"), "verdict",
        (F.length("host") + F.length("path")).alias("weight"),
        F.concat(F.lit("^[^/]*"), _quoted(F.concat(host, path)),
                 F.when(whole, F.lit("(?:/|$)")).otherwise(F.lit(""))).alias("expression"),
        F.concat(host, F.when(whole, F.lit("/")).otherwise(path)).alias("literal"))
    expression = F.replace(F.replace(_quoted(F.col("pattern")), F.lit(r"\*"), F.lit(".*")),
                           F.lit(r"\^"), F.lit("(?:[^A-Za-z0-9]|$)"))
    pattern = patterns.where("pattern is not null").select(
        F.col("pattern").alias("name"), "verdict", F.lit(-1).alias("weight"),
        F.concat(F.lit("(?s)"), expression).alias("expression"), F.col("pattern").alias("literal"))
    # a word is sure to stand in a match as a whole if the rule itself ends it on both sides
    words = F.regexp_extract_all("literal", F.lit("(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"), F.lit(0))
    return (site.union(pattern).groupBy("name", "weight", "expression", "literal")
            .agg(F.max("verdict").alias("verdict")).withColumn("words", F.array_distinct(words)))


def _filed(rules: DataFrame, words: DataFrame) -> DataFrame:
    """Each rule under the one of its words that the fewest URLs hold."""
    entries = rules.select("name", "weight", "verdict", "expression", F.explode_outer("words").alias("word"))
    asked = broadcast_if_small(entries.select("word").distinct())
    held = words.join(asked, "word", "left_semi").groupBy("word").agg(F.count("*").alias("urls"))
    rarity = F.struct(F.coalesce("urls", F.lit(0)), "word")
    return (entries.join(held, "word", "left").groupBy("name", "weight", "verdict", "expression")
            .agg(F.min_by("word", rarity).alias("word")).withColumn("word", F.coalesce("word", F.lit(""))))


def judge_urls(pages: DataFrame, sites: DataFrame, patterns: DataFrame,
               otherwise: str = ALLOW) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``.

    ``sites`` has the columns ``host``, ``path`` and ``verdict``, and ``patterns`` has
    ``pattern`` and ``verdict``; rules with a null are left out.  The result has a row per
    row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the site rule that
    decided, host and path in a row), ``pattern`` (the pattern that decided where no site
    rule fits) and ``verdict``, which is ``otherwise`` where nothing fits.  Among rules of
    equal length, ``block`` wins.

    A URL that is null or has no ``://`` has an empty host and path.  Repeated rows and null
    ids stay as they are, other columns of ``pages`` are left out, and an empty table gives
    no rows.
    """
    shared_dir(pages.sparkSession)
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # an address is judged once however many pages have it
    addresses = split.select("host", "path").distinct()
    words = F.array_distinct(F.split(_address(), "[^A-Za-z0-9]+"))
    words = addresses.select("host", "path", F.explode(words).alias("word"))
    rules = broadcast_if_small(_filed(_rules(sites, patterns), words).checkpoint())
    fits = words.join(rules, "word").where(F.regexp_like(_address(), F.col("expression")))
    decided = fits.groupBy("host", "path").agg(
        F.max(F.struct("weight", "verdict", "name")).alias("best"))
    by_site = F.col("best.weight") >= 0
    return split.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(by_site, F.col("best.name")).alias("rule"),
        F.when(~by_site, F.col("best.name")).alias("pattern"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
