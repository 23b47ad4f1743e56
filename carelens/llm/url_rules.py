"""Judges URLs by a list of rules and, where none fits, by rules mined from the URLs that the list decides.

A listed rule blocks or allows a host with its subdomains, below a path. The URLs
that it decides are labelled examples. FP-growth finds the combinations of URL
tokens that are frequent among them, and a combination becomes a rule if nearly
all examples that have it share one verdict. Mined rules are looked up by an
inverted index: each is filed under one of its tokens, found by the URLs with that
token, and applies if they have all of its other tokens too.

All tokens of a URL count. As FP-growth lists every part of a frequent combination,
long URLs are first freed of what can't change a verdict: a token whose examples all
share one verdict is a rule by itself, and tokens that have the very same examples
are mined as one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
#: Share of the examples that a mined combination must occur in, and of these that must agree.
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.002, 0.9


@dataclass(frozen=True)
class ListedRule:
    """A verdict on a host and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def _after_scheme(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty for a null url or none with ``://``."""
    return F.translate(_after_scheme(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path with its first slash, without query and fragment; may be empty."""
    return _after_scheme(url, 2)


def listed_rule(host: Column, path: Column, rules: list[ListedRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in longest_first
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(url: Column) -> Column:
    """The distinct words of host and path and the names in the query, each marked with its part.

    Words with a digit are left out: they number pages and say nothing on others.
    """
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    parts = {
        "host:": F.split(url_host(url), r"[.\-:]"),
        "path:": F.split(F.lower(url_path(url)), r"[^\p{L}\p{N}]+"),
        "query:": F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1)),
    }

    def marked(mark: str, words: Column) -> Column:
        return F.transform(F.filter(words, lambda w: (w != "") & ~w.rlike(r"\p{N}")), lambda w: F.concat(F.lit(mark), w))

    return F.array_distinct(F.concat(*(marked(mark, words) for mark, words in parts.items())))


def frequent_tokens(examples: DataFrame, least_support: float = LEAST_SUPPORT) -> DataFrame:
    """(token, stands_for, only_verdict, support) for each token that enough of the examples (tokens, verdict) have.

    Tokens that have the very same examples share ``stands_for``, one of them.
    ``only_verdict`` is null if the examples differ. There are at most as many
    rows as a URL has tokens on average, divided by ``least_support``.
    """
    least = math.ceil(least_support * examples.count())
    # Equal sums of hashes over its examples mean that a token has the same ones.
    example = F.xxhash64("tokens").cast("decimal(20,0)").alias("example")
    frequent = (
        examples.select(F.explode("tokens").alias("token"), "verdict", example)
        .groupBy("token")
        .agg(
            F.count(F.lit(1)).alias("support"),
            F.sum("example").alias("examples"),
            F.when(F.min("verdict") == F.max("verdict"), F.min("verdict")).alias("only_verdict"),
        )
        .where(F.col("support") >= least)
    )
    stands_for = F.min("token").over(Window.partitionBy("support", "examples"))
    return frequent.select("token", stands_for.alias("stands_for"), "only_verdict", "support")


def mine_deciding_rules(
    examples: DataFrame, frequent: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE
) -> DataFrame:
    """The rules of :func:`mine_rules` that can decide on a URL, over the tokens that stand for others.

    A combination with a token of one verdict only never beats that token alone.
    """
    alone = frequent.where("only_verdict is not null and token = stands_for").select(
        F.array("token").alias("tokens"), F.col("only_verdict").alias("verdict"), F.lit(1.0).alias("confidence"), "support"
    )
    open_tokens = frequent.where("only_verdict is null").select("token", "stands_for")
    reduced = (
        examples.select(F.monotonically_increasing_id().alias("example"), "verdict", "tokens")
        .select("example", "verdict", F.explode_outer("tokens").alias("token"))
        .join(F.broadcast(open_tokens), "token", "left")
        .groupBy("example", "verdict")
        .agg(F.collect_set("stands_for").alias("tokens"))
    )
    return alone.unionByName(mine_rules(reduced, least_support, least_confidence))


def mine_rules(
    examples: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE
) -> DataFrame:
    """Rules (tokens, verdict, confidence, support) from examples (tokens, verdict).

    Of a combination and a smaller one inside it with no less confidence, only
    the smaller one would ever be needed; both are kept, as they agree.
    """
    marked = examples.select(
        F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items")
    )
    frequent = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=1.0).fit(marked).freqItemsets
    is_verdict = lambda item: item.startswith("verdict:")
    split = frequent.select(
        F.array_sort(F.filter("items", lambda i: ~is_verdict(i))).alias("tokens"),
        F.substring_index(F.get(F.filter("items", is_verdict), F.lit(0)), ":", -1).alias("verdict"),
        "freq",
    ).where(F.size("tokens") > 0)
    have = split.where("verdict is null").select("tokens", F.col("freq").alias("having"))
    confidence = F.col("freq") / F.col("having")
    return (
        split.where("verdict is not null")
        .join(have, "tokens")
        .select("tokens", "verdict", confidence.alias("confidence"), F.col("freq").alias("support"))
        .where(F.col("confidence") >= least_confidence)
    )


def match_rules(token_sets: DataFrame, frequent: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, verdict) for each distinct token set that a rule applies to.

    The rule with most confidence decides, then most support, then ``block``. A rule
    is filed under its first token by spelling, which every URL that it fits has.
    """
    index = rules.select(F.get("tokens", F.lit(0)).alias("token"), F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    known = (
        token_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(F.broadcast(frequent.select("token", "stands_for")), "token")
        .groupBy("tokens")
        .agg(F.collect_set("stands_for").alias("known"))
    )
    found = known.select("tokens", "known", F.explode("known").alias("token")).join(index, "token")
    fitting = found.where(F.size(F.array_except("needed", "known")) == 0)
    best = F.max(F.struct("confidence", "support", "verdict")).alias("best")
    return fitting.groupBy("tokens").agg(best).select("tokens", F.col("best.verdict").alias("mined_verdict"))


def judge_urls(
    rows: DataFrame,
    rules: list[ListedRule],
    url: str = "url",
    least_support: float = LEAST_SUPPORT,
    least_confidence: float = LEAST_CONFIDENCE,
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names are replaced.

    ``rule`` is the listed rule that decides, null if a mined rule does or none fits;
    what no rule fits is allowed, null and malformed urls too. Repeated rows stay.
    """
    given = rows.drop("host", "path", "rule", "verdict")
    address = F.col(url)
    listed = listed_rule(url_host(address), url_path(address), rules)
    judged = given.select(
        *given.columns,
        url_host(address).alias("host"),
        url_path(address).alias("path"),
        listed.alias("__listed"),
        url_tokens(address).alias("__tokens"),
    )
    known = F.col("__listed").isNotNull()
    examples = judged.where(known).select(F.col("__tokens").alias("tokens"), "__listed.verdict")
    unknown = judged.where(~known).select(F.col("__tokens").alias("tokens")).distinct()
    frequent = frequent_tokens(examples, least_support)
    mined = match_rules(unknown, frequent, mine_deciding_rules(examples, frequent, least_support, least_confidence))
    # Rows with a listed verdict look for no partner and stay spread.
    sought = F.when(~known, F.col("__tokens"))
    return judged.join(mined, sought == mined["tokens"], "left").select(
        *given.columns,
        "host",
        "path",
        F.col("__listed.rule").alias("rule"),
        F.coalesce("__listed.verdict", "mined_verdict", F.lit(ALLOW)).alias("verdict"),
    )
