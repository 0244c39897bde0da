"""URL filters: given rules, and rules mined from the urls that they decide.

A given rule is a host and a path with a verdict.  It fits its host and all
subdomains where the url's path starts with the rule's; the longest fitting
rule wins.  Urls without one are judged by association rules: FP-growth mines
combinations of host and path tokens that go with a verdict among the decided
urls, and rules below a support or confidence are pruned.  An inverted index
from token to rules finds, for every distinct token set, the rules whose
tokens are all present; the most confident one decides.

Urls that no rule fits get the default verdict.  A null url, or one without
``://``, has an empty host and path and no tokens.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.joins import narrow_side

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_VERDICT = "verdict="


class Rule(NamedTuple):
    """``where`` is a host and a path, like ``example.com/en/``."""

    where: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path, both without query and fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``(length, rule, verdict)``, or null."""
    fits = []
    for rule in rules:
        at = rule.where.index("/")
        domain, start = rule.where[:at], rule.where[at:]
        fit = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        fits.append(F.when(fit, F.struct(F.lit(len(rule.where)).alias("length"), F.lit(rule.where).alias("rule"),
                                         F.lit(rule.verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path words; numbers are left out."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    steps = F.transform(F.split(path, r"[^\p{L}]+"), lambda t: F.concat(F.lit("path:"), t))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, steps), lambda t: F.length(t) > 5)))


def mine_rules(decided: DataFrame, min_support: float = 0.005, min_confidence: float = 0.6) -> DataFrame:
    """Association rules ``(rule_id, tokens, verdict, confidence, support)`` from rows ``(tokens, verdict)``.

    Support is a share of all rows, so the number of rules depends on the
    variety of tokens and not on the number of urls.
    """
    items = decided.select(F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    consequent = F.get("consequent", F.lit(0))
    return (model.associationRules.where(consequent.startswith(_VERDICT))
            .select(F.xxhash64("antecedent", "consequent").alias("rule_id"), F.col("antecedent").alias("tokens"),
                    F.substring(consequent, len(_VERDICT) + 1, 1000).alias("verdict"), "confidence", "support"))


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tokens, verdict)`` for every token set that holds all tokens of some rule; the most confident rule decides."""
    postings = rules.select("rule_id", F.size("tokens").alias("needed"), "verdict", "confidence", "support",
                            F.explode("tokens").alias("token"))
    return (token_sets.select("tokens", F.explode("tokens").alias("token")).join(postings, "token")
            .groupBy("tokens", "rule_id", "needed", "verdict", "confidence", "support").count()
            .where(F.col("count") == F.col("needed"))
            .groupBy("tokens").agg(F.max(F.struct("confidence", "support", "rule_id", "verdict")).alias("best"))
            .select("tokens", "best.verdict"))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per row: ``id``, ``host``, ``path``, the given ``rule`` that decided (or null) and the ``verdict``.

    Where no given rule fits any url there is nothing to learn from, and all get the default.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    parsed = parsed.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("given"),
                           url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    decided = parsed.where(F.col("given").isNotNull()).select("tokens", "given.verdict")
    token_sets = parsed.where(F.col("given").isNull()).select("tokens").distinct()
    if decided.isEmpty():
        return parsed.select("id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    # One token set may stand for a third of all urls, so those stay where they are.
    mined = narrow_side(match_rules(token_sets, mine_rules(decided)))
    return (parsed.join(mined.withColumnRenamed("verdict", "learned"), "tokens", "left")
            .select("id", "host", "path", F.col("given.rule").alias("rule"),
                    F.coalesce("given.verdict", "learned", F.lit(default)).alias("verdict")))
