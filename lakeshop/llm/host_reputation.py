"""URL filter: hosts judged by their labelled pages, shrunk through their domain and suffix.

A host with few labelled pages says little by itself, so its rate of bad pages is a
beta-binomial posterior whose prior comes from its registered domain, whose prior comes
from its public suffix, whose prior is the rate of all pages. How strongly each level
pulls is estimated from the data (method of moments over the groups of that level). A
host is blocked only if the lower bound of its posterior lies above the tolerated rate.
Listed rules go before the estimate.

All steps are aggregations and equi-joins over hosts; pages are counted per host before
any shuffle, so one busy host costs one row per task.

* null or odd URL: empty host and path, judged by the prior of all pages;
* no labelled page at all: the prior rate is a half, with too wide a bound to block by;
* repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.columns import free_name, lower_ascii

# Second-level public suffixes under which domains are registered, besides the last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp",
                 "co.nz", "co.za", "com.br", "com.mx", "com.ar", "com.tr", "com.cn", "co.in", "co.kr")
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffix(host: Column) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The public suffix with the label before it."""
    long = F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES)
    return F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, as a struct; null if none does.

    A rule ``host/path`` fits that host and its subdomains where the path starts with the
    rule's.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _pull(rates: DataFrame, parent_mean: Column) -> Column:
    """Strength of a level's prior in pages: the beta-binomial moment estimate from how far
    the groups' rates lie from their parents' beyond what their page counts explain."""
    m, n = parent_mean, F.col("pages")
    spread = F.sum(F.when(n > 0, F.pow(F.col("bad") - n * m, 2) / n))
    noise = F.sum(F.when(n > 0, m * (1 - m)))
    room = F.sum(n * m * (1 - m)) - noise
    between = F.when(room > 0, (spread - noise) / room).otherwise(F.lit(0.0))
    rho = F.least(F.greatest(between, F.lit(1e-3)), F.lit(0.999))
    return F.coalesce((1 - rho) / rho, F.lit(1.0))


def host_posteriors(outcomes: DataFrame) -> DataFrame:
    """Posterior of the bad-page rate per host.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1; null: not labelled). A host without
    labelled pages gets its domain's prior. Returns host, domain, suffix, pages, alpha, beta.
    """
    hosts = outcomes.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.coalesce(F.sum(F.col("bad").cast("double")), F.lit(0.0)).alias("bad"), F.count("bad").cast("double").alias("pages")
    ).select("*", registered_domain(F.col("host")).alias("domain"), public_suffix(F.col("host")).alias("suffix"))
    hosts = hosts.checkpoint()
    base = hosts.agg(((F.coalesce(F.sum("bad"), F.lit(0.0)) + 0.5) / (F.coalesce(F.sum("pages"), F.lit(0.0)) + 1)).alias("mean"))
    above = None
    for level in LEVELS:
        keys = LEVELS[: LEVELS.index(level) + 1]
        rates = hosts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
        # base and pulls are aggregates without keys: one row each.
        rates = rates.crossJoin(F.broadcast(base)) if above is None else rates.join(above, list(keys[:-1]))
        pull = rates.agg(_pull(rates, F.col("mean")).alias("pull"))
        post = rates.crossJoin(F.broadcast(pull)).select(
            *keys, "pages",
            (F.col("bad") + F.col("mean") * F.col("pull")).alias("alpha"),
            (F.col("pages") - F.col("bad") + (1 - F.col("mean")) * F.col("pull")).alias("beta"))
        above = post.select(*keys, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean"))
    return post


def lower_bound(alpha: Column, beta: Column, deviations: float) -> Column:
    """Posterior mean less so many standard deviations."""
    total = alpha + beta
    return alpha / total - deviations * F.sqrt(alpha * beta / (total * total * (total + 1)))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (),
               tolerated: float = 0.5, deviations: float = 2.0, url: str = "url") -> DataFrame:
    """``pages`` with one struct column ``url_verdict`` (host, path, rule, bad_rate_bound,
    verdict); underscores are added to its name if ``pages`` has it.

    ``outcomes`` are labelled pages (host, bad). The verdict is that of the longest fitting
    rule, else ``block`` where the host's bound exceeds ``tolerated``, else ``allow``.
    """
    name = free_name(pages, "url_verdict")
    unlabelled = pages.select(url_host(F.col(url)).alias("host"), F.lit(None).cast("int").alias("bad"))
    seen = outcomes.select("host", F.col("bad").cast("int").alias("bad")).unionByName(unlabelled)
    bounds = host_posteriors(seen).select(
        F.col("host").alias("known_host"), lower_bound(F.col("alpha"), F.col("beta"), deviations).alias("bound"))
    # A hot host is one row here, so a shuffled join has one row per key on this side and
    # the runtime may split the pages of that host over tasks.
    parsed = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
                          url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    joined = parsed.join(bounds, F.col("host") == F.col("known_host"), "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.struct(
        "host", "path", rule["rule"].alias("rule"), F.col("bound").alias("bad_rate_bound"),
        F.coalesce(rule["verdict"], F.when(F.col("bound") > tolerated, F.lit("block")), F.lit("allow")).alias("verdict"))
    return joined.select(*[F.col("page")[c].alias(c) for c in pages.columns], verdict.alias(name))
