"""Filter URLs by explicit rules and empirical Bayes host reputation, using only native Spark expressions.

Each host's bad-page rate has a beta prior centred on its registered domain's rate, which in turn has a prior centred
on its suffix's rate. The prior strength at each level is estimated from the variance between siblings. A host is
blocked only if the lower bound of its posterior exceeds the threshold, so a few bad pages do not block a new host
on a good domain, while an unseen host on a consistently bad domain is blocked immediately.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    trim,
    try_divide,
    when,
)

from martflow.functions.names import column
from martflow.operators.joins import salted_join, skew_join
from martflow.sources.storage import materialize, unique_name

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For exact registered domains, pass the entries from the Public Suffix List.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w{1,8};"

# Minimum and maximum prior strength, as a pseudo-count of pages.
_WEAKEST, _STRONGEST = 1.0, 1000.0
_HOT_KEY_SHARE = 0.01


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def is_symbol_spam(html: Column, max_symbol_ratio: float = 0.05) -> Column:
    """Return whether decorative symbols exceed `max_symbol_ratio` of the visible text, or null if there is no text.

    Used as a heuristic label for unreviewed pages.
    """
    text = regexp_replace(html, _MARKUP, "")
    return (
        try_divide(regexp_count(text, lit(r"[!#$%&*|~^]")), length(trim(text)))
        > max_symbol_ratio
    )


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered `domain` and its `suffix`. Each IP address is its own domain, under a shared suffix."""
    hostname = regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    last_labels = functools.partial(substring_index, hostname, ".")
    is_ip = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])\z")
    has_long_suffix = last_labels(-2).isin(list(suffixes))
    return hosts.withColumns(
        {
            "domain": when(is_ip, hostname)
            .when(has_long_suffix, last_labels(-3))
            .otherwise(last_labels(-2)),
            "suffix": when(is_ip, "[address]")
            .when(has_long_suffix, last_labels(-2))
            .otherwise(last_labels(-1)),
        }
    )


def _prior_weight(parent_pages: Column, strength: float) -> Column:
    return strength * parent_pages / (strength + parent_pages + 1)


def _fit_prior_strength(children: DataFrame, *keys: str) -> float:
    """Estimate the prior strength, in pages, from the variance between children with the same `keys`.

    Uses the ANOVA estimate of the intraclass correlation, which is 1 / (strength + 1) under a beta prior. A few
    siblings are not enough to establish homogeneity, so the estimate is smoothed with one pseudo-sibling of
    correlation 1. Falls back to the minimum strength when the correlation is undefined.
    """
    labelled = col("labelled")
    bad = col("bad")
    explained = col("explained")
    parents = (
        children.filter(labelled > 0)
        .groupBy(*keys)
        .agg(
            count("*").alias("members"),
            F.sum(labelled).alias("labelled"),
            F.sum(bad).alias("bad"),
            F.sum(labelled**2).alias("squares"),
            F.sum(bad**2 / labelled).alias("explained"),
        )
    )
    dof_between = F.sum(col("members") - 1)
    between = try_divide(F.sum(explained - bad**2 / labelled), dof_between)
    within = try_divide(F.sum(bad - explained), F.sum(labelled - col("members")))
    group_size = try_divide(F.sum(labelled - col("squares") / labelled), dof_between)
    icc, dof = parents.agg(
        try_divide(between - within, between + (group_size - 1) * within), dof_between
    ).first()
    smoothed_icc = 1 if icc is None else (dof * max(icc, 0) + 1) / (dof + 1)
    return min(max(1 / smoothed_icc - 1, _WEAKEST), _STRONGEST)


def _effective_count(count_col: str, strength: float) -> Column:
    """Scale a child's `labelled` or `bad` count to its effective sample size for estimating the parent's rate."""
    return col(count_col) * (strength + 1) / (strength + col("labelled"))


def _roll_up(children: DataFrame, *keys: str) -> tuple[DataFrame, float]:
    """Return the effective `labelled` and `bad` counts summed per parent, and the fitted prior strength."""
    strength = _fit_prior_strength(children, *keys)
    aggregates = (
        F.sum(_effective_count(name, strength)).alias(name)
        for name in ("labelled", "bad")
    )
    return materialize(children.groupBy(*keys).agg(*aggregates)), strength


def _shrink_to_prior(
    counts: DataFrame, prior: Column, prior_pages: Column, strength: float
) -> DataFrame:
    """Add the posterior `alpha` and `beta`, down-weighting priors estimated from few pages."""
    weight = _prior_weight(prior_pages, strength)
    bad = col("bad")
    return counts.withColumns(
        {
            "alpha": weight * prior + bad,
            "beta": weight * (1 - prior) + col("labelled") - bad,
        }
    )


def _shrink_to_parent(
    children: DataFrame, parents: DataFrame, strength: float, *keys: str
) -> DataFrame:
    """Shrink each child towards its parent's posterior rate, leaving out its own pages to avoid double counting."""
    joined = skew_join(children, parents.drop("labelled", "bad"), keys)
    pages = col("alpha") + col("beta") - _effective_count("labelled", strength)
    rate = least(
        greatest((col("alpha") - _effective_count("bad", strength)) / pages, lit(1e-6)),
        lit(1 - 1e-6),
    )
    return _shrink_to_prior(joined, rate, pages, strength)


def host_reputation(
    pages: DataFrame,
    is_bad: Column,
    *,
    url: str = "url",
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return page counts, the posterior `bad_rate` and its `lower_bound` at the given confidence for each `host`.

    The bound uses the normal approximation to the beta quantile. `new_in_domain` holds the same two estimates for
    an unseen host on the same domain, and `new_in_suffix` for one on an unseen domain with the same suffix.

    A host's own posterior uses all its pages. At the parent level, n pages count as n * (s + 1) / (n + s), where s is
    the fitted prior strength. The more siblings vary, the less one very large child dominates its parent's rate.

    `is_bad` is the page's label, or null if unlabelled; a host with no labels inherits its domain's rate.
    Rows are not deduplicated. Pages without a host are grouped under the empty string.
    """
    labels = pages.select(
        url_host(column(url)).alias("host"), is_bad.cast("boolean").alias("bad")
    )
    counts = (
        count("*").alias("pages"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    hosts = materialize(
        _with_domain_and_suffix(labels.groupBy("host").agg(*counts), suffixes)
    )
    domains, host_strength = _roll_up(hosts, "suffix", "domain")
    by_suffix, domain_strength = _roll_up(domains, "suffix")
    overall, suffix_strength = _roll_up(by_suffix)
    labelled, bad = overall.first()
    prior_pages = (labelled or 0) + 1

    by_suffix = _shrink_to_prior(
        by_suffix,
        lit(((bad or 0) + 0.5) / prior_pages),
        lit(prior_pages),
        suffix_strength,
    )
    by_suffix = by_suffix.withColumn("of_suffix", struct("alpha", "beta"))
    by_domain = _shrink_to_parent(domains, by_suffix, domain_strength, "suffix")
    by_domain = by_domain.withColumn("of_domain", struct("alpha", "beta"))
    by_host = materialize(
        _shrink_to_parent(hosts, by_domain, host_strength, "suffix", "domain")
    )

    def estimate_rates(posterior: Column, *strengths: float) -> list[Column]:
        weight = posterior["alpha"] + posterior["beta"]
        rate = posterior["alpha"] / weight
        weight = functools.reduce(_prior_weight, strengths, weight)
        lower_bound = rate - NormalDist().inv_cdf(confidence) * sqrt(
            rate * (1 - rate) / (weight + 1)
        )
        return [
            rate.alias("bad_rate"),
            greatest(lower_bound, lit(0.0)).alias("lower_bound"),
        ]

    return by_host.select(
        *("host", "domain", "suffix", "pages", "labelled", "bad"),
        *estimate_rates(struct("alpha", "beta")),
        struct(*estimate_rates(col("of_domain"), host_strength)).alias("new_in_domain"),
        struct(*estimate_rates(col("of_suffix"), domain_strength, host_strength)).alias(
            "new_in_suffix"
        ),
    )


def _lookup_rates_with_fallback(
    hosts: DataFrame, reputation: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Look up `rates` for each `host`, falling back to the unseen-host rates of its domain, then of its suffix."""
    host_rates = reputation.select(
        "host", struct("bad_rate", "lower_bound").alias("own")
    )
    hosts = _with_domain_and_suffix(hosts, suffixes).join(host_rates, "host", "left")
    for join_keys, fallback_col in (
        (["suffix", "domain"], "new_in_domain"),
        (["suffix"], "new_in_suffix"),
    ):
        hosts = skew_join(
            hosts,
            reputation.select(*join_keys, fallback_col).distinct(),
            join_keys,
            "left",
        )
    return hosts.select(
        "host", coalesce("own", "new_in_domain", "new_in_suffix").alias("rates")
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    tolerated_rate: float = 0.5,
    url: str = "url",
    output: str = "url_check",
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add an `output` struct with `host`, `path`, the matching `rule`, `verdict`, `bad_rate` and `lower_bound`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    its host's lower bound in `reputation` exceeds `tolerated_rate`. An unknown host falls back to its domain, then
    to its suffix, and is allowed if neither is known.

    A null URL, or one without `://`, has an empty host and path. All rows are preserved, including duplicates, and
    empty input produces empty output. An existing `output` column is replaced; all other columns are preserved.
    """
    host_col = f"_host_{unique_name()}"
    rates_col = f"_rates_{unique_name()}"
    hosts = materialize(pages.groupBy(url_host(column(url)).alias("host")).count())
    total_pages = hosts.agg(F.sum("count")).first()[0] or 0
    hot_keys = [
        row["host"]
        for row in hosts.filter(col("count") >= _HOT_KEY_SHARE * total_pages).collect()
    ]
    host_rates = _lookup_rates_with_fallback(hosts, reputation, suffixes).toDF(
        host_col, rates_col
    )
    joined = salted_join(
        pages.withColumn(host_col, url_host(column(url))),
        host_rates,
        host_col,
        hot_keys,
        "left",
    )

    path = url_path(column(url))
    rule = _longest_matching_rule(col(host_col), path, rules)
    reputation_verdict = when(
        col(rates_col)["lower_bound"] > tolerated_rate, BLOCK
    ).otherwise(ALLOW)
    result = struct(
        col(host_col).alias("host"),
        path.alias("path"),
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        *(col(rates_col)[name].alias(name) for name in ("bad_rate", "lower_bound")),
    )
    return joined.withColumn(output, result).drop(host_col, rates_col)
