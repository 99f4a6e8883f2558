"""Tests for URL classification by rule, falling back to the host's posterior. All hosts and pages are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from martflow.llm import queries
from martflow.llm.url_reputation import host_reputation, is_symbol_spam, classify_urls
from tests.llm import corpus

PAGES_SCHEMA = "doc_id long, url string, bad boolean"


def plain_parts(url: str | None) -> tuple[str, str, str | None]:
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = (
        corpus.ascii_lower(host),
        re.split("[?#]", after_scheme[len(host) :])[0],
    )
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rule_names = [
        rule.name for rule in host_rules if path.startswith(rule.path)
    ]
    return host, path, max(matching_rule_names, key=len, default=None)


def run_url_checks(spark, rows, rules=()) -> list[dict]:
    pages_df = corpus.table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], PAGES_SCHEMA
    )
    return corpus.collect_by_doc_id(
        classify_urls(pages_df, host_reputation(pages_df, col("bad")), rules),
        "url_check",
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "x://NET/",
            "http://a.net",
            "http://a.net?x=/",
            "http://anet/",
        ),
        *(
            "http://A.Example.NET/en/x?y#z",
            "http://example.net/EN/",
            "http://notexample.net/en/",
            "http://É.org/fr/",
        ),
        *(
            "http://example.com:80/de/",
            "http://example.com/de/a://b",
            "http://a.org/fr",
            "http://a\n.net/\n",
        ),
        *("http://" + "a." * 30_000 + "net/", "http://a.net/", "http://a.net/"),
    ]
    checks = run_url_checks(spark, [(url, None) for url in urls], queries.URL_RULES)
    assert [(check["host"], check["path"], check["rule"]) for check in checks] == list(
        map(plain_parts, urls)
    )
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert all(
        check["verdict"] == verdicts.get(check["rule"], "allow") for check in checks
    )


def test_host_estimates_shrink_toward_domain_prior(spark):
    rows = [
        (f"http://h{host}.good{host % 6}.com/", page < 2)
        for host in range(24)
        for page in range(40)
    ]
    rows += [
        (f"http://h{host}.farm.co.uk/", page < 37)
        for host in range(6)
        for page in range(40)
    ]
    rows += [("http://hacked.good0.com/", True)] * 60
    target_hosts = [
        "hacked.good0.com",
        "unlucky.good1.com",
        "unseen.farm.co.uk:8080",
        "unseen.other.co.uk",
        "10.0.0.1",
    ]
    rows += [
        (f"http://{host}/", label)
        for host, label in zip(target_hosts, [True, True, None, None, None])
    ]
    checks = run_url_checks(spark, rows)[-len(target_hosts) :]
    assert [check["verdict"] for check in checks] == [
        "block",
        "allow",
        "block",
        "allow",
        "allow",
    ]
    # The hacked host lowers the prior strength to one page, so one bad page gives a rate halfway between 0.05 and 1.
    assert checks[1]["bad_rate"] == pytest.approx(0.525, abs=0.03)
    assert all(0 <= check["lower_bound"] < check["bad_rate"] < 1 for check in checks)


def test_single_host_posterior_matches_observed_rate(spark):
    pages_df = corpus.table(
        spark,
        [(page, "http://only.example/", page < 30) for page in range(100)],
        PAGES_SCHEMA,
    )
    (host,) = host_reputation(pages_df, col("bad")).collect()
    assert (host.domain, host.suffix, host.pages, host.labelled, host.bad) == (
        "only.example",
        "example",
        100,
        100,
        30,
    )
    assert host.bad_rate == pytest.approx(0.3, abs=0.005)


def compute_reference_prior_strength(counts_by_path: dict[tuple, tuple]) -> float:
    """Estimate prior strength by ANOVA from (labelled, bad) counts, keyed by hierarchy paths ending in the node name."""
    sibling_groups = defaultdict(list)
    for path, (size, bad) in counts_by_path.items():
        if size:
            sibling_groups[path[:-1]].append((size, bad / size))
    between = within = adjusted_size = dof_between = dof_within = 0
    for group in sibling_groups.values():
        total = sum(size for size, _ in group)
        mean = sum(size * rate for size, rate in group) / total
        between += sum(size * (rate - mean) ** 2 for size, rate in group)
        within += sum(size * rate * (1 - rate) for size, rate in group)
        adjusted_size += total - sum(size**2 for size, _ in group) / total
        dof_between = dof_between + len(group) - 1
        dof_within = dof_within + total - len(group)
    between = between / dof_between
    within = within / dof_within
    correlation = max(
        (between - within) / (between + (adjusted_size / dof_between - 1) * within), 0
    )
    return min(max((dof_between + 1) / (dof_between * correlation + 1) - 1, 1), 1000)


def compute_reference_posteriors(
    counts_by_path: dict[tuple, tuple],
) -> dict[tuple, tuple]:
    """Return each node's posterior as (total, bad) page pseudo-counts."""
    strength = compute_reference_prior_strength(counts_by_path)
    parent_counts = defaultdict(lambda: (0, 0))
    effective_counts = {
        path: [n * (strength + 1) / (strength + counts[0]) for n in counts]
        for path, counts in counts_by_path.items()
    }
    for path, contribution in effective_counts.items():
        parent_counts[path[:-1]] = tuple(
            map(sum, zip(parent_counts[path[:-1]], contribution))
        )
    parent_posteriors = (
        None if () in parent_counts else compute_reference_posteriors(parent_counts)
    )
    posteriors = {}
    for path, (size, bad) in counts_by_path.items():
        if parent_posteriors:
            prior_pages, prior_bad = (
                total - node_count
                for total, node_count in zip(
                    parent_posteriors[path[:-1]], effective_counts[path]
                )
            )
        else:
            prior_pages = parent_counts[()][0] + 1
            prior_bad = parent_counts[()][1] + 0.5
        weight = strength * prior_pages / (strength + prior_pages + 1)
        posteriors[path] = weight + size, weight * prior_bad / prior_pages + bad
    return posteriors


@pytest.mark.parametrize("strength", [3, 30])
def test_posteriors_match_reference_fit_that_recovers_true_prior_strength(
    spark, strength
):
    rng, host_counts, rows = random.Random(strength), {}, []
    for domain in range(30):
        rate = rng.uniform(0.1, 0.4) + 0.2 * (domain % 3)
        for host in range(rng.randint(1, 25)):
            path = (("com", "org", "test")[domain % 3], f"d{domain}", f"h{host}")
            host_rate = rng.betavariate(strength * rate, strength * (1 - rate))
            labels = [
                rng.random() < host_rate for _ in range(rng.choice([0, 1, 20, 40, 90]))
            ]
            host_counts[path] = len(labels), sum(labels)
            rows += [
                (0, f"http://{'.'.join(path[::-1])}/", label)
                for label in [None, *labels]
            ]
    assert compute_reference_prior_strength(host_counts) == pytest.approx(
        strength, rel=0.3
    )

    reputation_by_host = {
        row.host: row
        for row in host_reputation(
            corpus.table(spark, rows, PAGES_SCHEMA), col("bad")
        ).collect()
    }
    assert len(reputation_by_host) == len(host_counts)
    for path, (pages, bad) in compute_reference_posteriors(host_counts).items():
        host = reputation_by_host[".".join(path[::-1])]
        rate = bad / pages
        lower_bound = max(
            rate - 1.6448536 * math.sqrt(rate * (1 - rate) / (pages + 1)), 0
        )
        assert (host.bad_rate, host.lower_bound) == pytest.approx(
            (rate, lower_bound), abs=1e-6
        )


def test_single_large_bad_host_does_not_dominate_domain_prior(spark):
    rows = [
        (f"http://h{host}.blogs.com/", page < 1)
        for host in range(12)
        for page in range(20)
    ]
    rows += [("http://huge.blogs.com/", True)] * 5000 + [
        ("http://new.blogs.com/", None)
    ]
    large_host, new_host = run_url_checks(spark, rows)[-2:]
    assert (large_host["verdict"], new_host["verdict"]) == (
        "block",
        "allow",
    ) and new_host["bad_rate"] < 0.2


def test_precomputed_reputation_treats_unseen_hosts_as_unlabelled(spark):
    rows = [
        (f"http://h{host}.farm.com/", True) for host in range(20) for _ in range(40)
    ]
    rows += [
        (f"http://h{host}.good{host % 9}.com/", page < 1)
        for host in range(27)
        for page in range(40)
    ]
    unseen_rows = [
        (f"http://{host}/", None)
        for host in ("new.farm.com", "new.good1.com", "new.unheard.com")
    ]
    known_df, unseen_df = (
        corpus.table(spark, [(n, *row) for n, row in enumerate(records)], PAGES_SCHEMA)
        for records in (rows, unseen_rows)
    )
    checks = corpus.collect_by_doc_id(
        classify_urls(unseen_df, host_reputation(known_df, col("bad"))), "url_check"
    )
    assert [check["verdict"] for check in checks] == ["block", "allow", "allow"]
    assert checks == [
        pytest.approx(check) for check in run_url_checks(spark, rows + unseen_rows)[-3:]
    ]


def test_query_blocks_known_spam_host(spark, tmp_path):
    pages = [(page, "http://spam.test/", "<p>WIN!!! $$$</p>") for page in range(30)]
    pages += [
        (30, "http://spam.test/calm", "<p>Calm text</p>"),
        (31, "http://calm.example/", "<p>Calm text</p>"),
    ]
    corpus.table(spark, pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts = queries.url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.verdict for row in verdicts] == ["block"] * 31 + ["allow"]


def test_empty_input_returns_no_rows(spark):
    assert run_url_checks(spark, []) == []


def test_spam_detection_counts_only_visible_symbols(spark):
    pages = [
        "<p>WIN!!! $$$ now</p>",
        "<script>$$$!!!</script><p>Plain &amp; calm text</p>",
        "<br>",
        None,
    ]
    flagged_df = corpus.create_documents_df(spark, pages).withColumn(
        "spam", is_symbol_spam(col("text"))
    )
    assert corpus.collect_by_doc_id(flagged_df, "spam") == [True, False, None, None]


def test_query_classifies_every_page_without_python_udfs(spark, sample_data):
    urls = dict(
        spark.read.parquet(f"{sample_data}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    result_df = queries.url_verdicts(spark, sample_data)
    assert {
        row.page_id: (row.host, row.path, row.rule) for row in result_df.collect()
    } == {page_id: plain_parts(url) for page_id, url in urls.items()}
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
