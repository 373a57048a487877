"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgram.execution import create_local_df
from callgram.llm import queries, queries_sql
from callgram.llm.url_filter import (
    UrlRule,
    beta_lower_bound,
    label_pages_by_content,
    compute_host_reputation,
    classify_urls,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.texts import generate_text, add_conflicting_columns


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"http://{host}/{i}", i < n_bad)
        for host, (n_bad, n) in host_counts.items()
        for i in range(n)
    ]
    return create_local_df(spark, rows, "url STRING, bad BOOLEAN")


def test_url_verdicts_match_reference_sql_rules(spark, small_dir):
    verdicts_df = queries.url_verdicts(spark, small_dir)
    rule_matches_df = verdicts_df.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(rule IS NULL, NULL, verdict) AS rule_verdict",
    )
    assert_matches_sql(rule_matches_df, queries_sql.URL_RULE_MATCHES, small_dir)
    assert verdicts_df.filter("rule IS NULL AND verdict <> 'allow'").isEmpty()


def test_edge_case_urls_match_longest_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?to=x://y/en/", "example.com", "", None, "allow"),
        (
            "HTTP://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "http://a.www.example.com/en/#/x",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        (
            "x?://ÉÑ\n.NET/fr/" + "y" * 50_000,
            "ÉÑ\n.net",
            "/fr/" + "y" * 50_000,
            "net/fr/",
            "block",
        ),
        ("ftp://net/es/", "net", "/es/", "net/es/", "block"),
    ]
    indexed_cases = [*enumerate(cases), (5, cases[5]), (None, cases[5])]
    pages_df = make_pages_df(
        spark, [(page_id, case[0], None) for page_id, case in indexed_cases]
    )
    verdicts_df = classify_urls(
        pages_df, label_pages_by_content(pages_df), queries.URL_RULES
    )
    assert_same_rows(
        verdicts_df.select(verdicts_df.columns[:5]),
        [(page_id, *case[1:]) for page_id, case in indexed_cases],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_small_hosts_use_domain_prior_and_large_hosts_use_observed_rate(
    spark, monkeypatch
):
    monkeypatch.setattr("callgram.llm.joins.HOT_KEYS", 2)
    host_counts = {f"h{i}.spam.co.uk": (38 - i % 3, 40) for i in range(12)}
    host_counts |= {f"h{i}.site{i % 6}.co.uk": (i % 3, 40) for i in range(24)}
    host_counts |= {
        "one.spam.co.uk": (0, 1),
        "one.site1.co.uk": (1, 1),
        "10.0.0.1": (30, 30),
        "10.9.0.1": (0, 30),
    }
    expected_verdicts = {
        "one.spam.co.uk": "block",
        "unseen.spam.co.uk:8080": "block",
        "allowed.spam.co.uk": "allow",
        "one.site1.co.uk": "allow",
        "unseen.co.uk": "allow",
        "10.0.0.1": "block",
        "10.9.0.1": "allow",
    }
    pages_df = make_pages_df(
        spark, [(i, f"https://{host}/", "") for i, host in enumerate(expected_verdicts)]
    )
    verdicts_df = classify_urls(
        pages_df,
        make_outcomes_df(spark, host_counts),
        [UrlRule("allow", "allowed.spam.co.uk")],
    )
    assert_same_rows(
        verdicts_df.select("host", "verdict"), list(expected_verdicts.items())
    )


def test_prior_strength_is_estimated_from_hosts(spark):
    rng = np.random.default_rng(3)
    true_rates = rng.beta(3, 9, 400)
    n_bad = rng.binomial(20, true_rates)
    host_counts = {f"h{i:03}.big.org": (k, 20) for i, k in enumerate(n_bad.tolist())}
    reputation_df = compute_host_reputation(make_outcomes_df(spark, host_counts))
    alpha, beta, posterior_rates = np.transpose(
        reputation_df.orderBy("host").select("alpha", "beta", "bad_rate").collect()
    )
    assert alpha + beta - 20 == pytest.approx(12, rel=0.25)
    assert np.mean((posterior_rates - true_rates) ** 2) < 0.8 * np.mean(
        (n_bad / 20 - true_rates) ** 2
    )


def reference_posteriors(host_counts):
    """Compute each host's beta posterior from its (bad, labelled) page counts. Hosts must have three DNS labels."""
    n_bad, n_pages = np.sum(list(host_counts.values()), axis=0)
    rates = {(): (n_bad + 0.5) / (n_pages + 1)}
    for depth in (1, 2, 3):
        suffix_counts = {}
        for host, counts in host_counts.items():
            suffix = tuple(host.split("."))[-depth:]
            suffix_counts[suffix] = np.add(suffix_counts.get(suffix, 0), counts)
        rows = [(k, n, rates[suffix[1:]]) for suffix, (k, n) in suffix_counts.items()]
        overdispersion = sum(
            (k - n * p) ** 2 / (n * p * (1 - p)) - 1 for k, n, p in rows if n > 1
        )
        correlation = overdispersion / sum(n - 1 for _, n, _ in rows)
        prior_strength = (
            np.clip(1 / correlation - 1, 2, 1_000) if correlation > 0 else 1_000
        )
        posteriors = {
            suffix: (k + prior_strength * p, n - k + prior_strength * (1 - p))
            for suffix, (k, n, p) in zip(suffix_counts, rows)
        }
        rates = {
            suffix: alpha / (alpha + beta)
            for suffix, (alpha, beta) in posteriors.items()
        }
    return [(".".join(suffix), *params) for suffix, params in posteriors.items()]


def test_hierarchical_posteriors_match_reference_implementation(spark):
    rng = np.random.default_rng(7)
    page_counts = rng.integers(1, 30, 60).tolist()
    hosts = [f"h{i}.site{i % 12}.{('org', 'net', 'io')[i % 3]}" for i in range(60)]
    n_bad = rng.binomial(
        page_counts, [(i % 12 + i % 5) / 16 for i in range(60)]
    ).tolist()
    host_counts = dict(zip(hosts, zip(n_bad, page_counts)))
    reputation_df = compute_host_reputation(make_outcomes_df(spark, host_counts))
    assert_same_rows(
        reputation_df.select("host", "alpha", "beta"), reference_posteriors(host_counts)
    )


def test_blocks_url_when_all_crawled_pages_are_bad(spark):
    outcomes_df = spark.range(600_000).selectExpr(
        "'http://a.spam.org/' AS url", "true AS bad"
    )
    assert (
        classify_urls(
            make_pages_df(spark, [(1, "http://b.spam.org/", "")]), outcomes_df
        )
        .first()
        .verdict
        == "block"
    )


def test_beta_lower_bound_approximates_quantile(spark):
    beta_params = [
        (1e-9, 2.0),
        (0.2, 5.0),
        (1.0, 1.0),
        (2.0, 8.0),
        (30.0, 2.0),
        (400.0, 600.0),
        (5.0, 0.01),
    ]
    bound_col = beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    for a, b, lower in (
        create_local_df(spark, beta_params, "a DOUBLE, b DOUBLE")
        .select("*", bound_col)
        .collect()
    ):
        expected = np.quantile(np.random.default_rng(1).beta(a, b, 200_000), 0.05)
        assert (
            lower == pytest.approx(expected, abs=0.005)
            if b >= 1
            else 0 < lower < expected
        )


def test_pages_are_labelled_by_visible_text(spark):
    hidden_html = f"<script>var t = '</p>{'$' * 200}';</script><!-- {'#' * 200} -->{'&amp;' * 200}"
    bodies = [
        f"{hidden_html}<p>{generate_text(1)}</p>",
        f"<p>{generate_text(2).upper()}",
        "<br>",
        None,
    ]
    labelled_df = label_pages_by_content(
        make_pages_df(spark, [(i, str(i), html) for i, html in enumerate(bodies)])
    )
    assert_same_rows(labelled_df, [("0", False), ("1", True), ("2", None), ("3", None)])


def test_labelling_does_not_truncate_long_pages(spark):
    prefix = f"<p>{generate_text(1)}</p><script>{'x = 1; ' * 200_000}</script>{'<br>' * 100_000}"
    bodies = [
        prefix + generate_text(2, 20_000),
        prefix + generate_text(2, 20_000).upper(),
    ]
    labelled_df = label_pages_by_content(
        make_pages_df(spark, [(i, str(i), html) for i, html in enumerate(bodies)])
    )
    assert_same_rows(labelled_df, [("0", False), ("1", True)])


def test_empty_input(spark):
    assert classify_urls(
        make_pages_df(spark, []), make_outcomes_df(spark, {})
    ).isEmpty()
