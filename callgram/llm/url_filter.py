"""URL filtering by explicit rules, falling back to the empirical-Bayes reputation of the host.

A host's bad-page rate has a beta prior centred on the estimate for its registered domain. The domain's prior is
centred on its public suffix, and the suffix's on the whole crawl. The prior strength at each level is estimated
from the variance between its groups. Estimates for hosts with few pages therefore shrink towards their domain,
while those for hosts with many pages stay close to the observed rate.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import materialize
from callgram.functions.expressions import eval_once
from callgram.llm.columns import text_or_empty
from callgram.llm.joins import skew_aware_join
from callgram.llm.quality_rules import QualityPolicy, build_ledger

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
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

# Bounds on the prior strength, as a pseudo-count of pages.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1_000.0

_LOW_QUALITY_POLICY = QualityPolicy(1, ("repeated_phrases", "symbol_heavy", "shouting"))
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
)
_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is 'allow' or 'block', not {self.verdict!r}."
            )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(url, _URL_PATTERN, 2)


def label_pages_by_content(pages: DataFrame) -> DataFrame:
    """Label pages by their full visible text. Returns ``url`` and ``bad``, which is null for pages with no words."""
    text_df = pages.select(
        "url",
        eval_once(F.regexp_replace(text_or_empty("html"), _MARKUP_PATTERN, " ")).alias(
            "text"
        ),
    )
    is_bad = F.when(F.col("n_words") > 0, ~_LOW_QUALITY_POLICY.keeps(F.col("failures")))
    return build_ledger(text_df, "url").select("url", is_bad.alias("bad"))


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per ``host`` from ``url`` and ``bad``, where a null ``bad`` means unlabelled.

    ``alpha`` and ``beta`` parameterise the posterior of the host's bad-page rate. ``bad_rate`` is its mean and
    ``bad_rate_lower`` its lower credible bound at the given ``confidence``. ``n_pages`` is the host's row count.
    """
    counts = outcomes.groupBy(extract_host(text_or_empty("url")).alias("host")).agg(
        F.count("*").alias("n_pages"),
        F.count("bad").alias("n"),
        F.count_if(F.col("bad").cast("boolean")).alias("k"),
    )
    hosts = materialize(
        counts.withColumns(_extract_suffix_and_domain(F.col("host"), suffixes))
    )
    n_labelled, n_bad = hosts.agg(F.sum("n"), F.sum("k")).first()
    global_bad_rate = ((n_bad or 0) + 0.5) / ((n_labelled or 0) + 1)

    parent_priors = None
    for depth, level in enumerate(_LEVELS):
        groups = hosts.groupBy(*_LEVELS[: depth + 1]).agg(
            F.count("*").alias("n_hosts"),
            *(F.sum(name).alias(name) for name in ("n_pages", "n", "k")),
        )
        if parent_priors is None:
            groups = groups.withColumn("prior", F.lit(global_bad_rate))
        else:
            groups = skew_aware_join(
                groups, parent_priors, _LEVELS[depth - 1], "family_size"
            )
        posterior = _shrink(materialize(groups))
        parent_priors = posterior.selectExpr(
            level, "bad_rate AS prior", "n_hosts AS family_size"
        )

    lower_bound = beta_lower_bound(F.col("alpha"), F.col("beta"), confidence)
    return posterior.select(
        "host",
        "n_pages",
        "alpha",
        "beta",
        "bad_rate",
        lower_bound.alias("bad_rate_lower"),
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, host bad rate and its lower bound.

    The longest matching rule applies; ties go to the longer host, then to a block rule. If no rule matches,
    ``rule`` is null and the page is blocked when its host's lower bound exceeds ``max_bad_rate``. Hosts without
    ``outcomes`` inherit their domain's reputation. Null and malformed URLs share the empty host. Very long URLs,
    null ids and duplicate rows get no special handling. Extra columns are ignored, and empty input returns no rows.
    """
    observations = outcomes.selectExpr("url", "boolean(bad)").union(
        pages.selectExpr("url", "boolean(NULL)")
    )
    reputation = materialize(
        compute_host_reputation(observations, confidence, suffixes).drop(
            "alpha", "beta"
        )
    )
    url = text_or_empty("url")
    parsed_urls = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    reputation_verdict = F.when(
        F.col("bad_rate_lower") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        skew_aware_join(parsed_urls, reputation, "host", "n_pages")
        .withColumn("fit", _match_longest_rule(F.col("host"), F.col("path"), rules))
        .select(
            *parsed_urls.columns,
            "fit.rule",
            F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
            "bad_rate",
            "bad_rate_lower",
        )
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's lower bound at ``confidence``, using Paulson's cube-root normal approximation.

    The bound is conservative for small shape parameters: ``beta <= 1`` uses the exact quantile for ``beta = 1``,
    and a very small ``alpha`` gives 0.
    """
    z = NormalDist().inv_cdf(confidence)
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    constant_term = mean_a * mean_a - z * z * var_a
    root = constant_term / (
        mean_a * mean_b + z * F.sqrt(var_b * constant_term + mean_b * mean_b * var_a)
    )
    odds = alpha / beta * F.pow(root, 3)
    approx_bound = F.when(mean_a > z * F.sqrt(var_a), odds / (1 + odds)).otherwise(0.0)
    return F.when(beta > 1, approx_bound).otherwise(F.pow(1 - confidence, 1 / alpha))


def _extract_suffix_and_domain(
    host: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract a host's public suffix and registered domain. An IP address is its own domain and has no suffix."""
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    is_ip_address = hostname.rlike(r"^(\[.*\]|[0-9.]+)\z")
    suffix = F.substring_index(hostname, ".", -1)
    domain = F.substring_index(hostname, ".", -2)
    for n_labels in sorted({known_suffix.count(".") + 1 for known_suffix in suffixes}):
        candidate = F.substring_index(hostname, ".", -n_labels)
        suffix = F.when(candidate.isin(*suffixes), candidate).otherwise(suffix)
        domain = F.when(
            candidate.isin(*suffixes), F.substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(domain)
    suffix = F.when(is_ip_address, "").otherwise(suffix)
    domain = F.when(is_ip_address, hostname).otherwise(domain)
    return {
        "suffix": suffix,
        "domain": F.struct(suffix.alias("suffix"), domain.alias("name")),
    }


def _shrink(groups: DataFrame) -> DataFrame:
    """Add beta posterior columns to groups with ``k`` bad pages out of ``n`` and a ``prior`` mean.

    Under a beta-binomial distribution with intraclass correlation r, the squared standardised residual has mean
    1 + (n - 1) r. Solving this across all groups in the level estimates r, and the prior strength is 1 / r - 1.
    """
    squared_residual = "try_divide(pow(k - n * prior, 2), n * prior * (1 - prior))"
    correlation = (
        groups.filter("n > 1")
        .agg(F.expr(f"sum({squared_residual} - 1) / sum(n - 1)"))
        .first()[0]
    )
    if correlation is None:
        strength = MIN_STRENGTH
    else:
        strength = max(1 / max(correlation, 1 / (MAX_STRENGTH + 1)) - 1, MIN_STRENGTH)
    alpha = F.col("k") + strength * F.col("prior")
    beta = F.col("n") - F.col("k") + strength * (1 - F.col("prior"))
    return groups.withColumns(
        {"alpha": alpha, "beta": beta, "bad_rate": alpha / (alpha + beta)}
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
