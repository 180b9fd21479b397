"""Allow or block pages by url rules and, where no rule fits, by host reputation.

Pages that an editorial rule decides are labelled outcomes: allowed pages are
good, blocked ones bad.  Reputation spreads these outcomes by empirical Bayes.
A host's share of good pages has a beta prior centred on its registered
domain's share, that one on its suffix's (``net``), and that one on the share
over all labelled pages.  How strongly each level follows its parent is
estimated from the spread of the labelled shares (beta-binomial moments).
A page is blocked only if even the upper bound of its host's posterior share
stays below ``min_good``.  The bound includes how uncertain the shares of the
levels above are, and hosts whose suffix has no labelled page are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``host/path``: fits the host and its subdomains where the path starts so."""

    verdict: str
    rule: str


DEFAULT_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty where the url is NULL or has no ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both NULL where none fits."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.rule), r.rule)):
        rule_host, _, rest = r.rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        text = F.when(fits, F.lit(r.rule)).otherwise(text)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return text, verdict


# Labels under which registries of country domains sell names, as in co.uk.
REGISTRY_LABELS = ["ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "mil", "ne", "net", "nom", "or", "org"]


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The domain that someone registered, and the public suffix it lies under.  An
    IPv4 address is its own domain."""
    host = F.regexp_replace(host, ":[0-9]*$", "")
    labels = F.split(host, r"\.")
    under_country = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2)
    second = F.coalesce(F.try_element_at(labels, F.lit(-2)).isin(REGISTRY_LABELS), F.lit(False))
    length = F.when(under_country & second, 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), n), n), ".")
    address = host.rlike(r"^[0-9]+(\.[0-9]+){3}$")
    return F.when(address, host).otherwise(last(length + 1)), F.when(address, "").otherwise(last(length))


def _concentration(children: DataFrame, parents: DataFrame, key: str | None) -> float:
    """Prior weight, in pages, that a child gives its parent's share.

    Moments of the beta-binomial: the more the children's shares spread
    around their parent's beyond chance, the less weight.  Between 2 and
    1000; 10 where the labels show nothing.
    """
    parents = parents.select(*([key] if key else []), F.col("n").alias("parent_n"), F.col("good").alias("parent_good"))
    both = children.filter("n > 0")
    both = both.join(parents, key) if key else both.join(F.broadcast(parents), F.lit(True))
    share = F.col("parent_good") / F.col("parent_n")
    chance = share * (1 - share)
    row = both.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - share, 2)).alias("spread"),
        F.sum(chance * (1 - F.col("n") / F.col("parent_n"))).alias("by_chance"),
        F.sum(chance * (F.col("n") - 1) * (1 - F.col("n") / F.col("parent_n"))).alias("room"),
    ).first()
    if not row.room:
        return 10.0
    correlation = min(0.9, max(0.001, (row.spread - row.by_chance) / row.room))
    return min(1000.0, max(2.0, (1 - correlation) / correlation))


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """Posterior share of good pages for every host.

    ``outcomes`` has ``host`` and ``good`` (1, 0 or NULL where a page has no
    label).  Returns one row per host: ``host``, ``labelled``, ``reputation``
    (posterior mean) and ``reputation_high`` (mean plus ``z`` posterior
    deviations; 1 where the registered domain has no labels, so nobody answers
    for what others did under the same suffix).  Hosts without labels inherit
    their domain's prior; with no labels at all the share is one half.  NULL hosts count as the empty host.
    """
    domain, suffix = registered_domain(F.col("host"))
    hosts = (
        outcomes.select(F.coalesce("host", F.lit("")).alias("host"), F.col("good").cast("double").alias("good"))
        .groupBy("host")
        .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"))
        .withColumns({"suffix": suffix, "domain": domain})
    )
    total = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*total)
    suffixes = domains.groupBy("suffix").agg(*total)
    everything = suffixes.agg(*total)
    overall = everything.first()
    mean = overall.good / overall.n if overall.n else 0.5
    weights = [
        _concentration(suffixes, everything, None),
        _concentration(domains, suffixes, "suffix"),
        _concentration(hosts, domains, "domain"),
    ]

    def posterior(prior: Column, weight: float) -> Column:
        return (prior * weight + F.col("good")) / (F.col("n") + weight)

    def variance(share: Column, weight: float, above: Column) -> Column:
        """Of a posterior share whose prior mean has the variance ``above``."""
        n = F.col("n")
        return share * (1 - share) / (n + weight + 1) + F.pow(weight / (n + weight), 2) * above

    share = posterior(F.lit(mean), weights[0])
    spread = variance(share, weights[0], F.lit(mean * (1 - mean) / (overall.n + 1 if overall.n else 1)))
    suffixes = suffixes.select("suffix", share.alias("suffix_mean"), spread.alias("suffix_variance"))
    share = posterior(F.col("suffix_mean"), weights[1])
    spread = variance(share, weights[1], F.col("suffix_variance"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", (F.col("n") > 0).alias("any_labels"), share.alias("domain_mean"), spread.alias("domain_variance")
    )
    share = posterior(F.col("domain_mean"), weights[2])
    high = F.least(F.lit(1.0), share + z * F.sqrt(variance(share, weights[2], F.col("domain_variance"))))
    return hosts.join(domains, "domain").select(
        "host",
        F.col("n").alias("labelled"),
        share.alias("reputation"),
        F.when(F.col("any_labels"), high).otherwise(1.0).alias("reputation_high"),
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = DEFAULT_RULES,
    min_good: float = 0.5,
    z: float = 1.64,
) -> DataFrame:
    """Judge every page by its ``url``.

    Returns ``page_id, host, path, rule, verdict, reputation``, one row per
    page row, repeated rows included.  NULL urls have an empty host and path
    and are judged like any host without a name.  Other columns of ``pages``
    are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "ruled": verdict})
    reputation = host_reputation(
        parts.select("host", F.when(F.col("ruled") == "allow", 1).when(F.col("ruled") == "block", 0).alias("good")), z
    )
    by_reputation = F.when(F.col("reputation_high") < min_good, "block").otherwise("allow")
    return parts.join(reputation, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_reputation).alias("verdict"), "reputation"
    )


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page of ``pages`` by the default rules and host reputation."""
    return judge_urls(read_table(spark, data_dir, "pages"))
