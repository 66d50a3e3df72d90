"""URL filtering by allow/block rules and by host reputation learned from labelled pages.

A host's bad-page rate has a hierarchical beta prior: hosts are shrunk toward their registered
domain, domains toward their public suffix, and suffixes toward the global rate. The prior strength
at each level is estimated from the data (empirical Bayes). As a result, a single bad page does not
block a host, while a new host under a bad domain starts with a high prior.

Only built-in DataFrame functions are used. All aggregations use partial aggregation, and all joins
tolerate skewed keys.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from tickloom.llm.beta import beta_lower_bound
from tickloom.llm.tables import load_labels, load_pages, materialize
from tickloom.operators.joins import lookup_join


class Rule(NamedTuple):
    """Matches a host and all its subdomains, for paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Common multi-label public suffixes. Top-level domains count as suffixes without being listed.
COMPOUND_SUFFIXES = """
    ac.uk co.uk gov.uk org.uk com.au net.au org.au com.br com.cn co.in co.jp co.kr com.mx co.nz
    com.tr co.za blogspot.com github.io
""".split()

# Minimum and maximum prior strength, as a pseudo-count of labelled pages.
_PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#` (empty if none)."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#` (empty if there is no `://`)."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def compute_host_reputation(
    pages: DataFrame,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate each host's posterior bad-page rate from the `url` and `is_bad` columns.

    Unlabelled rows (null `is_bad`) only add their host to the output. Returns `site` (the host
    without userinfo, port or trailing dot), `domain`, `suffix`, the counts `labelled` and `bad`,
    the posterior mean `bad_rate`, and the lower bound `bad_rate_floor`, which the true rate exceeds
    with probability `confidence`. Rows are not deduplicated. With no labels, all means are 0.5.
    """
    counts = pages.groupBy(_normalize_host(url_host(col("url"))).alias("site")).agg(
        F.count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    host_counts = materialize(
        counts.withColumns(_domain_hierarchy(col("site"), suffixes))
    )
    domain_counts = materialize(
        _aggregate_counts(host_counts, "domain", "suffix", "root")
    )
    suffix_counts = materialize(_aggregate_counts(domain_counts, "suffix", "root"))
    uniform_prior = {"prior": lit(0.5), "strength": lit(2.0)}
    level = _aggregate_counts(suffix_counts, "root").withColumns(uniform_prior)
    for children, parent_key in (
        (suffix_counts, "root"),
        (domain_counts, "suffix"),
        (host_counts, "domain"),
    ):
        level = _with_priors(children, level, parent_key)
    alpha = col("strength") * col("prior") + col("bad")
    beta = col("strength") + col("labelled") - alpha
    return level.select(
        *("site", "domain", "suffix", "labelled", "bad"),
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_lower_bound(alpha, beta, confidence).alias("bad_rate_floor"),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Return the host, path, matching rule and verdict for each (`page_id`, `url`) row.

    The longest matching rule applies, with ties broken by list order. If none matches, a page is
    blocked when its host's `bad_rate_floor` exceeds `max_bad_rate`; hosts missing from `reputation`
    are allowed. Null and malformed URLs map to the empty host. All rows are kept, even duplicates.
    """
    url = col("url")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    rates = reputation.select("site", "bad_rate", "bad_rate_floor")
    scored = lookup_join(
        parsed.withColumn("site", _normalize_host(col("host"))), rates, ["site"], "left"
    )
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    reputation_verdict = when(col("bad_rate_floor") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return scored.select(
        *("page_id", "host", "path"),
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        *("bad_rate", "bad_rate_floor"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to host reputation.

    Pages are joined to documents on the numeric ID at the end of the URL path. A page is bad if
    its document is labelled as toxic or low quality.
    """
    pages = load_pages(spark, data_dir)
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    doc_labels = (
        load_labels(spark, data_dir)
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("is_bad"))
    )
    doc_id = regexp_extract(url_path(col("url")), r"/(\d+)(?:/|\.\w+)?$", 1)
    page_docs = pages.select("url", doc_id.try_cast("bigint").alias("doc_id"))
    labelled = lookup_join(page_docs, doc_labels, ["doc_id"], "left")
    return classify_urls(pages, compute_host_reputation(labelled), SITE_RULES)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _domain_hierarchy(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive a host's registered domain and public suffix. An IP address is its own domain."""
    domain = substring_index(site, ".", -2)
    suffix = substring_index(site, ".", -1)
    for num_labels in sorted({name.count(".") + 1 for name in suffixes}):
        candidate_suffix = substring_index(site, ".", -num_labels)
        is_listed = candidate_suffix.isin(*suffixes)
        domain = when(is_listed, substring_index(site, ".", -num_labels - 1)).otherwise(
            domain
        )
        suffix = when(is_listed, candidate_suffix).otherwise(suffix)
    is_ip_address = site.rlike(r"(^|\.)\d+\z|\]\z")
    return {
        "domain": when(is_ip_address, site).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "root": lit(""),
    }


def _aggregate_counts(children: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("labelled", "bad"))
    return children.groupBy(*keys).agg(*sums)


def _with_priors(children: DataFrame, parents: DataFrame, parent_key: str) -> DataFrame:
    """Centre each child's prior on its parent's posterior mean, excluding the child's own pages."""
    parent_posteriors = parents.select(
        parent_key,
        (col("strength") * col("prior") + col("bad")).alias("parent_bad"),
        (col("strength") + col("labelled")).alias("parent_labelled"),
    )
    prior = (col("parent_bad") - col("bad")) / (
        col("parent_labelled") - col("labelled")
    )
    strength = lit(_estimate_prior_strength(children, parent_key))
    return lookup_join(children, parent_posteriors, [parent_key]).select(
        *children.columns, prior.alias("prior"), strength.alias("strength")
    )


def _estimate_prior_strength(children: DataFrame, parent_key: str) -> float:
    """Estimate alpha + beta from the overdispersion among siblings (method of moments)."""
    count = col("labelled").cast("double")
    sibling_stats = (
        children.filter(count > 0)
        .groupBy(parent_key)
        .agg(
            (F.count("*") - 1).alias("freedom"),
            F.sum(count).alias("pages"),
            (F.sum("bad") / F.sum(count)).alias("rate"),
            F.sum(col("bad") ** 2 / count).alias("squared_rates"),
            F.sum(count**2).alias("squared_sizes"),
        )
    )
    excess_var, scale = sibling_stats.selectExpr(
        "sum(squared_rates - pages * rate * rate - freedom * rate * (1 - rate))",
        "sum(rate * (1 - rate) * (pages - squared_sizes / pages - freedom))",
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if scale is None or scale < 1e-9:
        return min_strength
    return (
        min(max(scale / excess_var - 1, min_strength), max_strength)
        if excess_var > 0
        else max_strength
    )


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("name"), verdict.alias("verdict")))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)
