import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df, get_query_plan, sample_dir
from tickloom.llm.beta import beta_lower_bound
from tickloom.llm.tables import load_pages
from tickloom.llm.url_filter import (
    SITE_RULES,
    compute_host_reputation,
    classify_urls,
    url_verdicts,
)

LABELLED_URLS_SCHEMA = "url string, is_bad boolean"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "http://a.example.net/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "HTTPS://EXAMPLE.NET/EN/x": ("example.net", "/EN/x", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://net/#x": ("net", "/", "net/", "block"),
    "ftp://m.example.com/de/1#top": (
        "m.example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", "allow"),
    "x/y://Me@host.net:80/p\nq": ("me@host.net:80", "/p\nq", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_urls(host, bad_count, good_count, unlabelled_count=0):
    return [
        (f"http://{host}/", is_bad)
        for is_bad in [True] * bad_count
        + [False] * good_count
        + [None] * unlabelled_count
    ]


def make_pages_df(spark, urls):
    pages = make_df(spark, list(enumerate(urls)), "page_id bigint, url string")
    return pages.withColumns(
        {name: lit(1) for name in ("host", "site", "rule", "bad_rate")}
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    empty_reputation = compute_host_reputation(make_df(spark, [], LABELLED_URLS_SCHEMA))
    pages = make_pages_df(spark, CASES)
    actual = (
        classify_urls(pages.union(pages), empty_reputation, SITE_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [tuple(row)[1:5] for row in actual[::2]] == list(CASES.values())
    assert actual[::2] == actual[1::2]


def test_hosts_inherit_priors_from_domain_and_suffix(spark):
    rows = [
        row for n in range(12) for row in make_labelled_urls(f"h{n}.spam.co.uk", 19, 1)
    ]
    rows += [
        row
        for n in range(36)
        for row in make_labelled_urls(f"h{n}.site{n % 6}.co.uk", 1, 19)
    ]
    rows += [
        row for n in range(30) for row in make_labelled_urls(f"www.site{n}.zip", 10, 0)
    ]
    rows += make_labelled_urls("hacked.site0.co.uk", 190, 10) + make_labelled_urls(
        "unlucky.site1.co.uk", 1, 0
    )
    unlabelled_hosts = [
        "new.spam.co.uk",
        "user@new.site2.co.uk.:8080",
        "www.new.zip",
        "10.0.0.1",
    ]
    rows += [
        row for host in unlabelled_hosts for row in make_labelled_urls(host, 0, 0, 1)
    ] + [(None, True)]
    reputation = compute_host_reputation(make_df(spark, rows, LABELLED_URLS_SCHEMA))
    hosts = [*unlabelled_hosts, "hacked.site0.co.uk", "unlucky.site1.co.uk"]
    verdicts_df = classify_urls(
        make_pages_df(spark, [f"http://{host}/" for host in hosts]), reputation
    )
    verdicts = [row.verdict for row in verdicts_df.orderBy("page_id").collect()]
    assert verdicts == ["block", "allow", "block", "allow", "block", "allow"]
    hierarchy = {row.site: (row.domain, row.suffix) for row in reputation.collect()}
    assert hierarchy["new.site2.co.uk"] == ("site2.co.uk", "co.uk")
    assert hierarchy["10.0.0.1"] == ("10.0.0.1", "")


def test_shrinkage_estimates_have_lower_mse_than_raw_rates(spark):
    rng, true_rates, rows = random.Random(5), {}, []
    for domain in range(60):
        domain_rate = rng.betavariate(2, 4)
        for host in (f"h{index}.d{domain}.com" for index in range(10)):
            true_rates[host], page_count = rng.betavariate(
                20 * domain_rate, 20 * (1 - domain_rate)
            ), rng.randint(1, 12)
            bad_count = sum(rng.random() < true_rates[host] for _ in range(page_count))
            rows += make_labelled_urls(host, bad_count, page_count - bad_count)
    hosts = compute_host_reputation(
        make_df(spark, rows, LABELLED_URLS_SCHEMA)
    ).collect()
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.site]) ** 2 for row in hosts]
    )
    raw_mse = np.mean(
        [(row.bad / row.labelled - true_rates[row.site]) ** 2 for row in hosts]
    )
    assert shrinkage_mse < raw_mse / 3
    assert (
        0.9
        < np.mean([row.bad_rate_floor < true_rates[row.site] for row in hosts])
        < 0.99
    )


def test_posterior_lower_bound_matches_simulated_quantiles(spark):
    shapes = list(product([0.01, 0.1, 0.5, 1.0, 2.5, 9.5, 10.0, 40.0, 1e6], repeat=2))
    bounds_df = make_df(spark, shapes, "a double, b double").select(
        "a", "b", beta_lower_bound(col("a"), col("b"), 0.95)
    )
    for a, b, lower_bound in bounds_df.collect():
        simulated = np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        assert lower_bound == pytest.approx(simulated, abs=0.01)


def test_classifies_all_sample_pages_without_python_udfs(spark):
    verdicts_df = url_verdicts(spark, sample_dir("sf0.01"))
    assert not any(
        keyword in get_query_plan(verdicts_df)
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )
    rows = verdicts_df.collect()
    assert len(rows) == load_pages(spark, sample_dir("sf0.01")).count()
    assert all(0 <= row.bad_rate_floor < row.bad_rate < 1 for row in rows)
