import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import at, make_df, records
from tickloom.llm.loser_tree import merge_runs
from tickloom.llm.tables import PAGES_SCHEMA
from tickloom.llm.warc_records import encode_record, read_records
from tickloom.llm.web_archive import (
    archived_pages,
    build_capture_histories,
    merge_index,
    read_captures,
    read_pages,
    url_key,
    write_archives,
    write_sorted_runs,
)

# Synthetic pages, including a URL that attempts header injection and a payload resembling a WARC record.
EDGE_CASE_PAGES = [
    (1, "http://a.org/", "<p>é\U0001f600</p>"),
    (9, "http://b.org/x y\r\nWARC-Type: request", "<p>é\U0001f600</p>"),
    (None, "http://c.org/é", "<p>é\U0001f600</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (5, "http://long.org/", "".join(random.Random(0).choices("abcdefgh", k=500_000))),
    (6, "http://twice.org/", "twice"),
    (6, "http://twice.org/", "twice"),
]


@given(st.lists(st.lists(st.integers(0, 9)), max_size=11))
def test_loser_tree_merge_matches_stable_sort(values):
    # Alternate int and float runs so that equal values reveal whether ties preserve run order.
    runs = [
        sorted(map((int, float)[index % 2], run)) for index, run in enumerate(values)
    ]
    assert list(map(repr, merge_runs(runs))) == list(map(repr, sorted(sum(runs, []))))


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path, pages):
    make_df(spark, pages, PAGES_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_page_id = max(
            other_id or 0
            for other_id, _, text in pages
            if (text or "").encode() == payload
        )
        type_and_reference = (
            ("response", None) if page_id == max_page_id else ("revisit", max_page_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference))
    actual = archived_pages(spark, str(tmp_path)).collect()
    assert Counter(tuple(row)[:5] for row in actual) == Counter(expected)


def test_merges_crawls_into_histories_and_reads_pages_by_offset(spark, tmp_path):
    rng, pages, runs = random.Random(10), [], []
    for crawl in range(2):
        urls = [f"http://{rng.choice('aaabcdefg')}.org/" for _ in range(150)]
        times = rng.sample(range(crawl, 9000, 2), len(urls))
        rows = [
            (n, url, f"<p>{n % 40}</p>", at(times[n])) for n, url in enumerate(urls)
        ]
        crawl_df = make_df(
            spark, rows, f"{PAGES_SCHEMA}, digest timestamp"
        ).repartition(4)
        archives = write_archives(crawl_df, f"{tmp_path}/{crawl}", col("digest"))
        runs.append(write_sorted_runs(read_captures(archives)))
        pages += rows
    index = merge_index(runs, captures_per_range=30)
    assert (
        index.filter("url_key = 'org,a)/'").select("key_range").distinct().count() > 2
    )

    sorted_captures = sorted((url, time) for _, url, _, time in pages)
    visits = Counter()
    expected = []
    for position, (url, time) in enumerate(sorted_captures):
        expected.append((position, url, time, visits[url]))
        visits[url] += 1
    assert (
        records(
            build_capture_histories(index), "position", "url", "captured_at", "visit"
        )
        == expected
    )
    assert records(
        read_pages(index), "page_id", "url", "html", "captured_at"
    ) == sorted(pages)

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(tmp_path).glob("0/*.gz")
    )
    lines = [line.partition(b": ") for line in decompressed.split(b"\r\n")]
    ids = [value for name, _, value in lines if name == b"WARC-Record-ID"]
    assert len(set(ids)) == decompressed.count(b"WARC/1.1\r\n") == 150
    assert {value for name, _, value in lines if name == b"WARC-Refers-To"} < set(ids)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://me@WWW.News.Example.com:443/A?b=2&a=1#top": "com,example,news)/A?a=1&b=2",
        "http://example.com:8080": "com,example:8080)/",
        "about:blank": "about:blank",
        None: "",
    }
    urls = make_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected_keys


def test_truncated_archive_is_rejected():
    record = encode_record({"WARC-Type": "response"}, b"payload", 7)
    assert [parsed.offset for parsed in read_records(io.BytesIO(record * 2))] == [
        0,
        len(record),
    ]
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(record + record[:-3])))
