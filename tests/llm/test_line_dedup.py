import random
import re
from collections import Counter
from contextlib import contextmanager
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, records
from tickloom.llm import line_dedup
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.line_summaries import hashed_lines, line_summaries


def brute_force_line_dedup(rows, threshold):
    seen = set()
    results = {}
    min_similarity = Fraction(str(threshold))
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = (text or "").split("\n"), []
        for index, line in enumerate(lines):
            if words := frozenset(re.findall(r"[^\x20\x09-\x0d]+", line)):
                overlaps = ((len(words & other), len(other)) for other in seen)
                if any(
                    n and n >= min_similarity * (len(words) + size - n)
                    for n, size in overlaps
                ):
                    removed.append(index)
                seen.add(words)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = (doc_id, text and deduped_text, tuple(removed))
    return Counter(results[row] for row in rows)


def collect_results(df):
    return Counter(
        (row.doc_id, row.text, tuple(row.removed_lines)) for row in df.collect()
    )


@pytest.mark.parametrize(("threshold", "rarity_bits"), [(0.8, 20), (0.55, 3)])
def test_line_dedup_matches_brute_force(spark, threshold, rarity_bits):
    rng = random.Random(6)
    originals = [
        generate_text(rng, size) for size in (4, 5, 9, 10, 18, 40, 130, 170, 400, 700)
    ]

    def generate_line():
        if rng.random() < 0.3:
            return rng.choice(" \t").join(rng.sample("abcdefghi", rng.randint(0, 7)))
        words = rng.choice(originals).split(" ")
        words = rng.sample(words, len(words) - rng.randint(0, len(words) // 5))
        return replace_random_words(
            rng, " ".join(words), rng.randint(0, len(words) // 6)
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(5)))
        for doc_id in range(-20, 100)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 900),
        rows[3],
        rows[3],
        (None, f"only here\n{originals[5]}\r\n"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = remove_repeated_lines(docs, threshold, rarity_bits)
    assert collect_results(deduped) == brute_force_line_dedup(rows, threshold)
    assert deduped.columns == [*docs.columns, "removed_lines"]
    assert list(deduped.select(*CONFLICTING_COLUMNS).first()) == CONFLICTING_COLUMNS


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    lines = ["a b c d", "a b c d e", "a b c d e f", "a b c x", "", "d c b a a"]
    (row,) = remove_repeated_lines(documents(spark, [(1, "\n".join(lines))])).collect()
    assert (row.text, row.removed_lines) == ("a b c d\na b c x\n", [1, 2, 5])


def test_large_near_duplicate_cluster_keeps_one_line(spark):
    line = generate_text(random.Random(7), 40)
    rows = [(doc_id, f"{line} variant{doc_id}\nfooter") for doc_id in range(20_000)]
    deduped = remove_repeated_lines(documents(spark, rows))
    assert records(deduped.where("text != ''"), "doc_id", "text") == rows[:1]


def test_very_long_lines_are_compared_without_truncation(spark):
    words = [f"w{index}" for index in range(100_000)]
    lines = [" ".join(words[start : start + 70_000]) for start in (0, 7_000, 30_000)]
    deduped = remove_repeated_lines(documents(spark, list(enumerate(lines))))
    assert records(deduped, "doc_id", "removed_lines") == [(0, []), (1, [0]), (2, [])]


def test_identical_lines_are_summarized_once(spark, monkeypatch):
    line_counts = []

    def line_summaries_spy(lines, token_order, min_similarity):
        line_counts.append(lines.count())
        return line_summaries(lines, token_order, min_similarity)

    monkeypatch.setattr(line_dedup, "line_summaries", line_summaries_spy)
    rows = [(doc_id, f"a b c\nown{doc_id}\na b c") for doc_id in (0, *range(20))]
    deduped = remove_repeated_lines(documents(spark, rows))
    assert collect_results(deduped) == brute_force_line_dedup(rows, 0.8)
    assert sum(line_counts) == 21


@pytest.mark.parametrize("threshold", [0.8, 0.2])
def test_lines_are_compared_across_size_bands(spark, threshold):
    size_pairs = [
        (short, long) for short in range(1, 34) for long in (2, 4, 5, 8, 15, 16, 32, 35)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                " ".join(f"{doc_id}.{word}" for word in range(size)) for size in sizes
            ),
        )
        for doc_id, sizes in enumerate(
            [*size_pairs, (103, 128), (102, 128), (256, 205), (256, 52)]
        )
    ]
    deduped = remove_repeated_lines(documents(spark, rows), threshold)
    assert collect_results(deduped) == brute_force_line_dedup(rows, threshold)


def test_hash_collisions_do_not_merge_distinct_lines(spark, monkeypatch):
    @contextmanager
    def hash_with_collisions(texts):
        with hashed_lines(texts) as lines:
            yield lines.withColumn("digest", lines.digest * 0)

    monkeypatch.setattr(line_dedup, "hashed_lines", hash_with_collisions)
    rows = [(1, "a b c\nd e f"), (1, "a b c\nd e f"), (2, "d e f\ng h")]
    deduped = remove_repeated_lines(documents(spark, rows))
    assert collect_results(deduped) == brute_force_line_dedup(rows, 0.8)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_plans_contain_no_python_udfs(spark, monkeypatch):
    session = spark.newSession()
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        if df.sparkSession is session:
            plans.append(get_query_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    deduped = remove_repeated_lines(
        documents(session, [(1, "a b c d\na b c d e\na b c d")])
    )
    assert records(deduped, "text", "removed_lines") == [("a b c d", [1, 2])]
    assert plans
    assert not re.findall(
        r"\w+(?:InArrow|InPandas|EvalPython)", "".join(plans) + get_query_plan(deduped)
    )
