import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df
from tickloom.llm.tables import BENCHMARK_SCHEMA, LABELS_SCHEMA, materialize
from tickloom.llm.training_order import Layout


@pytest.fixture
def corpus_dir(spark, tmp_path):
    """Write clean (ids 0-99), low-quality (1xx), duplicate (2xx) and contaminated (3xx) docs."""
    rng = random.Random(16)
    languages = ["en"] * 70 + ["de", "fr", "es"] * 10
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    benchmark_item = generate_text(rng, 30)
    rows += [
        (100, generate_text(rng, 200).upper().replace(" ", "!! ")),
        *make_edge_case_rows(101),
    ]
    rows += [
        (200, rows[0][1]),
        (201, replace_random_words(rng, rows[1][1], 2)),
        rows[2],
    ]
    rows += [
        (300, f"{generate_text(rng, 100)} {benchmark_item} {generate_text(rng, 100)}")
    ]
    tables = {
        "documents": documents(spark, rows),
        "benchmark": make_df(spark, [(1, benchmark_item)], BENCHMARK_SCHEMA),
        "labels": make_df(
            spark, [(doc_id, 1, 0) for doc_id in range(0, 100, 2)], LABELS_SCHEMA
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_chained_stages_each_drop_expected_documents(spark, corpus_dir):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    *selection_stages, (_, write_stage) = corpus_pipeline.STAGES
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    clean_ids = list(range(100))
    assert ids_by_stage[:3] == [
        sorted([*clean_ids, 2, 200, 201, 300]),
        [*clean_ids, 300],
        clean_ids,
    ]
    assert (
        set(ids_by_stage[3]) < set(clean_ids)
        and 0.4 < sum(n < 70 for n in ids_by_stage[3]) / len(ids_by_stage[3]) < 0.65
    )
    slots = write_stage(spark, docs, corpus_dir).collect()
    assert {doc_id for slot in slots for doc_id in slot.doc_ids} == set(ids_by_stage[3])


def test_fully_filtered_corpus_produces_no_shards(spark, corpus_dir):
    documents(spark, make_edge_case_rows(1)).write.parquet(
        f"{corpus_dir}/documents.parquet", "overwrite"
    )
    assert (
        corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/shards").collect() == []
    )
    assert Layout.read(f"{corpus_dir}/shards").token_count == 0
