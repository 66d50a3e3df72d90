import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df
from tickloom.llm.token_counts import (
    TokenRollup,
    count_tokens,
    as_deletes,
    as_inserts,
    as_updates,
    token_totals,
)
from tickloom.llm.tokenizer import Tokenizer

COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens bigint"


def collect_totals(df):
    return {tuple(row)[:3]: list(row)[3:] for row in df.collect()}


def reference_totals(rows, tokenizer):
    totals = defaultdict(lambda: [0, 0])
    counts = (
        tokenizer.load().count(pa.array([row[1] or "" for row in rows])).to_pylist()
    )
    for (_, _, lang, source), count in zip(rows, counts):
        totals[source, lang, tokenizer.version][0] += 1
        totals[source, lang, tokenizer.version][1] += count
    return totals


def test_null_and_empty_texts_count_as_documents(spark, tmp_path):
    documents(spark, make_edge_case_rows(1)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    totals = token_totals(spark, str(tmp_path))
    assert collect_totals(totals) == reference_totals(
        make_edge_case_rows(1), Tokenizer.named()
    )


def test_incremental_totals_match_full_recompute(spark, tmp_path):
    rng = random.Random(11)
    default_bpe = Tokenizer.named()
    piece_bpe = Tokenizer.named("piece_bpe_32k.model")
    rows = [
        (n, generate_text(rng, 30), rng.choice(["en", "de"]), rng.choice("ab"))
        for n in range(40)
    ]
    rows += [
        *make_edge_case_rows(900),
        rows[-1],
        (77, generate_text(rng, 30_000), "en", "long"),
    ]
    deleted = [(50, "the only one of its source", "fr", "c"), *rows[:5]]
    before = rows[5:10]
    after = [
        (doc_id, f"{text} and more", "es", source) for doc_id, text, _, source in before
    ]
    final = after + rows[10:]

    def make_counts_df(batch_rows, tokenizer=default_bpe):
        return count_tokens(
            with_conflicting_columns(documents(spark, batch_rows)), tokenizer
        )

    batches = [
        as_inserts(make_counts_df([deleted[0], *rows])),
        as_deletes(make_counts_df(deleted)).union(
            as_updates(make_counts_df(before), make_counts_df(after))
        ),
        as_inserts(make_counts_df([])),
        as_inserts(make_counts_df(final, piece_bpe)),
    ]
    for batch_id, changes in enumerate(batches):
        rollup = TokenRollup(spark, str(tmp_path))
        assert rollup.commit(changes, batch_id)
        assert not rollup.commit(changes, batch_id) and not rollup.commit(batches[0], 0)
    assert collect_totals(rollup.totals()) == reference_totals(
        final, default_bpe
    ) | reference_totals(final, piece_bpe)
    assert collect_totals(rollup.totals(after_batch=0)) == reference_totals(
        [deleted[0], *rows], default_bpe
    )
    net_change = (
        spark.read.parquet(str(tmp_path)).agg(F.sum("document_change")).first()[0]
    )
    assert net_change == 2 * len(final)


def test_failed_or_rejected_batch_leaves_totals_unchanged(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    counts = make_df(spark, [("a", "en", "v1", 5)], COUNTS_SCHEMA)
    assert rollup.totals().collect() == []
    rollup.commit(as_inserts(counts), 0)
    failing_df = counts.withColumn("n_tokens", raise_error("source").cast("bigint"))
    with pytest.raises(PySparkException):
        rollup.commit(as_inserts(failing_df), 1)
    with pytest.raises(ValueError, match="never added"):
        rollup.commit(as_deletes(counts.union(counts)), 1)
    with pytest.raises(ValueError, match="must come before"):
        rollup.commit(as_inserts(counts), 2)
    assert rollup.commit(as_inserts(counts), 1)
    assert collect_totals(rollup.totals()) == {("a", "en", "v1"): [2, 10]}


def test_rollup_works_as_foreach_batch_sink(spark, tmp_path):
    rollup = TokenRollup(spark, f"{tmp_path}/totals")
    for tokens in (3, None):
        batch_df = make_df(spark, [(None, None, "v1", tokens)], COUNTS_SCHEMA)
        batch_df.write.parquet(f"{tmp_path}/counts", mode="append")
        changes = as_inserts(
            spark.readStream.schema(COUNTS_SCHEMA).parquet(f"{tmp_path}/counts")
        )
        writer = changes.writeStream.foreachBatch(rollup.commit).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()
    assert collect_totals(rollup.totals()) == {(None, None, "v1"): [2, 3]}
