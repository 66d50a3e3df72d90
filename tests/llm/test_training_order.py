import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.permutation import FeistelPermutation
from tickloom.llm.tokenizer import Tokenizer
from tickloom.llm.training_order import (
    Layout,
    describe_shards,
    iter_sequences,
    read_shards,
    write_shards,
)

SMALL_SHARD_OPTIONS = {"sequence_length": 64, "shard_sequences": 50}
DUPLICATE_DOCUMENT = (7, "One document that a third of all rows repeat.")


def corpus():
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 150))) for doc_id in range(100, 160)
    ]
    return [
        *rows,
        (5, generate_text(rng, 20_000)),
        *make_edge_case_rows(900),
        *[DUPLICATE_DOCUMENT] * 36,
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("with space") / "shards"
    docs = with_conflicting_columns(documents(spark, corpus()))
    write_shards(docs, str(shard_dir), Tokenizer.named(), **SMALL_SHARD_OPTIONS)
    return shard_dir


def slots_of(shard_dir, *bounds):
    return np.concatenate(list(iter_sequences(str(shard_dir), *bounds)))


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "a")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.forward([size])


def test_permutation_is_uncorrelated_and_key_dependent():
    indices = np.arange(20_000)
    shuffled_a, shuffled_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    correlations = np.corrcoef(
        [indices, shuffled_a, shuffled_b, np.roll(shuffled_a, 1)]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03
    large_permutation = FeistelPermutation(10**15, "a")
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**15 - 1]))
    ) == [0, 10**15 - 1]


def test_documents_round_trip_through_shards(spark, folder):
    layout = Layout.read(str(folder))
    encoder = Tokenizer.named().load()
    stream = slots_of(folder)[
        layout.order.forward(np.arange(layout.sequence_count))
    ].ravel()
    spans = spark.read.parquet(f"{folder}/documents").orderBy("start").collect()
    ends = [span.start + span.n_tokens for span in spans]
    assert [span.start for span in spans] == [0, *ends[:-1]]
    assert set(stream[np.array(ends) - 1]) | set(stream[ends[-1] :]) == {
        layout.end_of_text
    }
    actual = Counter(
        (span.doc_id, stream[span.start : end - 1].tobytes())
        for span, end in zip(spans, ends)
    )
    rows = [row for row in corpus() if row[1]]
    encoded = encoder.encode(pa.array([row[1] for row in rows])).to_pylist()
    assert actual == Counter(zip((row[0] for row in rows), encoded))
    duplicate_positions = [
        index
        for index, span in enumerate(spans)
        if span.doc_id == DUPLICATE_DOCUMENT[0]
    ]
    assert duplicate_positions[-1] - duplicate_positions[0] > 2 * len(
        duplicate_positions
    )


def test_shards_have_fixed_stride_and_support_random_access(spark, folder):
    layout = Layout.read(str(folder))
    sequences = slots_of(folder)
    files = sorted(folder.glob("shard-*.bin"))
    assert {file.stat().st_size for file in files[:-1]} == {50 * layout.stride}
    assert np.array_equal(slots_of(folder, 137), sequences[137:])
    assert np.array_equal(slots_of(folder, 49, 101), sequences[49:101])
    checksums = {
        row.file: row.sha256 for row in spark.read.parquet(f"{folder}/shards").collect()
    }
    assert checksums == {
        file.name: hashlib.sha256(file.read_bytes()).hexdigest() for file in files
    }


def test_spark_reader_matches_local_reader(spark, folder):
    rows = read_shards(spark, str(folder)).orderBy("slot").collect()
    assert [row.tokens for row in rows] == slots_of(folder).tolist()
    slot_metadata = describe_shards(spark, str(folder)).collect()
    assert sorted(row.slot for row in slot_metadata) == list(range(len(rows)))
    assert (
        sum(row.n_tokens for row in slot_metadata)
        == Layout.read(str(folder)).token_count
    )
    doc_ids = {doc_id for row in slot_metadata for doc_id in row.doc_ids}
    assert doc_ids == {row[0] for row in corpus() if row[1]}


def test_output_is_independent_of_partitioning_and_wave_count(spark, folder, tmp_path):
    docs = documents(spark, corpus()[::-1], partitions=5)
    write_shards(docs, str(tmp_path), Tokenizer.named(), waves=1, **SMALL_SHARD_OPTIONS)
    assert np.array_equal(slots_of(tmp_path), slots_of(folder))


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path), Tokenizer.named()).shard_count
        == 0
    )
    assert describe_shards(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), str(tmp_path), Tokenizer.named())
