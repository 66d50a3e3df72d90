"""Token shards in training order, which a trainer can read sequentially and resume at any slot.

Documents are tokenized once, shuffled, and concatenated into one stream with an end-of-text token
after each. The stream is split into fixed-length sequences, and a keyed Feistel permutation assigns
each sequence a slot (its position in training order). Each shard holds a contiguous slot range, so
slots map directly to byte offsets. The output is byte-identical for the same documents and key,
regardless of input partitioning.

An output folder contains `shard-NNNNNNN.bin` (raw little-endian token IDs), the Parquet tables
`documents` (stream offsets) and `shards` (checksums), and `layout.json`, which is written last.
"""

import hashlib
import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.llm.arrays import (
    lengths_to_row_indices,
    pack_bytes,
    pack_lists,
    lengths_to_positions,
    unpack_bytes,
)
from tickloom.llm.binary_files import create_output_folder, open_file, publishing
from tickloom.llm.permutation import FeistelPermutation
from tickloom.llm.tables import (
    document_key,
    load_documents,
    shuffle_partitions,
    materialize,
)
from tickloom.llm.tokenizer import Encoder, Tokenizer
from tickloom.sources.files import Files
from tickloom.sources.workspace import new_run_dir

DEFAULT_SHUFFLE_KEY = "epoch-0"
SEQUENCE_LENGTH = 2048

# Number of buckets in the distributed prefix sum. Only bucket totals are collected to the driver.
_STREAM_BUCKETS = 2**14
_ROWS_PER_READ = 512


@dataclass(frozen=True)
class Layout:
    """Metadata needed to read a folder of shards."""

    tokenizer: str
    id_type: str
    end_of_text: int
    token_count: int
    sequence_length: int
    shard_sequences: int
    key: str

    @classmethod
    def read(cls, folder: str) -> Self:
        with open_file(f"{folder}/layout.json") as file:
            return cls(**json.loads(file.read()))

    @property
    def sequence_count(self) -> int:
        return -(-self.token_count // self.sequence_length)

    @property
    def shard_count(self) -> int:
        return -(-self.sequence_count // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The invertible mapping from a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequence_count, self.key)

    def slots_of(self, shard: int) -> range:
        first_slot = shard * self.shard_sequences
        return range(
            first_slot, min(first_slot + self.shard_sequences, self.sequence_count)
        )


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    key: str = DEFAULT_SHUFFLE_KEY,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_sequences: int = 8192,
    waves: int = 2,
) -> Layout:
    """Tokenize all documents and write them as shards to `folder`, which must be new or empty.

    Tokens are shuffled over the network only once. The shuffle runs as `waves` sequential passes
    over slot ranges, so executors only need enough local disk for one pass.

    Null and empty texts are skipped, and long texts span multiple sequences without truncation.
    Duplicate rows are kept and positioned independently, and null IDs are allowed. The stream's
    last sequence is padded with end-of-text tokens. Empty input produces no shards.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    spark = docs.sparkSession
    encoder = tokenizer.load()
    target = create_output_folder(spark, folder)
    staging_dir = new_run_dir(spark, "tokens")
    doc_lengths = materialize(
        _tokenize_documents(docs, tokenizer, encoder), staging_dir
    ).selectExpr(
        "doc_id",
        "key",
        "n_tokens",
        "_metadata.file_name AS file",
        "_metadata.row_index AS row",
    )
    doc_offsets, token_count = _assign_stream_offsets(doc_lengths, key)
    layout = Layout(
        tokenizer.version,
        encoder.id_type.str,
        encoder.end_of_text,
        token_count,
        sequence_length,
        shard_sequences,
        key,
    )
    materialize(
        doc_offsets.select("doc_id", "start", "n_tokens"), f"{folder}/documents"
    )
    staging_uri = Files(spark, staging_dir).uri(staging_dir)
    shards_per_wave = max(1, -(-layout.shard_count // waves))
    for wave, first_shard in enumerate(range(0, layout.shard_count, shards_per_wave)):
        shards = range(
            first_shard, min(first_shard + shards_per_wave, layout.shard_count)
        )
        segments = _pieces(doc_offsets, staging_uri, layout, shards).union(
            _make_padding(spark, layout, shards)
        )
        manifest = _partition_by_slot_range(segments, shards).mapInArrow(
            partial(_write_range, target, layout),
            "shard bigint, file string, sha256 string",
        )
        materialize(manifest, f"{folder}/shards/wave={wave}")
    with publishing(f"{target}/layout.json") as file:
        file.write(json.dumps(asdict(layout), indent=2).encode())
    return layout


def iter_sequences(
    folder: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the training sequences in slots [start, stop) as 2-D arrays, one sequence per row.

    `folder` must be an absolute path or a URI. Data before `start` is not read.
    """
    layout = Layout.read(folder)
    stop = layout.sequence_count if stop is None else min(stop, layout.sequence_count)
    for shard in range(
        start // layout.shard_sequences, -(-stop // layout.shard_sequences)
    ):
        slots = layout.slots_of(shard)
        end = min(stop, slots.stop)
        with open_file(f"{folder}/{_shard_name(shard)}") as file:
            for slot in range(max(start, slots.start), end, _ROWS_PER_READ):
                count = min(_ROWS_PER_READ, end - slot)
                data = file.read_at(
                    count * layout.stride, (slot - slots.start) * layout.stride
                )
                yield np.frombuffer(data, layout.id_type).reshape(
                    count, layout.sequence_length
                )


def read_shards(
    spark: SparkSession, folder: str, with_tokens: bool = True
) -> DataFrame:
    """Read one row per slot with its location, `sequence` index, checksum and optional `tokens`."""
    folder = Files(spark, folder).uri(folder)
    layout = Layout.read(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slots, rows_read = layout.slots_of(shard), 0
            for block in iter_sequences(folder, slots.start, slots.stop):
                row_indices = rows_read + np.arange(len(block))
                rows_read = rows_read + len(block)
                columns = {
                    "slot": slots.start + row_indices,
                    "shard": np.full(len(block), shard),
                    "byte_offset": row_indices * layout.stride,
                    "sequence": layout.order.backward(slots.start + row_indices),
                    "crc32": [zlib.crc32(sequence) for sequence in block],
                }
                if with_tokens:
                    bounds = np.arange(len(block) + 1) * layout.sequence_length
                    columns["tokens"] = pack_lists(
                        block.ravel().astype(np.int32), bounds
                    )
                yield pa.record_batch(columns)

    schema = (
        "slot bigint, shard bigint, byte_offset bigint, sequence bigint, crc32 bigint"
    )
    schema += ", tokens array<int>" if with_tokens else ""
    return spark.range(layout.shard_count).mapInArrow(read_partition, schema)


def describe_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read back each slot's metadata and add its `doc_ids` and `n_tokens` (excluding padding)."""
    seq_len = Layout.read(Files(spark, folder).uri(folder)).sequence_length
    start = col("start")
    end = col("start") + col("n_tokens")
    spanned_sequences = expr(
        f"sequence(start div {seq_len}, (start + n_tokens - 1) div {seq_len})"
    )
    seq_start = col("sequence") * seq_len
    sequence_stats = (
        spark.read.parquet(f"{folder}/documents")
        .withColumn("sequence", explode(spanned_sequences))
        .groupBy("sequence")
        .agg(
            F.sum(least(end, seq_start + seq_len) - greatest(start, seq_start)).alias(
                "n_tokens"
            ),
            sort_array(collect_list(struct(start, "doc_id")))["doc_id"].alias(
                "doc_ids"
            ),
        )
    )
    slots = read_shards(spark, folder, with_tokens=False)
    # Force a sort-merge join: Spark would size `slots` from the small shard list and broadcast it.
    joined = slots.hint("merge").join(sequence_stats, "sequence")
    return joined.select(*slots.columns, "n_tokens", "doc_ids")


def training_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    vocabulary: str | None = None,
    key: str = DEFAULT_SHUFFLE_KEY,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write all documents as shuffled token shards, then read them back and summarize each slot.

    `folder` defaults to a new run directory in the shared workspace. `vocabulary` is the path to a
    tokenizer file.
    """
    folder = folder or new_run_dir(spark, "shards")
    tokenizer = Tokenizer.from_file(vocabulary) if vocabulary else Tokenizer.named()
    write_shards(
        load_documents(spark, data_dir), folder, tokenizer, key, sequence_length
    )
    return describe_shards(spark, folder)


def _tokenize_documents(
    docs: DataFrame, tokenizer: Tokenizer, encoder: Encoder
) -> DataFrame:
    eot = lit(np.array(encoder.end_of_text, encoder.id_type).tobytes())
    return (
        docs.filter(col("text") != "")
        .select(
            "doc_id",
            document_key(),
            concat(tokenizer.ids_of_text(), eot).alias("tokens"),
        )
        .withColumn(
            "n_tokens", expr(f"octet_length(tokens) div {encoder.id_type.itemsize}")
        )
    )


def _assign_stream_offsets(doc_lengths: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return each row's `start` offset in the stream shuffled by `key`, and the stream length."""
    # Number duplicates per file to avoid skew from sending all copies of a document to one task.
    file_window = Window.partitionBy("key").orderBy("file")
    preceding_count = (F.sum("count").over(file_window) - col("count")).alias("earlier")
    rank_offsets = (
        doc_lengths.groupBy("key", "file")
        .count()
        .select("key", "file", preceding_count)
    )
    rank_in_file = row_number().over(Window.partitionBy("key", "file").orderBy("row"))
    bucketed = materialize(
        doc_lengths.join(rank_offsets, ["key", "file"])
        .withColumn("repeat", col("earlier") + rank_in_file)
        .withColumn("lot", xxhash64(lit(key), "key", "repeat"))
        .withColumn("stretch", pmod("lot", lit(_STREAM_BUCKETS)))
    )
    totals = (
        bucketed.groupBy("stretch").agg(F.sum("n_tokens")).toArrow().sort_by("stretch")
    )
    lengths = totals[1].to_numpy()
    bucket_offsets = pa.table(
        {"stretch": totals["stretch"], "base": np.cumsum(lengths) - lengths}
    )
    bucket_window = Window.partitionBy("stretch").orderBy("lot", "key", "repeat")
    start = col("base") + F.sum("n_tokens").over(bucket_window) - col("n_tokens")
    doc_offsets = bucketed.join(
        broadcast(doc_lengths.sparkSession.createDataFrame(bucket_offsets)), "stretch"
    )
    doc_offsets = doc_offsets.select(
        "doc_id", "file", "row", "n_tokens", start.alias("start")
    )
    return materialize(doc_offsets), int(lengths.sum())


def _pieces(
    doc_offsets: DataFrame, staging_uri: str, layout: Layout, shards: range
) -> DataFrame:
    """Split staged documents at sequence boundaries and keep the segments that fall in `shards`.

    Only the offsets are shuffled, to the task that reads each file. A join would shuffle all tokens.
    """
    seq_len = layout.sequence_length

    def split_documents(tokens: pa.Array, starts: np.ndarray) -> pa.RecordBatch:
        data, offsets = unpack_bytes(tokens)
        ids = data.view(layout.id_type)
        offsets = offsets // ids.itemsize
        segment_counts = (
            (starts + np.diff(offsets) - 1) // seq_len - starts // seq_len + 1
        )
        doc_indices = lengths_to_row_indices(segment_counts)
        sequences = starts[doc_indices] // seq_len + lengths_to_positions(
            segment_counts
        )
        segment_starts = np.maximum(starts[doc_indices], sequences * seq_len)
        bounds = np.append(
            offsets[doc_indices] + segment_starts - starts[doc_indices], len(ids)
        )
        slots = layout.order.forward(sequences)
        shard = slots // layout.shard_sequences
        position = slots * seq_len + segment_starts % seq_len
        segments = {
            "shard": shard,
            "position": position,
            "tokens": pack_bytes(ids, bounds),
        }
        return pa.record_batch(segments).filter(
            (shard >= shards.start) & (shard < shards.stop)
        )

    def split_file(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row_offsets = pa.Table.from_batches(
            batch.select(["row", "start"]) for batch in batches
        )
        starts = row_offsets.sort_by("row")["start"].to_numpy()
        with open_file(f"{staging_uri}/{key[0].as_py()}") as file:
            reader = pq.ParquetFile(file, buffer_size=2**20)
            for batch in reader.iter_batches(
                _ROWS_PER_READ, columns=["tokens"], use_threads=False
            ):
                yield split_documents(batch["tokens"], starts[: len(batch)])
                starts = starts[len(batch) :]

    # An explicit partition count stops AQE from coalescing partitions because their input is small.
    num_partitions = shuffle_partitions(doc_offsets.sparkSession)
    by_file = (
        doc_offsets.select("file", "row", "start")
        .repartition(num_partitions, "file")
        .groupBy("file")
    )
    return by_file.applyInArrow(
        split_file, "shard bigint, position bigint, tokens binary"
    )


def _make_padding(spark: SparkSession, layout: Layout, shards: range) -> DataFrame:
    """Return the padding segment for the stream's last sequence, if it falls in `shards`."""
    pad_length = -layout.token_count % layout.sequence_length
    slot = int(layout.order.forward([layout.sequence_count - 1])[0])
    shard = slot // layout.shard_sequences
    position = (slot + 1) * layout.sequence_length - pad_length
    tokens = np.full(pad_length, layout.end_of_text, layout.id_type).tobytes()
    df = spark.range(int(pad_length > 0 and shard in shards), numPartitions=1)
    return df.select(lit(shard), lit(position), lit(tokens))


def _partition_by_slot_range(segments: DataFrame, shards: range) -> DataFrame:
    """Range-partition on shard boundaries and sort. Slots are dense, so no sampling is needed."""
    num_partitions = min(len(shards), shuffle_partitions(segments.sparkSession))
    partition_id = expr(
        f"int((shard - {shards.start}) * {num_partitions} div {len(shards)})"
    )
    return segments.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "position"
    )


def _write_range(
    target: str, layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_by_shard() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            for shard in batch["shard"].unique():
                yield shard.as_py(), batch.filter(pc.equal(batch["shard"], shard))

    bytes_per_token = np.dtype(layout.id_type).itemsize
    for shard, shard_batches in groupby(split_by_shard(), itemgetter(0)):
        name = _shard_name(shard)
        digest = hashlib.sha256()
        slots = layout.slots_of(shard)
        next_offset = slots.start * layout.stride
        is_contiguous = True
        with publishing(f"{target}/{name}") as file:
            for _, segments in shard_batches:
                data, offsets = unpack_bytes(segments["tokens"])
                starts = segments["position"].to_numpy() * bytes_per_token
                is_contiguous &= np.array_equal(starts, next_offset + offsets[:-1])
                next_offset += len(data)
                file.write(data)
                digest.update(data)
            if not is_contiguous or next_offset != slots.stop * layout.stride:
                raise RuntimeError(
                    f"the pieces of shard {shard} leave a gap or overlap"
                )
        yield pa.record_batch(
            {"shard": [shard], "file": [name], "sha256": [digest.hexdigest()]}
        )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"
