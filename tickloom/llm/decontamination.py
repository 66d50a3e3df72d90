"""Benchmark contamination detection that is robust to reordered passages.

A seed is an n-gram of `min_tile` words. Documents are reduced to excerpts around the seeds that may
occur in a benchmark item, joined to the items on shared seeds, and verified by greedy string
tiling. A document is contaminated if its tiles reach the coverage threshold for any one item.

Words are lowercased runs of letters and digits, so matching ignores punctuation and case. The
benchmark can be arbitrarily large: only a bounded-size Bloom filter is shipped to every task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
)

from tickloom.llm.arrays import pack_lists, mix64
from tickloom.llm.batches import apply_to_texts, make_struct_array
from tickloom.llm.tables import (
    document_key,
    key_documents,
    load_benchmark,
    load_documents,
    materialize,
)
from tickloom.llm.tiling import Tile, greedy_tiles
from tickloom.llm.words import Words, build_char_class_table, rolling_hashes
from tickloom.operators.joins import lookup_join

TILES_SCHEMA = "array<struct<item_start: bigint, text_start: bigint, length: bigint>>"

# Bloom filter bits per seed, capped at 32 MB in total. Saturation only adds false positives.
_BITS_PER_SEED, _MAX_FILTER_BITS = 64, 2**28
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class LeakCriteria:
    """Tiles of at least `min_tile` words must cover `min_coverage` of an item's words."""

    min_tile: int = 4
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_tile must be positive, and min_coverage above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return `key`, `doc_id`, `item_id`, `coverage` and `tiles` per document and leaked item.

    `benchmark` must have `item_id` and `text`. Tiles use zero-based word offsets and are sorted
    longest first. Texts and items that are null or shorter than `min_tile` words never match. Both
    inputs are deduplicated, and ids may be null.
    """
    table = build_char_class_table(r"[\p{L}\p{M}\p{N}]")
    hashed = apply_to_texts(
        partial(_hash_items, table, criteria.min_tile),
        "item_words array<bigint>, seeds array<bigint>",
    )
    items = materialize(
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", hashed.alias("hashed"))
        .select(monotonically_increasing_id().alias("item"), "item_id", "hashed.*")
    )
    excerpt = apply_to_texts(
        partial(
            _extract_candidate_excerpts,
            table,
            criteria.min_tile,
            _build_seed_bloom_filter(items),
        ),
        "words array<bigint>, places array<bigint>, seeds array<bigint>",
    )
    excerpts = materialize(
        docs.select(document_key(), "doc_id", excerpt.alias("excerpt"))
        .select("key", "doc_id", "excerpt.*")
        .filter(array_size("seeds") > 0)
        .dropDuplicates(["key"])
    )
    seeds = excerpts.select("key", explode(array_distinct("seeds")).alias("seed"))
    seed_matches = lookup_join(
        seeds, _select_required_seeds(items, seeds, criteria), ["seed"]
    )
    pairs = (
        seed_matches.select("key", "item")
        .distinct()
        .join(excerpts.drop("seeds"), "key")
    )
    covered_words = aggregate(
        "tiles.length", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return (
        lookup_join(pairs, items.drop("seeds"), ["item"])
        .withColumn(
            "tiles",
            _make_tiling_udf(criteria.min_tile)("item_words", "words", "places"),
        )
        .withColumn("coverage", covered_words / array_size("item_words"))
        .filter(col("coverage") >= criteria.min_coverage)
        .select("key", "doc_id", "item_id", "coverage", "tiles")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's `contaminated` flag, leaked item count and highest-coverage item.

    Ties go to the smallest item_id. Clean rows have coverage 0 and a null item.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("order"), "item_id", "coverage", "tiles")
    )
    leaks = find_leaks(docs, benchmark, criteria).groupBy("key")
    leak_summary = leaks.agg(count("*").alias("n_items"), best_match.alias("best"))
    return lookup_join(
        docs.select("doc_id", document_key()), leak_summary, ["key"], "left"
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *("best.item_id", "best.tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, preserving all columns."""
    contaminated_keys = find_leaks(docs, benchmark, criteria).select("key").distinct()
    return lookup_join(key_documents(docs), contaminated_keys, ["key"], "anti").select(
        "row.*"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status, best-matching benchmark item and coverage."""
    return flag_contamination(
        load_documents(spark, data_dir), load_benchmark(spark, data_dir)
    )


def _casefold_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Case-fold and tokenize texts. Lowercasing alone is not enough: ß uppercases to SS."""
    return Words.split(pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), table)


def _hash_seeds(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, seed starts and seed hashes, skipping seeds that cross text boundaries."""
    hashes = words.hashes()
    text_indices = words.owners
    window_hashes = rolling_hashes(hashes, width)
    starts = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[width - 1 :]
    )
    return hashes, starts, mix64(window_hashes[starts])


def _hash_items(table: np.ndarray, width: int, texts: pa.Array) -> pa.StructArray:
    words = _casefold_words(texts, table)
    hashes, starts, seeds = _hash_seeds(words, width)
    return make_struct_array(
        item_words=pack_lists(hashes.view(np.int64), words.offsets),
        seeds=pack_lists(seeds.view(np.int64), np.searchsorted(starts, words.offsets)),
    )


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the seeds of all benchmark items."""
    seeds = items.select(explode("seeds").alias("seed"))
    num_bits = min(
        2 ** (_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), _MAX_FILTER_BITS
    )
    probes = (
        shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    nonzero_cells = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).cast("int").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    cells = np.zeros(num_bits // 64, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _extract_candidate_excerpts(
    table: np.ndarray, width: int, cells: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    """Extract the seeds that pass the Bloom filter and their words, which cover every possible tile.

    Each contiguous run of words is followed by a 0 sentinel, so no tile can span two runs.
    """
    words = _casefold_words(texts, table)
    hashes, starts, seeds = _hash_seeds(words, width)
    for shift in _PROBE_SHIFTS:
        bit = (seeds >> shift) & (len(cells) * 64 - 1)
        is_set = (cells[bit >> 6] >> (bit & 63)) & 1 == 1
        starts, seeds = starts[is_set], seeds[is_set]
    in_seed = np.zeros(len(hashes), bool)
    in_seed[starts[:, None] + np.arange(width)] = True
    positions = np.flatnonzero(in_seed | np.roll(in_seed, 1))
    offsets = np.searchsorted(positions, words.offsets)
    return make_struct_array(
        words=pack_lists(
            (hashes[positions] * in_seed[positions]).view(np.int64), offsets
        ),
        places=pack_lists(
            positions - np.repeat(words.offsets[:-1], np.diff(offsets)), offsets
        ),
        seeds=pack_lists(seeds.view(np.int64), np.searchsorted(starts, words.offsets)),
    )


def _select_required_seeds(
    items: DataFrame, document_seeds: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Select `seed`s per `item` such that any document leaking the item contains at least one.

    An item's most frequent seeds are pruned while their cumulative coverage is below the threshold,
    so a phrase common to many items and documents does not generate candidate pairs.
    """
    doc_frequencies = document_seeds.groupBy("seed").count()
    length = array_size("item_words").alias("length")
    item_seeds = items.select(
        "item", length, posexplode("seeds").alias("start", "seed")
    )
    frequency_order = desc("count"), "start"
    word_position = explode(sequence("start", col("start") + criteria.min_tile - 1))
    seed_rank = row_number().over(
        Window.partitionBy("item", "word").orderBy(*frequency_order)
    )
    covered_words = count_if("is_new").over(
        Window.partitionBy("item").orderBy(*frequency_order)
    )
    return (
        lookup_join(item_seeds, doc_frequencies, ["seed"])
        .repartition("item")
        .withColumn("word", word_position)
        .withColumn("is_new", seed_rank == 1)
        .withColumn("coverage", covered_words / col("length"))
        .filter(col("coverage") >= criteria.min_coverage)
        .select("item", "seed")
        .distinct()
    )


def _make_tiling_udf(min_tile: int) -> Callable[..., Column]:
    fields = [(name, pa.int64()) for name in Tile._fields]

    def compute_tiles(
        item: pa.ListScalar, words: pa.ListScalar, positions: pa.ListScalar
    ) -> list[Tile]:
        item, words = (
            hashes.values.to_numpy().view(np.uint64) for hashes in (item, words)
        )
        tiles = greedy_tiles(item, words, min_tile)
        return [
            tile._replace(text_start=positions[tile.text_start].as_py())
            for tile in tiles
        ]

    @arrow_udf(TILES_SCHEMA)
    def tile(items: pa.Array, excerpts: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_tiles, items, excerpts, positions), pa.list_(pa.struct(fields))
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for the coverage filter.
    return tile.asNondeterministic()
