"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

This is an exact set-similarity join with prefix, positional and length filters (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008), using only DataFrame functions.
One earlier match is enough to drop a line, which avoids enumerating all pairs in a duplicate group:

1. Order tokens by ascending frequency and collapse exact duplicates into their first occurrence.
2. Semi-join on prefix token and size to find candidates: lines in a pair that passes the filters.
3. Verify each candidate's words against the earliest candidate for each of those tokens.
4. Verify only the still unmatched lines against all their earlier candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.line_filters import (
    HOT_TOKEN_THRESHOLD,
    EXTRA_SHIFT,
    meets_jaccard_threshold,
)
from tickloom.llm.line_summaries import (
    TokenOrder,
    hashed_lines,
    line_summaries,
    split_normalized_lines,
)
from tickloom.llm.tables import document_key, key_documents, load_documents, materialize
from tickloom.operators.joins import lookup_join, salted_join, tiled_join
from tickloom.session import fallback_settings

_FILTER_COLUMNS = ("line", "size", "all_bits", "half_bits")
_DEDUP_KEYS = ["digest", "checksum"]

# Hashes are too high-cardinality to benefit from Parquet dictionary encoding.
_HASH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, bucket_bits: int = 20
) -> DataFrame:
    """Drop lines from `text` whose Jaccard similarity to an earlier line is at least `threshold`.

    Lines are split on `\\n`. Tokens are their distinct, case-sensitive words, split on ASCII
    whitespace. Lines are ordered by `doc_id` (nulls last, ties broken by text hash), then by line
    number; a dropped line can still match later ones. Blank lines and null texts are preserved.
    Duplicate rows are treated as one document and get the same result. All rows and columns are
    returned, and `removed_lines` (zero-based line numbers) is added or replaced.

    Token frequencies are counted across the corpus in 2**bucket_bits hash buckets. They only
    determine token order, so the bucket count affects performance but never the result.
    """
    if not 0 < threshold <= 1 or not 0 < bucket_bits <= 24:
        raise ValueError("threshold must lie in (0, 1], and rarity_bits in 1..24")
    least = Fraction(str(threshold)).limit_denominator(10**6)
    texts = docs.select(document_key(), "text")
    with fallback_settings(docs.sparkSession, _HASH_WRITE_OPTIONS):
        with hashed_lines(texts) as hashed:
            token_order = TokenOrder.of(hashed, bucket_bits)
            unique_lines, first_occurrences, exact_duplicates = _group_exact_duplicates(
                hashed
            )
            # Summarize before the union, or Spark would copy the token order masks into every row.
            summaries = line_summaries(unique_lines, token_order, least)
            summaries = summaries.union(
                line_summaries(first_occurrences, token_order, least)
            )
            lines = materialize(
                summaries.withColumn("line", monotonically_increasing_id())
            )
        candidates = _find_candidate_lines(lines, token_order, least)
        candidate_texts = materialize(_attach_line_text(candidates, texts))
        removed = exact_duplicates.union(
            _find_later_duplicates(candidates, candidate_texts, least)
        )
    by_document = removed.select("place.*").repartition("key").groupBy("key")
    return _rebuild_texts(
        docs, by_document.agg(sort_array(collect_set("number")).alias("removed"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicate lines removed, plus the removed line numbers."""
    return remove_repeated_lines(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def _group_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split hashed lines into unique lines, first occurrences and the `place`s of later duplicates."""
    lines = lines.withColumn("checksum", xxhash64("hashes"))
    doc_id = col("place.key.id")
    groups = lines.groupBy(_DEDUP_KEYS).agg(
        F.min(doc_id).alias("first_id"), count("*").alias("n")
    )
    flagged = lookup_join(lines, groups.filter("n > 1").drop("n"), _DEDUP_KEYS, "left")
    # min(place) needs a sort-based aggregation, so filter to the smallest document id first.
    earliest = flagged.filter(doc_id <= col("first_id")).groupBy(_DEDUP_KEYS)
    first_occurrences = materialize(
        earliest.agg(F.min("place").alias("place"), first("hashes").alias("hashes"))
    )
    first_positions = first_occurrences.selectExpr(*_DEDUP_KEYS, "place AS first")
    duplicates = lookup_join(lines.drop("hashes"), first_positions, _DEDUP_KEYS).filter(
        "place != first"
    )
    return (
        flagged.filter("first_id IS NULL"),
        first_occurrences,
        materialize(duplicates.select("place")),
    )


def _find_candidate_lines(
    lines: DataFrame, token_order: TokenOrder, least: Fraction
) -> DataFrame:
    """Return near-duplicate candidates with the `ranks` of their matching prefix tokens.

    Hot tokens have too many lines for one task, so they bypass the filters and always match. The
    resulting `line` ids increase in `place` order.
    """
    banded = lines.withColumn("band", length(F.bin("size")) - 1)
    postings = banded.select(
        *_FILTER_COLUMNS, "band", posexplode("prefix").alias("rank", "token")
    )
    frequent = postings.filter(col("token") >= token_order.frequent_from)
    hot_tokens = materialize(
        frequent.groupBy("token")
        .count()
        .filter(col("count") > HOT_TOKEN_THRESHOLD)
        .drop("count")
    )
    if hot_tokens.isEmpty():
        matches = _filter_candidate_postings(postings, least)
    else:
        matches = _filter_candidate_postings(
            lookup_join(postings, hot_tokens, ["token"], "anti"), least
        )
        matches = matches.union(
            lookup_join(frequent, hot_tokens, ["token"], "semi").select("line", "rank")
        )
    ranks = (
        matches.repartition("line")
        .groupBy("line")
        .agg(collect_set("rank").alias("ranks"))
    )
    sorted_candidates = materialize(lookup_join(lines, ranks, ["line"])).orderBy(
        "place"
    )
    return materialize(
        sorted_candidates.withColumn("line", monotonically_increasing_id())
    )


def _filter_candidate_postings(postings: DataFrame, least: Fraction) -> DataFrame:
    """Return the `line` and `rank` of each posting in a pair that passes the filters.

    Two semi-joins find the longer and shorter lines respectively, without enumerating pairs. The
    shorter line must share a larger fraction of its tokens, so about half its prefix is sufficient.
    The join key is `slot`: the token combined with the longer line's `band`, the log2 of its size.
    """

    def add_join_key(df: DataFrame, band: Column) -> DataFrame:
        # Keep the key non-negative so Spark's radix sort can skip the high bytes.
        join_key = shiftleft(col("token").cast("bigint") + 2**31, 6) + band
        return df.select(*_FILTER_COLUMNS, "rank", join_key.alias("slot"))

    def semi_join(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        join_condition = (
            expr("one.slot = other.slot") & _passes_filters(least) & expr(condition)
        )
        return left.alias("one").join(
            right.alias("other").hint("merge"), join_condition, "semi"
        )

    size = col("size")
    max_overlap = F.least(size, size - col("rank") + shiftright(size, EXTRA_SHIFT))
    band_steps = [step for step in range(32) if least * 2**step < 2]
    min_match_size = greatest(size, expr("shiftleft(1L, band + step)"))
    exploded = postings.withColumn("step", explode(lit(band_steps)))
    eligible = exploded.filter(
        meets_jaccard_threshold(max_overlap, size + min_match_size, least)
    )
    short_prefix = add_join_key(eligible, expr("band + step"))
    full_prefix = add_join_key(postings, col("band"))

    longer = materialize(
        semi_join(
            full_prefix,
            short_prefix,
            "one.size >= other.size AND one.line != other.line",
        )
    )
    size_bounds = longer.groupBy("slot").agg(
        F.min(size).alias("fewest"), F.max(size).alias("most")
    )
    in_range = (size < col("most")) & meets_jaccard_threshold(
        size, size + col("fewest"), least
    )
    # Materialize, or Spark runs the semi-join first and reshuffles all short-prefix postings.
    pruned = materialize(
        lookup_join(short_prefix, size_bounds, ["slot"])
        .filter(in_range)
        .select(*short_prefix.columns)
    )
    shorter = semi_join(pruned, longer, "one.size < other.size")
    return longer.select("line", "rank").union(shorter.select("line", "rank"))


def _passes_filters(least: Fraction) -> Column:
    """Build the candidate predicate for postings `one` and `other`. It has no false negatives."""
    size = col("one.size")
    other_size = col("other.size")
    min_size = F.least(size, other_size)
    total = size + other_size
    min_suffix = F.least(size - col("one.rank"), other_size - col("other.rank"))
    all_bits_diff = expr("one.all_bits ^ other.all_bits")
    half_bits_diff = expr("coalesce(one.half_bits ^ other.half_bits, 0)")
    hamming_distance = bit_count(half_bits_diff) + bit_count(
        all_bits_diff.bitwiseXOR(half_bits_diff)
    )
    length_filter = meets_jaccard_threshold(min_size, total, least)
    positional_filter = meets_jaccard_threshold(
        min_suffix + shiftright(min_size, EXTRA_SHIFT), total, least
    )
    # The full bitmap filter implies this check, but this one is cheapest and rejects nearly all pairs.
    prefilter = meets_jaccard_threshold(
        total - bit_count(all_bits_diff), 2 * total, least
    )
    return (
        prefilter
        & meets_jaccard_threshold(total - hamming_distance, 2 * total, least)
        & length_filter
        & positional_filter
    )


def _attach_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `line`, `size`, `place` and `text` per line, with whitespace normalized to spaces."""
    by_document = (
        lines.select("place.*", "line", "size").repartition("key").groupBy("key")
    )
    doc_lines = by_document.agg(
        collect_list(struct("number", "line", "size")).alias("own")
    )
    position = struct("key", "number").alias("place")
    text = get("texts", "number").alias("text")
    return (
        lookup_join(
            texts,
            doc_lines.select("key", "own.number", "own.line", "own.size"),
            ["key"],
        )
        .select(
            "key",
            arrays_zip("number", "line", "size").alias("own"),
            explode(array(split_normalized_lines(col("text")))).alias("texts"),
        )
        .select("key", "texts", inline("own"))
        .select("line", "size", position, text)
        .dropDuplicates(["line"])
    )


def _find_later_duplicates(
    candidates: DataFrame, candidate_texts: DataFrame, least: Fraction
) -> DataFrame:
    """Return the `place` of each candidate that is a near duplicate of an earlier one."""
    ranked = candidates.withColumn("rank", explode("ranks"))
    postings = ranked.select(
        *_FILTER_COLUMNS, "rank", get("prefix", "rank").alias("token")
    )
    is_candidate = (col("other.line") < col("one.line")) & _passes_filters(least)

    def nest_as(df: DataFrame, alias: str) -> DataFrame:
        return df.select("token", struct(*_FILTER_COLUMNS, "rank").alias(alias))

    earliest_aggs = (
        min_by(name, "line").alias(name) for name in (*_FILTER_COLUMNS, "rank")
    )
    first_postings = (
        postings.groupBy("token")
        .agg(*earliest_aggs, count("*").alias("n"))
        .filter("n > 4")
    )
    initial_pairs = lookup_join(
        nest_as(postings, "one"), nest_as(first_postings, "other"), ["token"]
    )
    matched = materialize(
        _verify_candidates(initial_pairs.filter(is_candidate), candidate_texts, least)
    )

    unmatched = lookup_join(postings, matched.select("line"), ["line"], "anti")
    remaining_pairs = tiled_join(
        nest_as(unmatched, "one"), nest_as(postings, "other"), "token", is_candidate
    )
    return matched.union(
        _verify_candidates(remaining_pairs, candidate_texts, least)
    ).select("place")


def _verify_candidates(
    posting_pairs: DataFrame, candidate_texts: DataFrame, least: Fraction
) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity meets the threshold."""
    extra_overlap = shiftright(F.least("one.size", "other.size"), EXTRA_SHIFT).alias(
        "extra"
    )
    pairs = posting_pairs.groupBy(
        "one.line", col("other.line").alias("earlier"), extra_overlap
    ).count()
    earlier = candidate_texts.selectExpr(
        "line AS earlier", "text AS other_text", "size AS other_size"
    )
    # Salt the join to handle skew: the first line of a large group pairs with all the others.
    with_earlier_text = salted_join(
        materialize(pairs.filter("count > extra")), earlier, ["earlier"]
    )
    text_pairs = with_earlier_text.join(candidate_texts, "line")
    shared_words = array_remove(
        array_intersect(split("text", " "), split("other_text", " ")), ""
    )
    overlap = array_size(shared_words).cast("bigint")
    total = col("size") + col("other_size")
    return (
        text_pairs.filter(meets_jaccard_threshold(overlap, total, least))
        .select("line", "place")
        .distinct()
    )


def _rebuild_texts(docs: DataFrame, removed_lines: DataFrame) -> DataFrame:
    """Rebuild each text without the line numbers in `removed`. Unaffected texts are not split."""
    lines = col("lines")
    has_removals = col("removed").isNotNull()
    line_numbers = sequence(lit(0), array_size(lines) - 1)
    retained = transform(
        array_except(line_numbers, "removed"), lambda index: get(lines, index)
    )
    text = when(has_removals, array_join(retained, "\n")).otherwise(
        make_valid_utf8("row.text")
    )
    row = col("row").withField("text", text)
    return (
        lookup_join(key_documents(docs), removed_lines, ["key"], "left")
        .select(
            "row", "removed", when(has_removals, split("row.text", "\n")).alias("lines")
        )
        .select(
            row.withField("removed_lines", coalesce("removed", array())).alias("row")
        )
        .select("row.*")
    )
