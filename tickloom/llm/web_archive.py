"""Write pages to WARC archives and build a capture index sorted by URL key and timestamp.

Each task that reads archives writes its captures as a sorted run. The runs are range-partitioned
on shared key boundaries, and one task per range does a k-way merge with a loser tree. Runs from
later crawls can be merged incrementally, without rereading the older archives.
"""

import io
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sha1,
    sort_array,
    split,
    struct,
    substring_index,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.binary_files import create_output_folder, open_file, publishing
from tickloom.llm.loser_tree import merge_runs
from tickloom.llm.tables import load_pages, shuffle_partitions, materialize
from tickloom.llm.url_filter import url_host, url_path
from tickloom.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    base32,
    encode_record,
    payload_digest,
    read_records,
)
from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import new_run_dir

CAPTURES_SCHEMA = """
    url string, captured_at timestamp, page_id bigint, record_type string, payload_digest string,
    payload_bytes bigint, refers_to bigint, archive string, offset bigint, length bigint
"""
# Archive and offset make the sort key unique, so a single URL's captures can span several ranges.
INDEX_ORDER = ("url_key", "captured_at", "archive", "offset")
CAPTURES_PER_RANGE = 200_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ROWS_PER_BATCH = 256


def write_archives(
    pages: DataFrame, folder: str, captured_at: Column | None = None
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the `archive` paths.

    Writes one archive per partition to `folder`, which must be new or empty. Payloads are
    deduplicated: the row with the largest page_id becomes the response, and the others become
    revisits that refer to it. `captured_at` is each row's timestamp and defaults to the Unix epoch
    when omitted or null.

    A null html is written as an empty payload, and a null URL as `about:blank`. Invalid URI
    characters are percent-encoded. A null page_id sorts lowest. Rows that tie for the largest id
    are all written as responses.
    """
    target = create_output_folder(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    timestamp = coalesce(lit(captured_at).cast("timestamp"), lit(_EPOCH))
    url = col("url").cast("binary").alias("url")
    capture = struct("page_id", unix_micros(timestamp).alias("micros"), url)
    df = pages.select(capture.alias("capture"), payload.alias("payload"))
    df = df.withColumn("digest", unhex(sha1("payload")))
    originals = df.groupBy("digest").agg(
        F.max("capture").alias("original"), F.count("*").alias("n")
    )
    df = lookup_join(df, originals.where("n > 1").drop("n"), ["digest"], "left")
    # Sort deterministically so that a retried task writes an identical file.
    archives = df.sortWithinPartitions("capture", "digest").mapInArrow(
        partial(_write_archive, target), "archive string, records bigint"
    )
    return materialize(archives, f"{folder}/archives")


def read_captures(archives: DataFrame) -> DataFrame:
    """Scan each `archive` and return one CAPTURES_SCHEMA row per response or revisit record.

    A response's digest and size are computed from its payload. The read fails if the computed
    digest does not match the one in the record header.
    """
    schema = to_arrow_schema(StructType.fromDDL(CAPTURES_SCHEMA))

    def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            with open_file(row["archive"]) as file:
                captures = (
                    _parse_capture(row["archive"], record)
                    for record in read_records(file)
                )
                for chunk in batched(filter(None, captures), 16 * _ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    num_partitions = shuffle_partitions(archives.sparkSession)
    partitioned = archives.select("archive").repartitionByRange(
        num_partitions, "archive"
    )
    return partitioned.mapInArrow(scan_archives, CAPTURES_SCHEMA)


def write_sorted_runs(captures: DataFrame, path: str | None = None) -> DataFrame:
    """Write each partition of `captures` as one sorted run, without a shuffle."""
    keyed = captures.select(url_key(col("url")).alias("url_key"), "*")
    return materialize(keyed.sortWithinPartitions(*INDEX_ORDER), path)


def merge_index(
    runs: Sequence[DataFrame],
    path: str | None = None,
    captures_per_range: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Merge tables of sorted runs into one index that is globally sorted across its files.

    Adds `key_range` (the partition id), `place` (the row's position in that range) and
    `place_in_url` (its position among the same URL's captures in that range). Each task holds one
    range of about `captures_per_range` rows in memory.
    """
    columns = ["url_key", *StructType.fromDDL(CAPTURES_SCHEMA).names]
    df = reduce(DataFrame.union, (run.select(*columns) for run in runs))
    num_ranges = max(
        shuffle_partitions(df.sparkSession), -(-df.count() // captures_per_range)
    )
    schema = f"url_key string, {CAPTURES_SCHEMA}, key_range bigint, place bigint, place_in_url bigint"
    return materialize(
        df.repartitionByRange(num_ranges, *INDEX_ORDER).mapInArrow(
            _merge_sorted_runs, schema
        ),
        path,
    )


def build_capture_histories(index: DataFrame) -> DataFrame:
    """Return the captures with a zero-based global `position` and per-URL `visit` number.

    Collects one summary row per key range to the driver to carry counts across range boundaries.
    """
    last_capture = F.max(struct("url_key", "place_in_url"))
    summaries = (
        index.groupBy("key_range")
        .agg(F.count("*"), F.min("url_key"), last_capture)
        .collect()
    )
    offsets = []
    row_offset = 0
    prev_key = None
    prev_visits = 0
    for key_range, count, first_key, (last_key, last_pos) in sorted(summaries):
        visit_offset = prev_visits if first_key == prev_key else 0
        offsets.append((key_range, row_offset, visit_offset))
        row_offset += count
        prev_key = last_key
        prev_visits = last_pos + 1 + (visit_offset if last_key == first_key else 0)
    offsets_df = index.sparkSession.createDataFrame(
        offsets, "key_range long, before long, visits long"
    )
    is_first_url = col("place") == col("place_in_url")
    return index.join(broadcast(offsets_df), "key_range").select(
        (col("before") + col("place")).alias("position"),
        "url_key",
        (when(is_first_url, col("visits")).otherwise(0) + col("place_in_url")).alias(
            "visit"
        ),
        *StructType.fromDDL(CAPTURES_SCHEMA).names,
    )


def read_pages(captures: DataFrame) -> DataFrame:
    """Return each capture's `page_id`, `url`, `captured_at` and `html`, reading by byte offset.

    Each distinct payload is read once. A revisit whose response is not in `captures` has null html.
    """

    def read_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, rows in groupby(_iter_rows(batches), itemgetter("archive")):
            with open_file(archive) as file:
                for chunk in batched(rows, _ROWS_PER_BATCH):
                    gzip_members = b"".join(
                        file.read_at(row["length"], row["offset"]) for row in chunk
                    )
                    payloads = [
                        record.payload
                        for record in read_records(io.BytesIO(gzip_members))
                    ]
                    digests = [row["payload_digest"] for row in chunk]
                    yield pa.record_batch(
                        {"payload_digest": digests, "payload": payloads}
                    )

    payloads = (
        captures.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.min(struct("archive", "offset", "length")).alias("place"))
        .select("payload_digest", "place.*")
        .repartition(shuffle_partitions(captures.sparkSession), "archive")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_payloads, "payload_digest string, payload binary")
    )
    joined = lookup_join(captures, payloads, ["payload_digest"], "left")
    return joined.selectExpr("page_id", "url", "captured_at", "string(payload) AS html")


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key: `https://www.a.org/x?q#top` becomes `org,a)/x?q`.

    URLs from the same site sort together. Drops the scheme, user info, `www`, default ports and
    fragment, and sorts the query parameters. Strings without `://` are returned unchanged.
    """
    authority = regexp_replace(
        substring_index(url_host(url), "@", -1), ":(80|443)$", ""
    )
    host = regexp_replace(authority, r"^www\d*\.|:\d+$", "")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    sorted_query = concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_extract(authority, r":\d+$", 0),
        lit(")"),
        coalesce(nullif(url_path(url), lit("")), lit("/")),
        when(query != "", sorted_query).otherwise(""),
    )
    return when(url.contains("://"), key).otherwise(coalesce(url, lit("")))


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages, read the archives back, and return each page's entry in the merged index.

    The archives and index are written to `folder`, or by default to a new shared run directory.
    """
    folder = folder or new_run_dir(spark, "warc")
    archives = write_archives(load_pages(spark, data_dir), folder)
    index = merge_index(
        [write_sorted_runs(read_captures(archives), f"{folder}/runs")],
        f"{folder}/index",
    )
    return build_capture_histories(index).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "captured_at", "position", "visit"),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _write_archive(
    target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = _iter_rows(batches)
    if first_row := next(rows, None):
        archive = f"{target}/pages-{TaskContext.get().partitionId():07d}.warc.gz"
        count = 0
        with publishing(archive) as file:
            for row in chain([first_row], rows):
                file.write(_encode_capture(**row))
                count += 1
        yield pa.record_batch({"archive": [archive], "records": [count]})


def _encode_capture(
    digest: bytes, capture: dict, payload: bytes, original: dict | None
) -> bytes:
    record_id, uri, date = _record_identifiers(digest, **capture)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{base32(digest)}",
        "Page-ID": capture["page_id"],
    }
    if original is None or original["page_id"] == capture["page_id"]:
        return encode_record(headers, payload, len(payload))
    record_id, uri, date = _record_identifiers(digest, **original)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(headers, b"", len(payload))


def _record_identifiers(
    digest: bytes, page_id: int | None, micros: int, url: bytes | None
) -> list[str]:
    """Return a capture's record id, URI and date.

    These are deterministic, so a revisit can reference its response without reading it.
    """
    uri = quote(url, safe=punctuation) if url else "about:blank"
    date = (_EPOCH + timedelta(microseconds=micros)).isoformat().replace("+00:00", "Z")
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{uri} {date} {page_id} {digest.hex()}"
    )
    return [f"<urn:uuid:{record_uuid}>", uri, date]


def _parse_capture(archive: str, record: Record) -> dict | None:
    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    headers = record.headers
    digest = headers.get("warc-payload-digest", "").partition("sha1:")[2]
    if headers["warc-type"] == "response":
        header_digest = digest
        digest = payload_digest(record.payload)
        size = len(record.payload)
        if header_digest not in ("", digest):
            raise ValueError(
                f"the payload at byte {record.offset} of {archive} is damaged"
            )
    elif headers["warc-type"] == "revisit":
        size = parse_int(record.http_headers.get("content-length"))
    else:
        return None
    return {
        "url": headers["warc-target-uri"],
        "captured_at": datetime.fromisoformat(headers["warc-date"]),
        "page_id": parse_int(headers.get("page-id")),
        "record_type": headers["warc-type"],
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to": parse_int(headers.get("refers-to-page-id")),
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
    }


def _merge_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one key range. Its sorted runs arrive concatenated; a key decrease starts a new run."""
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches).combine_chunks()
    keys = list(
        zip(
            *(table[name].to_numpy().tolist() for name in INDEX_ORDER),
            range(len(table)),
        )
    )
    run_starts = [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
    merged = merge_runs(
        [keys[start:stop] for start, stop in pairwise([0, *run_starts, len(keys)])]
    )
    sort_indices, positions_in_url = [], []
    for _, url_group in groupby(merged, itemgetter(0)):
        for position, key in enumerate(url_group):
            sort_indices.append(key[-1])
            positions_in_url.append(position)
    yield from (
        table.take(sort_indices)
        .append_column(
            "key_range", pa.repeat(TaskContext.get().partitionId(), len(table))
        )
        .append_column("place", pa.array(range(len(table))))
        .append_column("place_in_url", pa.array(positions_in_url))
        .to_batches(16 * _ROWS_PER_BATCH)
    )
