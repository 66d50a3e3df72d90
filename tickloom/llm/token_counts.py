"""Incrementally maintained document and token totals by source, language and tokenizer version.

Corpus changes are represented as signed rows: +1 for an insert, -1 for a delete, and one of each
for an update. Each batch is aggregated per group and added to the previous totals, so its cost
scales with the number of changes rather than the size of the corpus.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickloom.llm.tables import load_documents, materialize
from tickloom.llm.tokenizer import Tokenizer
from tickloom.sources.files import Files
from tickloom.sources.workspace import new_run_dir

GROUP = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = """
    source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint,
    document_change bigint, token_change bigint
"""


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id`, the GROUP columns and `n_tokens` for each input row.

    Store the result to delete or update documents later without re-tokenizing their old text.
    """
    version = lit(tokenizer.version).alias("tokenizer")
    count = tokenizer.count_of_text()
    return docs.select("doc_id", "source", "lang", version, count.alias("n_tokens"))


def as_inserts(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, "n_tokens", lit(1).alias("sign"))


def as_deletes(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, "n_tokens", lit(-1).alias("sign"))


def as_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Express updates as deletes plus inserts. Source, language or tokenizer may also change."""
    return as_deletes(before).union(as_inserts(after))


class TokenRollup:
    """A Parquet table of running totals and deltas in `folder`, partitioned by batch.

    A batch is committed by renaming its completed staging directory into place, so an interrupted
    batch has no effect. Commits are idempotent: a replayed batch is detected by its ID.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = Files(spark, folder)

    @property
    def next_batch(self) -> int:
        names = self._files.find(self._folder, "batch=*")
        return max((int(name.removeprefix("batch=")) for name in names), default=-1) + 1

    def totals(self, after_batch: int | None = None) -> DataFrame:
        """Return totals for non-empty groups as of `after_batch` (default: the latest batch)."""
        batch_id = self.next_batch - 1 if after_batch is None else after_batch
        if batch_id < 0:
            df = self._spark.createDataFrame([], TOTALS_SCHEMA)
        else:
            df = self._spark.read.schema(TOTALS_SCHEMA).parquet(
                f"{self._folder}/batch={batch_id}"
            )
        return df.filter("n_documents > 0").select(*GROUP, "n_documents", "n_tokens")

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Commit a batch of signed rows. Can be passed directly to `foreachBatch`.

        Returns False without reading `changes` if the batch is already committed. Raises ValueError
        if batch IDs are not consecutive from 0, or if a batch removes more than a group contains.
        Null is a valid source or language, null counts are treated as zero, rows are not
        deduplicated, and empty batches are allowed.
        """
        expected_id = self.next_batch
        if batch_id < expected_id:
            return False
        if batch_id > expected_id:
            raise ValueError(f"batch {expected_id} must come before batch {batch_id}")
        staging_dir = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        updated = materialize(
            _apply_changes(self.totals(batch_id - 1), changes), staging_dir
        )
        is_invalid = (
            "n_documents < 0 OR n_tokens < 0 OR (n_documents = 0 AND n_tokens > 0)"
        )
        if invalid_group := updated.filter(is_invalid).first():
            raise ValueError(
                f"batch {batch_id} removes what was never added: {invalid_group}"
            )
        try:
            self._files.move(staging_dir, f"{self._folder}/batch={batch_id}")
        except FileExistsError:
            if self.next_batch <= batch_id:
                raise
            return False
        return True


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a rollup from all documents and return the totals by source and language."""
    rollup = TokenRollup(spark, new_run_dir(spark, "token-totals"))
    rollup.commit(
        as_inserts(count_tokens(load_documents(spark, data_dir), Tokenizer.named())), 0
    )
    return rollup.totals()


def _apply_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    sign = col("sign").cast("bigint")
    token_delta = sign * coalesce("n_tokens", lit(0))
    deltas = changes.select(*GROUP, sign, token_delta, sign, token_delta)
    combined = totals.withColumns(
        {"document_change": lit(0), "token_change": lit(0)}
    ).union(deltas)
    sums = (F.sum(name).alias(name) for name in combined.columns if name not in GROUP)
    return combined.groupBy(*GROUP).agg(*sums)
