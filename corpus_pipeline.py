"""Five-stage pipeline that turns raw documents into shuffled token shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `benchmark` and `labels` tables. All stages but the last preserve their input schema.
See the underlying operators for how nulls, empty texts and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER SHARD_FOLDER
"""

import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    training_order,
)
from tickloom.llm.tables import load_benchmark, load_documents, load_labels, materialize
from tickloom.llm.tokenizer import Tokenizer
from tickloom.session import build_session
from tickloom.sources.workspace import new_run_dir

log = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the accuracy-weighted quality rules."""
    return quality.drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(docs, load_benchmark(spark, sf_dir))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each domain reaches its target share of tokens."""
    classifier = mixing.fit_classifier(
        mixing.labelled_domains(docs, load_labels(spark, sf_dir))
    )
    mixture = mixing.plan_mixture(
        docs, classifier, Tokenizer.named(), mixing.TARGET_WEIGHTS
    )
    return mixing.resample(docs, mixture)


def write_training_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the shards (to the shared directory by default) and return per-slot metadata."""
    folder = folder or new_run_dir(spark, "shards")
    layout = training_order.write_shards(docs, folder, Tokenizer.named())
    log.info(
        "%d tokens are in %d shards in %s",
        layout.token_count,
        layout.shard_count,
        folder,
    )
    return training_order.describe_shards(spark, folder)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_targets),
    ("token_shards", write_training_shards),
]


def run(spark: SparkSession, sf_dir: str, shard_folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = load_documents(spark, sf_dir)
    run_dir = new_run_dir(spark, "corpus")
    *selection_stages, (last_name, last_stage) = STAGES
    for name, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return materialize(
        last_stage(spark, docs, sf_dir, shard_folder), f"{run_dir}/{last_name}"
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    run(build_session(), *sys.argv[1:])
