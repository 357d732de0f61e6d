"""From raw documents to a training mix: quality, language, near duplicates, benchmark leaks and source weights.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <folder of tables> <new output folder>

Each stage takes the documents that the one before it kept, and the folder that holds `labels` and `benchmark`. It
returns the five columns of `documents` and drops any others. An empty table stays empty.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import build_session, storage
from tillstar.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality,
    queries,
    selection,
    tables,
)

DOCUMENT_COLUMNS = list(tables.COLUMNS["documents"])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the base rule and certified per-language cutoffs. Drops null and empty texts; keeps duplicates."""
    docs = docs.select(DOCUMENT_COLUMNS)
    labels = tables.read(spark, sf_dir, "labels")
    labelled_metrics = storage.materialize(
        quality.add_quality_metrics(selection.semi_join_ids(docs, labels)).drop("text"),
        "labelled_measures",
    )
    calibration = quality.calibrate_cutoffs(labelled_metrics.join(labels, "doc_id"))
    return (
        quality.apply_quality_rules(quality.add_quality_metrics(docs), calibration)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as a language in `lang`. Drops texts without letters; keeps duplicates."""
    docs = docs.select(DOCUMENT_COLUMNS)
    predictions = language.identify_language(docs, language.train_dictionaries(docs))
    return predictions.filter(~F.col("rejected")).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's lowest ID and one copy of identical rows."""
    return near_duplicates.deduplicate(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Rows with the same ID, including null, are dropped together."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return selection.anti_join_ids(
        docs,
        decontamination.find_overlaps(docs, tables.read(spark, sf_dir, "benchmark")),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with its `size` and `epoch`. Drops texts without words."""
    sampling_df = mixing.add_sampling_columns(docs.select(DOCUMENT_COLUMNS))
    plan = queries.plan_production_mix(
        storage.materialize(sampling_df.select("source", "size", "draw"), "sizes")
    )
    return mixing.explode_copies(mixing.apply_mix(sampling_df, plan)).select(
        *DOCUMENT_COLUMNS, "size", "epoch"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unclear_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage to read."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of corpus tables into a training mix."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    storage.writer(run_pipeline(build_session(), arguments.tables)).save(
        arguments.output
    )
