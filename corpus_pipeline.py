"""Five-stage pipeline that builds a training mix from raw documents.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage processes the full output of the previous one. Results are written to Parquet between
stages, so losing an executor recomputes at most part of one stage. Both classifiers are trained
on the labelled documents in the data directory.

Every stage except the last preserves its input columns, regardless of their names. The first stage
drops documents with a null id or null or empty text, and duplicate rows are removed by the end of
the third. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from storefront.llm import decontamination, language, mixing, quality, simhash
from storefront.llm.corpus import read_table
from storefront.session import build_session, new_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    labelled_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.filter_by_quality(
        docs, quality.train_quality_model(labelled_docs, labels)
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or aren't identified as a labelled language."""
    model = language.train_language_model(read_table(spark, sf_dir, "documents"))
    return language.filter_by_language(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight; ``epoch`` numbers a document's copies."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).corpus()


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline and return the training mix. Each stage writes a table to ``output_dir``."""
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = f"{output_dir}/{name}.parquet"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the table of each stage")
    arguments = parser.parse_args()
    mix = run(build_session(), arguments.data_dir, arguments.output_dir)
    print(f"{mix.count()} documents in {arguments.output_dir}/{STAGES[-1][0]}.parquet")
