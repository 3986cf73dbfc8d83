"""Build a training mixture from raw documents: filter toxicity, deduplicate, decontaminate and rebalance languages.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents for the next stage, with the schema unchanged.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables used to fit the models.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from foldwright.jobs.tables import read_table
from foldwright.llm import jobs
from foldwright.llm.corpus import materialize
from foldwright.llm.decontamination import drop_contaminated
from foldwright.llm.exact_duplicates import drop_exact_duplicates
from foldwright.llm.near_duplicates import drop_near_duplicates


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model classifies as toxic."""
    return jobs.toxicity_model(spark, sf_dir).drop_toxic(docs, jobs.TOXICITY_THRESHOLD)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), threshold=0.8, shingle_words=5
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each language to its target token share, roughly preserving the total token count."""
    return jobs.language_mixture(spark, sf_dir, docs).resample(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline in the session configured by ``spark-submit``, falling back to a local session."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and mix it to target weights."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new Parquet folder for the training mixture")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
