"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the cluster's shared
directory, so losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spatecast.llm import near_duplicates, quality, queries, toxicity
from spatecast.runtime import build_session, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Duplicates get the same result, and texts exactly at a threshold are kept. Extra columns are always preserved.
    """
    return quality.drop_low_quality(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``.

    Duplicates get the same result, and null or empty text is scored like text with no informative words. Extra
    columns are preserved regardless of name.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Repeated rows count as duplicates, as do null and empty texts. Null ids sort last. Extra columns are preserved
    regardless of name.
    """
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, keeping similar documents adjacent, and return the segments.

    Every row is packed; null or empty text yields only the end token id. Extra columns are always dropped.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage reads the full text and returns an empty table for empty input. All but the last preserve the columns.
    """
    docs = queries.corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)
