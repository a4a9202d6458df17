"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. Every stage except the last
preserves the input columns.

    spark-submit corpus_pipeline.py --input <folder with documents.parquet> --output <folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from headworks.llm.line_templates import find_boilerplate
from headworks.llm.near_duplicates import drop_near_duplicates
from headworks.llm.packing import pack_documents
from headworks.llm.quality_rules import keep_passing, plan_cascade
from headworks.llm.queries import BYTE_VOCABULARY, read_table
from headworks.llm.tokens import tokenizer_file
from headworks.llm.weak_labels import fit_quality_model, filter_by_quality
from headworks.session import build_session, releasing_scratch
from headworks.sources.store import Store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return keep_passing(docs, plan_cascade(docs))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on their weak labels. Documents with no words are dropped."""
    return filter_by_quality(docs, fit_quality_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from all but the first document containing them, and recompute ``n_chars``.

    A duplicate that the next stage is confirmed to drop keeps the same lines as its original. Documents containing
    only boilerplate are dropped; documents that arrive without text pass through.
    """
    stripped_df = (
        find_boilerplate(docs).sparing_copies().strip_documents(keep_first=True)
    )
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest ID in each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of packed 1,024-token sequences. Null or empty text yields only the end token."""
    return pack_documents(docs, tokenizer_file(BYTE_VOCABULARY))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input documents. Each result is written to ``corpus_<stage>`` and read back.

    An empty input passes through every stage and produces an empty result.
    """
    store = Store(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing_scratch():
            docs = store.write_table(f"corpus_{name}", stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.input, arguments.output)
