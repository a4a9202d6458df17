"""Jobs that run each operator on a directory of tables, with production parameters.

The directory contains ``documents.parquet`` and ``pages.parquet``. Large outputs are reported as checksums, which is
enough to compare runs. Vocabulary files are looked up in ``tokenizer_dir``, which defaults to the directory set by
``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from headworks.llm.language import fit_language_model, identify_languages
from headworks.llm.line_templates import find_boilerplate
from headworks.llm.main_text import extract_main_text, infer_wrappers
from headworks.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from headworks.llm.packing import pack_documents
from headworks.llm.quality_rules import apply_cascade, plan_cascade
from headworks.llm.streaming_bpe import decode_documents, encode_documents
from headworks.llm.token_files import read_token_files, write_token_files
from headworks.llm.tokens import tokenizer_file
from headworks.llm.weak_labels import fit_quality_model, score_quality
from headworks.session import fresh_shared_folder
from headworks.sources.files import Location

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (Location(spark, str(input_dir)) / f"{name}.parquet").path
    )


def hilbert_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return one row per document segment."""
    segments = pack_documents(
        read_table(spark, input_dir, "documents"),
        tokenizer_file(BYTE_VOCABULARY, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def pfor_token_files(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in a scratch directory and read them back, one row per document."""
    scratch_dir = fresh_shared_folder(spark, "tokens")
    docs = read_table(spark, input_dir, "documents")
    write_token_files(
        docs, scratch_dir.path, tokenizer_file(BYTE_VOCABULARY, tokenizer_dir)
    )
    scratch_dir.remove_at_exit()
    return read_token_files(spark, scratch_dir.path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def crf_language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the language identifier on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, input_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def wrapper_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer an extraction wrapper for each host and extract the main text of every page."""
    pages = read_table(spark, input_dir, "pages")
    return extract_main_text(pages, infer_wrappers(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def weak_label_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the quality model on weak labels derived from the corpus and score every document."""
    docs = read_table(spark, input_dir, "documents")
    return score_quality(docs, fit_quality_model(docs))


def line_template_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove boilerplate from every document: lines whose template recurs across documents."""
    return find_boilerplate(read_table(spark, input_dir, "documents")).report()


def minmax_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose sets of three-word shingles are at least 85% similar."""
    return find_near_duplicates(
        read_table(spark, input_dir, "documents"),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def quality_rule_cascade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cascade result, its basic metrics, and whether it fails on those metrics alone."""
    docs = read_table(spark, input_dir, "documents")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    evaluated = apply_cascade(docs, plan_cascade(docs), report=metric_cols)
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def streaming_bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the streaming BPE encoder, then decode the token ids back to text."""
    tokenizer_path = tokenizer_file(WORD_VOCABULARY, tokenizer_dir)
    decoded = decode_documents(
        encode_documents(read_table(spark, input_dir, "documents"), tokenizer_path),
        tokenizer_path,
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)
