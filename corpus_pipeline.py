"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns and keep ``n_chars`` in sync with the text. Nulls, empty or long texts, duplicate rows and
empty tables are handled as documented by each stage's operator. Extra columns pass through regardless of their names.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from nextbuy.llm.columns import unique_column_name
from nextbuy.llm.jaccard_join import drop_near_duplicates
from nextbuy.llm.jobs import BYTE_TOKENIZER, read_documents, training_labels
from nextbuy.llm.line_templates import drop_recurring_lines
from nextbuy.llm.packing import pack_documents
from nextbuy.llm.quality_classifier import (
    document_statistics,
    fit_quality_model,
    extract_training_features,
)
from nextbuy.llm.randomness import fit_randomness_model, generate_labelled_samples
from nextbuy.llm.secret_scan import SecretScanner, redact_secrets
from nextbuy.scratch import scratch_scope, spool, temporary_spool


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labels in ``sf_dir`` and drop rejected rows. Without labels, keep all rows."""
    labels = training_labels(spark, sf_dir)
    model = fit_quality_model(extract_training_features(docs, labels), labels)
    return docs.filter(model.score(document_statistics()) >= 0.5)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and drop documents that become blank as a result."""
    dropped_count_col = unique_column_name(docs, "n_dropped_lines")
    cleaned_df = drop_recurring_lines(docs, count_column=dropped_count_col)
    return _refresh_char_count(
        cleaned_df.filter(
            (col(dropped_count_col) == 0) | col("text").rlike(r"\S")
        ).drop(dropped_count_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords, keys and other random strings with a placeholder."""
    return _refresh_char_count(
        redact_secrets(
            docs, SecretScanner(fit_randomness_model(generate_labelled_samples(docs)))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each segment with its token ids and their checksum."""
    return pack_documents(docs, BYTE_TOKENIZER, end_id=1).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Once an output is written, the stage's intermediate tables and the previous output are deleted. The scratch
    directory therefore holds at most two stage outputs at a time, and only the final one on completion.
    """
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_documents(spark, sf_dir)
    with ExitStack() as cleanup_stack:
        for stage in cleaning_stages:
            with cleanup_stack.pop_all(), scratch_scope():
                docs = cleanup_stack.enter_context(
                    temporary_spool(stage(spark, docs, sf_dir))
                )
        return spool(final_stage(spark, docs, sf_dir))
