"""Jobs that run the corpus operators on a data directory's ``documents`` and return compact, comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    sort_array,
    transform,
)

from nextbuy.llm.bpe import BytePairCodec
from nextbuy.llm.jaccard_join import jaccard_join
from nextbuy.llm.licenses import scan_licenses
from nextbuy.llm.line_templates import drop_recurring_lines
from nextbuy.llm.packing import pack_documents
from nextbuy.llm.quality_classifier import (
    classify_quality,
    fit_quality_model,
    extract_features,
)
from nextbuy.llm.quality_rules import apply_quality_rules
from nextbuy.llm.randomness import fit_randomness_model, generate_labelled_samples
from nextbuy.llm.secret_scan import PATTERNS, RANDOM, SecretScanner, find_secrets
from nextbuy.llm.spot_signatures import cluster_by_spot_signatures
from nextbuy.llm.token_files import read_token_files, write_token_files
from nextbuy.scratch import spool
from nextbuy.sources.outputs import resolve_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# The notices that the licence report counts and locates.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the deterministic one-third holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the holdout split."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using word 5-grams at a similarity of 0.8."""
    return jaccard_join(read_documents(spark, data_dir))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least three documents, or at least two if over 50 words."""
    return drop_recurring_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), passage_words=50
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(read_documents(spark, data_dir), tokenizer, end_id=1)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, its restriction score and the positions of the most common notices."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    scanned = scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    write_token_files(read_documents(spark, data_dir), path, tokenizer, end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained without the holdout labels."""
    features = spool(extract_features(read_documents(spark, data_dir)))
    model = fit_quality_model(features, training_labels(spark, data_dir))
    scored = classify_quality(features, model, "statistics")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the similarity of their spot signatures."""
    return cluster_by_spot_signatures(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, its main counts and whether it is short or repetitive."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(read_documents(spark, data_dir), report=count_cols)
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return results.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and return its token count with digests of the ids and the decoded text."""
    codec = BytePairCodec(spark, tokenizer)
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.encode().alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest of those that match a known pattern."""
    docs = read_documents(spark, data_dir)
    scanned = find_secrets(
        docs, SecretScanner(fit_randomness_model(generate_labelled_samples(docs)))
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        digest,
        format_spans("secrets").alias("spans"),
    )
