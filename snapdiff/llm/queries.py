"""Predefined corpus queries over a directory containing `documents`, `benchmark` and `pages` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from snapdiff.llm.decontamination import find_contamination
from snapdiff.llm.html_text import main_text_column
from snapdiff.llm.language import identify_languages, train_language_model
from snapdiff.llm.lines import drop_repeated_lines
from snapdiff.llm.passages import find_repeated_passages
from snapdiff.llm.pieces import encode, load_vocabulary
from snapdiff.llm.quality import score_quality
from snapdiff.llm.secret_labels import build_seed_findings
from snapdiff.llm.secret_scan import (
    PATTERN_KINDS,
    find_candidates,
    find_secrets,
    train_detector,
)
from snapdiff.llm.sharding import assign_shards
from snapdiff.llm.simhash import find_near_duplicate_groups

SHARDS = 24


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item, its position and the similarity."""
    return find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    ).drop("text_hash")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of 50 or more words that are exact or near duplicates of earlier text, with their sources."""
    passages = find_repeated_passages(table(spark, data_dir, "documents"))
    return passages.select(
        "doc_id",
        "source_doc_id",
        "start_word",
        "end_word",
        "source_start_word",
        "source_end_word",
        "similarity",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, filter result and probability of being good."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(table(spark, data_dir, "documents")).select(
        "doc_id", *count_columns, "base_failed", "kept", "quality"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets.

    Returns pattern match counts by kind, a SHA-256 digest of their spans, and all spans including model detections.
    """
    candidates = find_candidates(table(spark, data_dir, "documents"))
    findings = find_secrets(candidates, train_detector(build_seed_findings(candidates)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to `SHARDS` shards balanced by bytes, returning their size, checksum, shard and slot."""
    return assign_shards(table(spark, data_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        "bytes AS size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language, flagging it as `rejected` if the distance is too large.

    The `held_out` quarter of the documents is excluded from training.
    """
    docs = table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best segmentation as ids, the next three as edits to it, and a round-trip check."""
    return encode(table(spark, data_dir, "documents"), load_vocabulary())


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = table(spark, data_dir, "pages").select(
        "page_id", "url", main_text_column("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's text and removed character count."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", length("text").alias("before")
    )
    return drop_repeated_lines(docs).selectExpr(
        "doc_id",
        "text",
        "bigint(coalesce(before - length(text), 0)) AS n_chars_removed",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Documents are connected when the Hamming distance between their fingerprints is at most 2.
    """
    groups = find_near_duplicate_groups(
        table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
