"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the `documents` schema. Null and empty texts fail the quality rules, duplicate rows are removed
in the near-duplicate stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from snapdiff.llm.decontamination import drop_contaminated
from snapdiff.llm.lines import drop_repeated_lines
from snapdiff.llm.pieces import encode, load_vocabulary
from snapdiff.llm.quality import filter_by_quality
from snapdiff.llm.queries import table
from snapdiff.llm.simhash import drop_near_duplicates
from snapdiff.scratch import LoopState


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weakly supervised quality rules."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute `n_chars`. No rows are dropped."""
    deduped = drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Encode each text with its best segmentations and verify that the token ids decode to the original."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, replacing the
    previous checkpoint.
    """
    docs = table(spark, sf_dir, "documents")
    checkpoint = LoopState("corpus")
    for _, stage in STAGES:
        docs, _ = checkpoint.save(stage(spark, docs, sf_dir))
    return docs
