"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last preserve the
input schema. Cheap filters run first to reduce the input to the expensive stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelmart.llm.dedup.passages import drop_repeated_passages
from reelmart.llm.dedup.simhash import drop_near_duplicates
from reelmart.llm.plans import WORD_TOKENIZER, encode_and_decode, read_table
from reelmart.llm.screening.decontamination import decontaminate
from reelmart.llm.screening.quality import drop_low_quality
from reelmart.llm.tokens.pieces import tokenizer_path
from reelmart.sources.scratch import materialize


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes that also occur in a document with a smaller ID, and drop documents left empty."""
    return _update_char_counts(drop_repeated_passages(docs, min_bytes=50))


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove the overlap from the rest. Null texts are kept."""
    return _update_char_counts(
        decontaminate(
            docs, read_table(spark, sf_dir, "benchmark"), window=13, percent_limit=5
        )
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token IDs, with digests of the IDs and the decoded text. Null or empty text has no IDs."""
    return encode_and_decode(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality_rules", keep_prose),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_text),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the text, if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
