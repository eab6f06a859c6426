"""Report queries that apply each corpus operator to a data directory and return one row per document.

The directory contains `documents` (doc_id, text), `benchmark` (item_id, text), `labels` (doc_id, toxic) and `pages`
(page_id, url, html) as `<table>.parquet`. Large values are reported as hashes so that runs are easy to compare.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from reelmart.llm.arrays import flatten_lists
from reelmart.llm.batches import with_kernel_columns
from reelmart.llm.dedup.passages import remove_repeated_passages
from reelmart.llm.dedup.simhash import cluster_near_duplicates
from reelmart.llm.pages.extraction import extract_text
from reelmart.llm.screening.decontamination import find_contamination
from reelmart.llm.screening.licenses import scan_licenses
from reelmart.llm.screening.quality import evaluate_quality
from reelmart.llm.screening.toxicity import score_toxicity
from reelmart.llm.tokens import bpe
from reelmart.llm.tokens.attribution import (
    SENTENCE_PATTERN,
    count_tokens,
    split_sections,
)
from reelmart.llm.tokens.pieces import tokenizer_path
from reelmart.llm.tokens.store import read_token_store, write_token_store
from reelmart.sources.scratch import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Notice phrases whose counts and positions appear in the license report.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and per sentence."""
    sentences = split_sections("text", SENTENCE_PATTERN, "sentence")
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        docs,
        sentences,
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        rule="largest_overlap",
    )
    return counts_df.select(
        "doc_id",
        "n_tokens",
        _array_size("sections").alias("n_sections"),
        "n_crossing",
        "sections",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match a benchmark 13-gram or an entire shorter benchmark item."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that also occur in a document with a smaller id."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices and its reuse restriction `score`."""
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_NOTICES))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(base_notices).alias("n_base"),
        array_min(base_notices.start).alias("first_word"),
        array_max(base_notices.start).alias("last_word"),
        array_join(sort_array(array_distinct(base_notices.label)), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals, whether it is too short or repetitive, and if it passes all rules."""
    signal_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), report=signal_names
    )
    base_failed_expr = (
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    )
    return quality_df.selectExpr("doc_id", *signal_names, base_failed_expr, "kept")


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Report each document's toxicity score and nearest examples, holding out a third of the labels for evaluation."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_labels_df
    )
    predicted = (scored_df.score >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "evidence"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report hashes of each document's token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)).drop(
        "token_ids"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over 3-word shingles and its near-duplicate cluster (Hamming distance <= 2)."""
    clusters_df = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return clusters_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store (by default a new shared scratch directory) and report its contents."""
    store = store or new_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_store(
        docs, store, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    stored_df = read_token_store(spark, store)
    return with_kernel_columns(
        stored_df, [stored_df.token_ids], _compute_checksums, "ids_crc32 long"
    ).drop("token_ids")


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each document's packed `token_ids`, their count and hash, and the hash of the decoded text."""
    return bpe.encode(docs, tokenizer_file, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")


def _compute_checksums(lists: pa.ListArray) -> tuple[list[int]]:
    token_ids, offsets = flatten_lists(lists)
    packed_ids = token_ids.to_numpy().astype("<u4")
    return (
        [
            zlib.crc32(packed_ids[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
    )
