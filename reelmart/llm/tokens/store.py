"""ORC storage for a tokenized corpus, supporting parallel scans and document lookups by training jobs.

    <store>/tokens/    one shard per file, sorted by id: doc_id, shard, offset (in the shard), n_tokens, token_ids
    <store>/manifest/  one row per shard: its id range, its counts and its `start` (tokens in all earlier shards)

ORC stores the ids of a stripe as one run-length encoded integer stream. Each stripe can be read by a separate task,
and has a row index with the id range and a Bloom filter for every row group, so a filter on `doc_id` skips row groups
that cannot match. The manifest is written last and marks the store as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from reelmart.llm.arrays import flatten_bytes, list_array
from reelmart.llm.batches import map_partitions
from reelmart.llm.columns import to_utf8_bytes, text_key
from reelmart.llm.tokens.pieces import (
    ENCODING_CHUNK_BYTES,
    library_ids,
    broadcast_tokenizer,
    text_encoder,
)
from reelmart.operators.rows import sort_rows

_TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"

# Maximum shard count for broadcasting the (shard, start) pairs. At 256 MB per shard, this is a 500 TB store.
_MAX_BROADCAST_SHARDS = 2_000_000


@dataclass(frozen=True)
class OrcLayout:
    """ORC file layout settings. A stripe is the unit of read parallelism, and a row group the unit of data skipping."""

    stripe_bytes: int = 2**25
    rows_per_group: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_group,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode whole texts with the tokenizers library, append `end_id` to each and write them sorted by integer id.

    A null or empty text is stored as just `end_id`. Every row is written: null ids sort first, and rows with the same
    id are ordered by a hash of their text. Other columns are ignored, and empty input produces an empty store. An
    existing store is never overwritten.
    """
    spark = docs.sparkSession
    keyed_docs = docs.select(
        col(doc_id).cast("long").alias("doc_id"),
        text_key(text).alias("text_key"),
        to_utf8_bytes(text).alias("text"),
    )
    sorted_docs = sort_rows(keyed_docs, "doc_id", "text_key").drop("text_key")
    encode = partial(_encode_shard, broadcast_tokenizer(spark, tokenizer_file), end_id)
    shards = map_partitions(sorted_docs, encode, _TOKENS_SCHEMA, ENCODING_CHUNK_BYTES)
    shards.write.options(**layout.options()).orc(f"{path}/tokens")

    shard_stats = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", start_offset).write.orc(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the store's manifest, which has one row per shard."""
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    Filters on `doc_id` are pushed down to the ORC reader, which skips stripes and row groups that cannot match.
    """
    shard_offsets = read_manifest(spark, path).select("shard", "start")
    if shard_offsets.count() <= _MAX_BROADCAST_SHARDS:
        shard_offsets = broadcast(shard_offsets)
    joined = _read_shards(spark, path).join(shard_offsets, "shard")
    return joined.selectExpr(
        "doc_id", "start + offset AS start", "n_tokens", "token_ids"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _encode_shard(
    definition: Broadcast, end_id: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    for chunk in chunks:
        encoded = text_encoder(definition.value, library_ids).encode(
            *flatten_bytes(chunk["text"])
        )
        token_ids = np.insert(encoded.numbers, encoded.text_numbers[1:], end_id)
        offsets = encoded.text_numbers + np.arange(len(chunk) + 1)
        shard_ids = np.full(len(chunk), shard_id, np.int32)
        yield chunk["doc_id"], shard_ids, tokens_written + offsets[:-1], np.diff(
            offsets
        ), list_array(token_ids, offsets)
        tokens_written += len(token_ids)
