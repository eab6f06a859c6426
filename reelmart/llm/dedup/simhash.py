"""SimHash near-duplicate clustering: link documents whose 64-bit fingerprints are within a small Hamming distance.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Two fingerprints within radius r
match on at least one of r + 1 bit bands and therefore share that band's bucket. Oversized buckets are split
recursively on their remaining bits, which bounds bucket size without losing any links. Each bucket uses bit-sliced
comparison (see `bit_slices`) and emits one edge per linked fingerprint rather than one per pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from reelmart.llm.arrays import flatten_lists
from reelmart.llm.batches import with_kernel_columns, map_chunks, make_row_kernel
from reelmart.llm.columns import to_utf8_bytes, text_key, make_unique_column_name
from reelmart.llm.dedup.bit_slices import BITS, unpack_bits, cluster_within_buckets
from reelmart.operators.graph.components import label_components
from reelmart.operators.joins import spread_join
from reelmart.operators.rows import union_all
from reelmart.sources.scratch import Scratch, materialize

MAX_RADIUS = 7

_SEED = 42


def add_fingerprints(
    docs: DataFrame, *, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a SimHash `fingerprint` column: a long whose bits are the strict majority of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return with_kernel_columns(
        docs,
        [to_utf8_bytes(text)],
        make_row_kernel(partial(_compute_simhash, shingle_words)),
        "fingerprint long",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    bucket_size: int = 8192,
) -> DataFrame:
    """Return `doc_id`, `text_key`, `fingerprint`, `component_id` and `is_representative` for each input row.

    Clusters are the connected components of documents linked by a Hamming distance of at most `radius`, including
    texts with no words. A component's id is its smallest document id, and that document is its representative, with
    ties broken by the smallest `text_key`. Null ids sort last, so a component's id is null only if all its document
    ids are. Duplicate rows are preserved and other columns are ignored. `bucket_size` limits the number of
    fingerprints compared per bucket and does not affect the result.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_size < 2**radius:
        raise ValueError(
            f"radius must be 0 to {MAX_RADIUS}, and bucket_size at least 2 to its power"
        )
    keyed_docs = docs.select(
        col(doc_id).alias("doc_id"),
        text_key(text).alias("text_key"),
        col(text).alias("text"),
    )
    doc_sort_key = struct(
        col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_key"
    )
    with Scratch(docs.sparkSession, "simhash") as scratch:
        doc_fingerprints = scratch.save(
            add_fingerprints(keyed_docs, shingle_words=shingle_words).drop("text")
        )
        distinct_fingerprints = scratch.save(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min(doc_sort_key).alias("first")
            )
        )
        buckets = union_all(
            _generate_candidate_buckets(
                distinct_fingerprints, radius, bucket_size, scratch
            )
        )
        edges = map_chunks(
            buckets, partial(_link, radius), "node long, other long", chunk_bytes=2**20
        )
        labels = label_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )

        labelled_fingerprints = scratch.save(
            distinct_fingerprints.join(labels, "fingerprint", "left").withColumn(
                "leader", coalesce("leader", "fingerprint")
            )
        )
        representatives = labelled_fingerprints.groupBy("leader").agg(
            F.min("first").alias("head")
        )
        representative_lookup = spread_join(
            labelled_fingerprints.select("fingerprint", "leader"),
            representatives,
            "leader",
        )
        clustered_docs = spread_join(
            doc_fingerprints, representative_lookup, "fingerprint"
        ).select(
            *doc_fingerprints.columns,
            col("head.doc_id").alias("component_id"),
            (doc_sort_key == col("head")).alias("is_representative"),
        )
        return materialize(clustered_docs)


def drop_near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Keep exactly one representative row, with all its columns, per `cluster_near_duplicates` component."""
    clusters = cluster_near_duplicates(docs, doc_id=doc_id, text=text, **options)
    join_key = make_unique_column_name(docs, "document")
    # A single scalar key lets the deduplication and the join share one shuffle of the texts.
    representative_keys = (
        clusters.filter("is_representative")
        .select(concat_ws("/", "text_key", "doc_id").alias(join_key))
        .distinct()
    )
    keyed_docs = docs.withColumn(join_key, concat_ws("/", text_key(text), doc_id))
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(representative_keys, join_key)
        .drop(join_key)
    )


def _compute_simhash(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    majority_bits = unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return (
        int.from_bytes(
            np.packbits(majority_bits, bitorder="little").tobytes(),
            "little",
            signed=True,
        ),
    )


def _generate_candidate_buckets(
    distinct_fingerprints: DataFrame, radius: int, bucket_size: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield DataFrames of buckets of 2 to `bucket_size` fingerprints. Every pair within `radius` shares a bucket."""
    pending, masks = distinct_fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ), [0]
    while True:
        refined_masks = [_refine_mask(mask, radius + 1) for mask in masks]
        mask_lookup = map_from_arrays(lit(masks), lit(refined_masks)).cast(
            "map<long, array<long>>"
        )
        entries = pending.select(
            "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        ).selectExpr(
            "struct(mask, fingerprint & mask AS bits) AS bucket", "fingerprint"
        )
        oversized_buckets = scratch.save(
            entries.groupBy("bucket").count().filter(col("count") > bucket_size)
        )
        bounded_entries = spread_join(entries, oversized_buckets, "bucket", "left_anti")
        # Sort the members so that task retries produce the same edges.
        buckets = bounded_entries.groupBy("bucket").agg(
            sort_array(collect_list("fingerprint")).alias("members")
        )
        yield buckets.filter("size(members) > 1").select("members")

        if not (
            masks := [
                row.mask
                for row in oversized_buckets.select("bucket.mask").distinct().collect()
            ]
        ):
            return
        oversized_entries = spread_join(
            entries, oversized_buckets, "bucket", "left_semi"
        )
        pending = scratch.save(
            oversized_entries.select("fingerprint", "bucket.mask").distinct()
        )


def _refine_mask(mask: int, num_bands: int) -> list[int]:
    """Split the bits outside `mask` into `num_bands` bands and return `mask` extended by each, as signed integers."""
    unmasked_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unmasked_bits[band::num_bands]) for band in range(num_bands)]


def _link(radius: int, buckets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    members, offsets = flatten_lists(buckets)
    fingerprints = members.to_numpy()
    roots = fingerprints[cluster_within_buckets(fingerprints, offsets, radius)]
    return roots[roots != fingerprints], fingerprints[roots != fingerprints]
