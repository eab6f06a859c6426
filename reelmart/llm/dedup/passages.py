"""Exact substring deduplication across documents, using sharded suffix arrays.

A suffix array of the full corpus does not fit on one machine, and sharding by document would require comparing all
pairs of shards. The corpus is therefore sharded by content:

1. Texts are split into segments such that equal windows have equal anchors (see `segments`). A segment whose anchor
   occurs only once in the corpus cannot be a duplicate and is filtered out.
2. The remaining segments are partitioned by anchor. Among identical segments in a chunk, only the first occurrence
   in the earliest document is shuffled. Segments with a hot anchor are partitioned by window instead, to avoid skew.
3. Each shard builds a suffix array by induced sorting. A run of suffixes with long common prefixes contains all
   occurrences of a window, and those outside the earliest document are marked for removal.

Hashes are used only for partitioning. Duplicates are identified by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, greatest, lit, when

from reelmart.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
)
from reelmart.llm.batches import (
    with_kernel_columns,
    coalesce_batches,
    map_chunks,
    map_partitions,
    make_row_kernel,
)
from reelmart.llm.columns import (
    join_findings,
    to_utf8_bytes,
    rewrite_texts,
    text_key,
    text_or_empty,
    make_unique_column_name,
)
from reelmart.llm.dedup.segments import MIN_WINDOW_BYTES, Segments, split_into_segments
from reelmart.llm.dedup.suffix_array import compute_permuted_lcp, build_suffix_array
from reelmart.llm.spans import SPANS_TYPE, merge_spans, split_around_spans
from reelmart.operators.joins import spread_join
from reelmart.sources.scratch import Scratch

_RESULT_SCHEMA = f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary, kept_text string"
_SENTINEL_DOC_ID = np.iinfo(np.int64).max

# Between steps, each span is packed into a single integer: start * _SPAN_BASE + end.
_SPAN_BASE = 2**32


def remove_repeated_passages(
    docs_df: DataFrame,
    *,
    min_bytes: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    crowd_size: int = 10_000,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that also occurs in a document with a smaller ID.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal spans, as UTF-8 byte offsets), `kept_bytes` (the remaining
    bytes) and `kept_text` (the remaining text, excluding partially removed characters). Substrings are matched on
    the original input and never cross document boundaries. Repeats within a document are preserved.

    IDs must be integers. Rows that share an ID are not deduplicated against each other, and rows with a null ID are
    excluded from matching. Null text is treated as empty. Each input row produces one output row, and output columns
    overwrite input columns of the same name.

    `crowd_size` is the hot key threshold, which limits the number of segments per partition key (`route`).
    `shard_bytes` limits the input size of each suffix array. Neither affects the result.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    corpus_df = docs_df.select(
        col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    ).dropna()
    with Scratch(docs_df.sparkSession, "passages") as scratch:
        with Scratch(docs_df.sparkSession, "anchors") as anchor_scratch:
            shared_df = anchor_scratch.save(_find_shared_anchors(corpus_df, min_bytes))
            hot_df = anchor_scratch.save(
                shared_df.filter(shared_df.total > crowd_size)
                .select("anchor", "total")
                .distinct()
            )
            starts_df = scratch.save(_collect_starts_by_text(shared_df, hot_df))
        segments_df = scratch.save(
            _build_routed_segments(corpus_df, starts_df, min_bytes)
        )
        removals_df = scratch.finish(
            _find_removal_spans(segments_df, min_bytes, shard_bytes)
        )

    spans_col = make_unique_column_name(docs_df, "spans")
    joined_df = join_findings(docs_df, removals_df, spans_col, doc_id, text)
    return with_kernel_columns(
        joined_df,
        [to_utf8_bytes(text), col(spans_col)],
        make_row_kernel(_remove_spans),
        _RESULT_SCHEMA,
    ).drop(spans_col)


def drop_repeated_passages(
    docs_df: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Replace each text with its `kept_text` and drop documents that become empty. The columns stay the same."""

    def deduplicate(df: DataFrame) -> DataFrame:
        deduplicated_df = remove_repeated_passages(df, **options).filter(
            "n_removed = 0 OR kept_text != ''"
        )
        return deduplicated_df.withColumn(
            "text", expr("if(n_removed > 0, kept_text, text)")
        )

    return rewrite_texts(docs_df, doc_id, text, deduplicate)


def _find_shared_anchors(corpus_df: DataFrame, window: int) -> DataFrame:
    """Return the `anchor`, `text_key` and `start` of every segment whose anchor occurs more than once.

    An anchor that repeats within a chunk is already known to be shared. Each occurrence is salted with its sequence
    number in the chunk, so a key receives at most one row per chunk. The first occurrence stays unsalted and is
    grouped with the first occurrences from other chunks to compute the anchor's `total`. Sorting keeps the salts
    deterministic across task retries.
    """
    keyed_df = corpus_df.select(
        text_key("text").alias("text_key"), to_utf8_bytes("text").alias("text")
    )
    sorted_df = keyed_df.sortWithinPartitions("text_key")
    anchors_df = map_chunks(
        sorted_df,
        partial(_extract_anchors, window),
        "salted long, salt int, text_key long, start int",
    )
    totals_df = anchors_df.withColumn(
        "total",
        F.sum(greatest(-anchors_df.salt, lit(0))).over(Window.partitionBy("salted")),
    )
    shared_df = totals_df.filter("total > 1 OR salt > 0")
    return shared_df.selectExpr(
        "salted ^ greatest(salt, 0) AS anchor", "text_key", "start", "total"
    )


def _extract_anchors(window: int, text_keys: pa.Array, texts: pa.Array) -> tuple:
    """Return one row per segment with its salted anchor.

    The first occurrence of an anchor needs no salt, so its `salt` holds the anchor's negated count in the chunk.
    """
    data, offsets = flatten_bytes(texts)
    segments = split_into_segments(data, offsets, window)
    order = np.argsort(segments.routes)
    counts = np.diff(run_offsets(segments.routes[order]))
    sorted_salts = concat_ranges(np.zeros_like(counts), counts)
    salts = np.empty_like(order)
    sorted_salts[sorted_salts == 0] = -counts
    salts[order] = sorted_salts
    starts = segments.starts - offsets[segments.rows]
    return segments.routes ^ salts.clip(0), salts, text_keys.take(segments.rows), starts


def _collect_starts_by_text(shared: DataFrame, crowded: DataFrame) -> DataFrame:
    """Collect segment start offsets per `text_key`, for all `shared` anchors and for the hot (`crowded`) subset."""
    return (
        spread_join(shared.drop("total"), crowded, "anchor", "left")
        .groupBy("text_key")
        .agg(
            collect_set("start").alias("shared"),
            collect_set(when(col("total").isNotNull(), col("start"))).alias("crowded"),
        )
    )


def _build_routed_segments(
    corpus_df: DataFrame, starts_df: DataFrame, window: int
) -> DataFrame:
    """Build the segments with shared anchors. Known duplicates of an earlier one have null `route` and `content`."""
    texts_df = corpus_df.select(
        "doc_id",
        text_key("text").alias("text_key"),
        to_utf8_bytes("text").alias("text"),
    )
    joined_df = texts_df.join(starts_df, "text_key").select(
        "doc_id", "text_key", "text", "shared", "crowded"
    )
    schema = "route long, content binary, shifts array<int>, doc_id long, text_key long, span long"
    return map_chunks(
        joined_df, partial(_route_segments, window), schema, chunk_bytes=2**20
    )


def _route_segments(
    window: int,
    doc_ids: pa.Array,
    text_keys: pa.Array,
    texts: pa.Array,
    shared: pa.Array,
    crowded: pa.Array,
) -> tuple:
    data, offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()
    ids = doc_ids.to_numpy()

    def has_start_in(start_lists: pa.ListArray, segments: Segments) -> np.ndarray:
        starts, bounds = flatten_lists(start_lists)
        return np.isin(
            segments.starts,
            starts.to_numpy() + np.repeat(offsets[:-1], np.diff(bounds)),
            kind="table",
        )

    def split_duplicates(segments: Segments) -> tuple[Segments, pa.Array, Segments]:
        bounds = zip(segments.starts.tolist(), segments.ends.tolist())
        contents = pa.array(
            [raw_bytes[start:end] for start, end in bounds], pa.binary()
        )
        _, content_ids, min_doc_ids = _deduplicate_contents(
            contents, ids[segments.rows]
        )
        is_earliest = ids[segments.rows] == min_doc_ids[content_ids]
        return (
            segments.select(is_earliest),
            contents.filter(is_earliest),
            segments.select(~is_earliest),
        )

    candidates = split_into_segments(data, offsets, window)
    candidates, contents, duplicates = split_duplicates(
        candidates.select(has_start_in(shared, candidates))
    )
    if (is_hot := has_start_in(crowded, candidates)).any():
        windows, window_contents, window_duplicates = split_duplicates(
            candidates.select(is_hot).split(data, window)
        )
        contents = pa.concat_arrays([contents.filter(~is_hot), window_contents])
        candidates, duplicates = candidates.select(~is_hot).followed_by(
            windows
        ), duplicates.followed_by(window_duplicates)

    (first_indices, shifts), duplicates = (
        _deduplicate_segments(candidates, contents),
        duplicates.merged(),
    )
    rows, starts, ends, routes = candidates.select(first_indices).followed_by(
        duplicates
    )
    shuffle_columns = [
        pa.array(routes[: len(first_indices)]),
        contents.take(first_indices),
        shifts,
    ]
    return (
        *(
            pa.concat_arrays([column, pa.nulls(len(duplicates.rows), column.type)])
            for column in shuffle_columns
        ),
        ids[rows],
        text_keys.take(rows),
        (starts - offsets[rows]) * _SPAN_BASE + ends - offsets[rows],
    )


def _deduplicate_segments(
    segments: Segments, contents: pa.Array
) -> tuple[np.ndarray, pa.ListArray]:
    """Deduplicate identical segments within each text.

    Returns the index of each first occurrence and the relative offsets of its duplicates (null if it has none).
    """
    dedup_keys = (
        segments.rows * len(contents) + contents.dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(dedup_keys, kind="stable")
    runs = run_offsets(dedup_keys[order])
    first_indices = order[runs[:-1]]
    duplicate_indices = np.delete(order, runs[:-1])
    counts = np.diff(runs) - 1
    shifts = segments.starts[duplicate_indices] - np.repeat(
        segments.starts[first_indices], counts
    )
    offsets = pa.array(lengths_to_offsets(counts), pa.int32())
    return first_indices, pa.ListArray.from_arrays(
        offsets, shifts, mask=pa.array(counts == 0)
    )


def _deduplicate_contents(
    contents: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct contents, each row's index into them, and the smallest document ID for each content."""
    encoded = contents.dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _SENTINEL_DOC_ID)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    return encoded.dictionary, content_ids, min_doc_ids


def _find_removal_spans(
    segments_df: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the spans to remove from each affected document. Spans may overlap."""
    shards_df = (
        segments_df.filter("route IS NOT NULL")
        .repartition("route")
        .sortWithinPartitions("route", "doc_id")
    )
    search_partition = partial(_search_shards, window, shard_bytes)
    matches_df = map_partitions(
        shards_df,
        search_partition,
        "doc_id long, text_key long, span long",
        shard_bytes,
    )
    spans_df = matches_df.unionByName(
        segments_df.filter("route IS NULL").select(*matches_df.columns)
    )
    return spans_df.groupBy("doc_id", "text_key").agg(
        collect_set("span").alias("finding")
    )


def _search_shards(
    window: int, shard_bytes: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the duplicate spans in each shard of a partition.

    A route may cross a shard boundary, so the distinct segments of the last route carry over to the next shard.
    """
    carryover: list[pa.RecordBatch] = []
    for chunk in coalesce_batches(chunks, shard_bytes):
        shard = pa.concat_batches([*carryover, chunk])
        doc_ids, spans, routes = (
            shard[name].to_numpy() for name in ("doc_id", "span", "route")
        )
        contents, content_ids, min_doc_ids = _deduplicate_contents(
            shard["content"], doc_ids
        )
        # Segments can only share a window if they have the same route.
        first_rows = np.unique(content_ids, return_index=True)[1]
        route_sizes = np.diff(run_offsets(routes[first_rows]))
        candidates = np.flatnonzero(np.repeat(route_sizes > 1, route_sizes))
        run_candidates, run_starts, run_ends = _find_repeated_runs(
            *flatten_bytes(contents.take(candidates)), min_doc_ids[candidates], window
        )

        is_duplicate = doc_ids > min_doc_ids[content_ids]
        content_run_offsets = np.searchsorted(
            candidates[run_candidates], np.arange(len(min_doc_ids) + 1)
        )
        counts = np.diff(content_run_offsets)[content_ids] * ~is_duplicate
        partial_rows = lengths_to_row_indices(counts)
        runs = concat_ranges(content_run_offsets[content_ids], counts)
        segment_starts = spans[partial_rows] // _SPAN_BASE
        partial_spans = (
            (segment_starts + run_starts[runs]) * _SPAN_BASE
            + segment_starts
            + run_ends[runs]
        )
        rows = np.concatenate([partial_rows, np.flatnonzero(is_duplicate)])
        yield _expand_duplicate_spans(
            shard, rows, np.concatenate([partial_spans, spans[is_duplicate]])
        )
        carryover = [shard.take(first_rows[-route_sizes[-1] :])]


def _expand_duplicate_spans(
    shard: pa.RecordBatch, rows: np.ndarray, spans: np.ndarray
) -> tuple:
    """Return the spans of the given shard rows, plus a shifted copy for each duplicate recorded in `shifts`."""
    shifts, bounds = flatten_lists(shard["shifts"].take(rows))
    source_indices = lengths_to_row_indices(np.diff(bounds))
    rows = np.concatenate([rows, rows[source_indices]])
    spans = np.concatenate(
        [
            spans,
            spans[source_indices]
            + shifts.to_numpy().astype(np.int64) * (_SPAN_BASE + 1),
        ]
    )
    return shard["doc_id"].take(rows), shard["text_key"].take(rows), spans


def _find_repeated_runs(
    data: np.ndarray, offsets: np.ndarray, min_doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of windows that also occur in an earlier document."""
    suffix_array = build_suffix_array(data)
    matches_previous = (compute_permuted_lcp(data, suffix_array) >= window)[
        suffix_array
    ]
    has_match = matches_previous | np.append(matches_previous[1:], False)
    positions = suffix_array[has_match]
    group_ids = np.cumsum(~matches_previous[has_match]) - 1

    segment_ids = lengths_to_row_indices(np.diff(offsets))[positions]
    in_bounds = positions + window <= offsets[segment_ids + 1]
    positions = positions[in_bounds]
    group_ids = group_ids[in_bounds]
    doc_ids = min_doc_ids[segment_ids[in_bounds]]
    group_offsets = run_offsets(group_ids)
    group_min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    duplicate_positions = np.sort(positions[doc_ids > group_min_doc_ids])

    runs = run_offsets(duplicate_positions - np.arange(len(duplicate_positions)))
    starts = duplicate_positions[runs[:-1]]
    ends = duplicate_positions[runs[1:] - 1] + window
    segment_ids = np.searchsorted(offsets, starts, "right") - 1
    return segment_ids, starts - offsets[segment_ids], ends - offsets[segment_ids]


def _remove_spans(text: bytes, spans: list[int] | None) -> tuple:
    removed_spans = merge_spans(divmod(span, _SPAN_BASE) for span in spans or ())
    parts = split_around_spans(text, removed_spans)
    kept_bytes = b"".join(parts)
    return (
        len(text),
        len(text) - len(kept_bytes),
        removed_spans,
        kept_bytes,
        "".join(part.decode(errors="ignore") for part in parts),
    )
