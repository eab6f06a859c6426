"""Streaming file sources. Files are read in place, and a job processes each file once, however late it arrives."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.sources import folders
from reelmart.sources.csv_files import (
    ExportTimes,
    number_lines,
    split_reader_session,
    with_file_metadata,
)
from reelmart.sources.deliveries import archived_lines, is_archive
from reelmart.sources.warehouse import Warehouse

# Maximum total size of the files in a micro-batch. A batch always includes at least one file.
BYTES_PER_BATCH = 2**33

# Spark never splits a file across micro-batches, so a single-file source is streamed as this many shards.
SINGLE_FILE_BATCHES = 3

# By default, Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A named stream with its own checkpoint, and a transform applied to each of its micro-batches."""

    name: str
    stream: DataFrame
    complete: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df
    can_grow: bool = True


def parquet_feeds(
    spark: SparkSession,
    location: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> list[Feed]:
    """Create feeds with the given schema for a folder's existing and new Parquet files, or for a single file.

    A single-file source is reprocessed if it is replaced by a file of a different size.
    """
    reader = _reader(spark, bytes_per_batch).schema(schema)
    if folders.is_folder(spark, location):
        return [Feed("files", reader.parquet(location))]
    # A file stream requires a folder or a glob, so wrap the file name in braces to make it a glob.
    folder, _, file_name = folders.qualify_path(spark, location).rpartition("/")
    df = reader.parquet(f"{folder}/{{{file_name}}}")
    size = folders.size(spark, location)
    shards = [
        df.filter(f"_metadata.row_index % {SINGLE_FILE_BATCHES} = {i}")
        for i in range(SINGLE_FILE_BATCHES)
    ]
    return [
        Feed(f"share_{i}_of_{size}_bytes", shard, can_grow=False)
        for i, shard in enumerate(shards)
    ]


def delivery_feeds(
    spark: SparkSession,
    location: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    export_times: ExportTimes = None,
) -> list[Feed]:
    """Create feeds of raw lines from a folder's existing and new CSV files, or from an archive of lines."""
    if is_archive(location):
        feeds = parquet_feeds(spark, location, schemas.DELIVERY_LINES, bytes_per_batch)
        return [replace(feed, complete=archived_lines) for feed in feeds]
    lines = with_file_metadata(
        _reader(split_reader_session(spark), bytes_per_batch).text(location)
    )
    return [Feed("csv_files", lines, partial(number_lines, export_times=export_times))]


def consume(
    feeds: Sequence[Feed],
    warehouse: Warehouse,
    job: str,
    handler: Callable[[DataFrame, str], None],
    every: str | None,
) -> None:
    """Call `handler` with each micro-batch and a unique batch key that is stable across retries.

    Checkpoints are stored in the warehouse. Returns once all available files are processed, or keeps polling for new
    files if `every` is a trigger interval such as `5 minutes`.
    """

    def process_batch(feed: Feed, batch_df: DataFrame, batch_id: int) -> None:
        handler(feed.complete(batch_df), f"{feed.name}/{batch_id}")

    for feed in feeds:
        trigger = (
            {"processingTime": every}
            if every and feed.can_grow
            else {"availableNow": True}
        )
        writer = feed.stream.writeStream.trigger(**trigger).foreachBatch(
            partial(process_batch, feed)
        )
        query = writer.start(
            checkpointLocation=f"{warehouse.folder}/progress/{job}/{feed.name}"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _reader(spark: SparkSession, bytes_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
