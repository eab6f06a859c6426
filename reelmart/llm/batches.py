"""Helpers for running Python code on executors over size-limited chunks of Arrow data.

A kernel takes one Arrow array per input column and returns its output columns in order, each as an Arrow array, a
NumPy array or a list.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reelmart
from reelmart.llm.columns import with_struct_fields
from reelmart.sources.folders import file_system
from reelmart.sources.scratch import new_folder

CHUNK_BYTES = 2**22

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

Kernel = Callable[..., Iterable]
Batch = TypeVar("Batch", pa.RecordBatch, pa.StructArray)

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def split_batches(
    batches: Iterable[Batch], max_bytes: int = CHUNK_BYTES
) -> Iterator[Batch]:
    """Split batches into non-empty slices of at most `max_bytes`. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from split_batches(
                (batch.slice(0, midpoint), batch.slice(midpoint)), max_bytes
            )
        elif len(batch):
            yield batch


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate adjacent batches up to `max_bytes`, for operations that are only efficient on large batches."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if buffered and buffered_bytes + batch.nbytes > max_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def make_row_kernel(row_func: Callable[..., tuple]) -> Kernel:
    """Create a kernel that calls `row_func` on the Python values of each row."""
    return lambda *arrays: zip(*map(row_func, *(array.to_pylist() for array in arrays)))


def with_kernel_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    kernel: Kernel,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to `input_cols`.

    The kernel must return one output row per input row. Only `input_cols` are transferred from the JVM to Python.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(batches, chunk_bytes):
            yield _to_record_batch(
                kernel(*chunk.flatten()), arrow_schema
            ).to_struct_array()

    _prepare_session(df.sparkSession)
    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(input_cols))
    )
    return with_struct_fields(df, arrow_udf(apply_kernel, spark_schema)(input_struct))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Iterable]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Transform each partition with `func`, which takes an iterator of chunks and yields batches of output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(split_batches(batches, chunk_bytes))
        )

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Transform each chunk with `kernel`, which may return any number of rows."""
    return map_partitions(
        df,
        lambda chunks: (kernel(*chunk.columns) for chunk in chunks),
        schema,
        chunk_bytes,
    )


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    """Configure a session to run kernels.

    Spark's default 64 MB batches cost each task several times that in buffer memory, so use a smaller default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    package_dir = Path(reelmart.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in (*package_dir.rglob("*.py"), *package_dir.rglob("*.json")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_location = f"{new_folder(spark, 'code')}.zip"
    fs, path = file_system(spark, zip_location)
    stream = fs.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _contexts_with_package.add(spark.sparkContext)
