"""Row-level Python transformations, for logic that cannot be written as column expressions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RowFunction = Callable[[dict[str, Any]], Iterable[Mapping[str, Any]] | None]

_ROWS_PER_BATCH = 10_000


def map_rows(df: DataFrame, func: RowFunction, schema: StructType | str) -> DataFrame:
    """Flat-map `func` over `df`. It receives each row as a dict and returns zero or more dicts, or None.

    Rows are transferred to and from Python in bounded Arrow batches. Select the columns that `func` needs first,
    because Spark cannot prune columns through a Python function.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row) or ()
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)
