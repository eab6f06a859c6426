"""Human-readable dumps of job output for inspection and comparison."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def run_folder(parent_dir: str) -> str:
    """Return a directory path under `parent_dir` named after the current UTC time, with microsecond precision."""
    return f"{parent_dir}/{datetime.now(UTC):%Y_%m_%d_%H_%M_%S_%f}"


def dump_rows(rows: DataFrame, folder: str) -> None:
    """Write rows to a new directory as JSON Lines, including null fields."""
    rows.write.json(folder, ignoreNullFields=False)


def read_dump(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines dump, failing on any malformed record."""
    return spark.read.json(folder, schema=schema, mode="FAILFAST")
