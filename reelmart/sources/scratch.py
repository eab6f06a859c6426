"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.folders import qualify_path, file_system

_RELEASE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_PER_TASK = "spark.sql.maxConcurrentOutputFileWriters"
_steps_running: Counter[SparkSession] = Counter()
_steps_running_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without, and uses its SQL warehouse."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return qualify_path(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/reelmart-{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Write a reliable checkpoint to the shared folder, freezing the rows and their partitioning."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to a new folder as Parquet and read it back.

    This freezes its values, truncates its lineage and, unlike `checkpoint`, gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    folder = folder or new_folder(spark, "rows")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _releasing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. Otherwise the files accumulate until garbage collection."""
    with _steps_running_lock:
        owns_setting = (
            spark in _steps_running or spark.conf.get(_RELEASE_SHUFFLE_FILES) == "false"
        )
        if owns_setting:
            _steps_running[spark] += 1
            spark.conf.set(_RELEASE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        with _steps_running_lock:
            _steps_running[spark] -= owns_setting
            if not _steps_running[spark]:
                del _steps_running[spark]
                spark.conf.set(_RELEASE_SHUFFLE_FILES, not owns_setting)


class Scratch:
    """A temporary folder for an iterative job's intermediate results, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_folder(spark, label)
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in self._cached:
            df.unpersist()
        fs, path = file_system(self._spark, self._folder)
        fs.delete(path, True)

    def save(self, df: DataFrame, series: str = "steps") -> DataFrame:
        """Materialize an intermediate result and clean up its shuffle files."""
        with _releasing_shuffle_files(self._spark):
            return materialize(df, f"{self._folder}/{series}/{uuid.uuid4().hex}")

    def save_split(
        self, df: DataFrame, column: str, values: Sequence[str]
    ) -> DataFrame:
        """Materialize rows whose `column` is in a small set of `values`, partitioned by it for partition pruning."""
        folder = f"{self._folder}/splits/{uuid.uuid4().hex}"
        conf = self._spark.conf
        previous_limit = conf.get(_OPEN_FILES_PER_TASK)
        # A task that reaches the concurrent writer limit falls back to sorting its rows.
        conf.set(_OPEN_FILES_PER_TASK, len(values) + 1)
        try:
            df.filter(df[column].isin(*values)).write.partitionBy(column).parquet(
                folder
            )
        finally:
            conf.set(_OPEN_FILES_PER_TASK, previous_limit)
        return self._spark.read.schema(df.schema).parquet(folder)

    def finish(self, df: DataFrame) -> DataFrame:
        """Like `save`, but for the job's final result, which is kept after the block exits."""
        with _releasing_shuffle_files(self._spark):
            return materialize(df)

    def gather(self, series: str) -> DataFrame:
        """Read all intermediate results saved under `series` in a single scan."""
        return self._spark.read.option("recursiveFileLookup", True).parquet(
            f"{self._folder}/{series}"
        )

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame reused across iterations until the block exits. Lost partitions are recomputed."""
        self._cached.append(df.persist())
        return df
