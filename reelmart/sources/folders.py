"""File and directory utilities that work with any Hadoop file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`. PySpark has no public API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog and readers resolve it to the same location."""
    fs, hadoop_path = file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    return fs.getFileStatus(hadoop_path).getLen()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `path`, or an empty list if it does not exist."""
    fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in fs.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def first_file(spark: SparkSession, directory: str, suffix: str) -> str:
    """Return the path of any file in `directory` whose name ends in `suffix`, without listing the rest."""
    fs, hadoop_path = file_system(spark, directory)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if (path := entries.next().getPath().toString()).endswith(suffix):
            return path
    raise FileNotFoundError(f"no {suffix} file in {directory}")
