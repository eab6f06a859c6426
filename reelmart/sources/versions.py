"""The versioned storage layout of a table.

    <table>/<version>/                    base snapshot: all rows as of the last full write
    <table>/<version>/_changes/<version>/ rows upserted since, which replace base rows with the same key

Only committed versions are visible, and the latest one at each level is current. Merges and appends store metadata
columns in the files, which are hidden from readers of the table.

A patch holds changes propagated from another table. It lists the replaced keys as separate key-only rows, since all
rows for a key may have been deleted.
"""

import re
import uuid
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from reelmart.operators.sieve import bloom_anti_join
from reelmart.sources import folders

# A struct column in the change files whose field names identify the key columns.
CHANGED_KEY = "_key"
# Flags the patch rows that only identify a replaced key.
_KEY_ONLY = "_key_only"
_METADATA_COLUMNS = (CHANGED_KEY, "_version", "_action", "_identity")

_VERSION_NAME = re.compile(r"v([0-9]{9})_[0-9a-f]+")
# The `_SUCCESS` file marks a version as committed, but some clusters disable it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Used unless the session sets a codec. The tables are mostly text, which Spark's default codec compresses poorly.
_DEFAULT_CODEC = "zstd"


@dataclass(frozen=True)
class StoredTable:
    """The paths of a table's current base snapshot and changes."""

    spark: SparkSession
    base: str
    changes: str | None = None

    @classmethod
    def find(cls, spark: SparkSession, table_folder: str) -> Self | None:
        """Return the table stored in a folder, or None if it has no committed version."""
        base = _current_version(spark, table_folder)
        return (
            cls(spark, base, _current_version(spark, f"{base}/_changes"))
            if base
            else None
        )

    def with_changes(self, changes: DataFrame) -> Self:
        """Write `changes` as a new version that supersedes the current changes."""
        return type(self)(
            self.spark, self.base, write_version(changes, f"{self.base}/_changes")
        )

    def is_patched(self) -> bool:
        """Return whether the table has changes from a patch rather than from merges."""
        return bool(self.changes) and _KEY_ONLY in self._schema_in(self.changes).names

    def changed(self) -> tuple[DataFrame, DataFrame]:
        """Return the keys changed since the last full write and their current rows. The table must have changes."""
        changes = self.spark.read.schema(
            f"{self.schema().toDDL()}, {_KEY_ONLY} boolean"
        ).parquet(self.changes)
        keys = changes.filter(f"{_KEY_ONLY} IS NOT FALSE").select(*self._key())
        return keys, changes.filter(f"{_KEY_ONLY} IS NOT TRUE").drop(_KEY_ONLY)

    def note_origin(self, source: Self) -> None:
        """Write a marker file recording that the base snapshot was derived from the current rows of `source`."""
        fs, marker_path = folders.file_system(self.spark, self._origin_note(source))
        fs.createNewFile(marker_path)

    def stems_from(self, source: Self) -> bool:
        """Return whether the base snapshot was derived from `source` and `source` has had no full write since."""
        return folders.exists(self.spark, self._origin_note(source))

    def base_schema(self) -> StructType:
        """Return the schema of the base snapshot, including metadata columns."""
        return self._schema_in(self.base)

    def schema(self) -> StructType:
        """Return the schema exposed to readers."""
        return visible(self.base_schema())

    def query(self) -> str:
        """Build the SQL query for the current rows. The table must have changes."""
        columns = ", ".join(f"`{name}`" for name in self.schema().names)
        join_key = ", ".join(self._key())
        keys = changes = f"parquet.`{self.changes}`"
        if self.is_patched():
            keys = f"(SELECT {join_key} FROM {keys} WHERE {_KEY_ONLY})"
            changes = f"{changes} WHERE NOT {_KEY_ONLY}"
        return f"""
            SELECT {columns} FROM parquet.`{self.base}` LEFT ANTI JOIN {keys} USING ({join_key})
            UNION ALL SELECT {columns} FROM {changes}"""

    def rows(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows, using `schema` if given. Columns missing from the table are filled with nulls."""
        if not self.changes:
            return self.spark.read.schema(schema or self.schema()).parquet(self.base)
        base_df, (keys, changes) = (
            self.spark.read.schema(self.schema()).parquet(self.base),
            self.changed(),
        )
        merged_df = bloom_anti_join(base_df, keys, keys.columns).unionByName(changes)
        return merged_df.to(schema) if schema else merged_df

    def _origin_note(self, source: Self) -> str:
        return f"{self.base}/_from_{source.base.rpartition('/')[2]}"

    def _key(self) -> list[str]:
        return self._schema_in(self.changes)[CHANGED_KEY].dataType.names

    def _schema_in(self, folder: str) -> StructType:
        return self.spark.read.parquet(
            folders.first_file(self.spark, folder, ".parquet")
        ).schema


def visible(schema: StructType) -> StructType:
    """Return the schema without its metadata columns."""
    return StructType(
        [field for field in schema if field.name not in _METADATA_COLUMNS]
    )


def as_patch(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Build a patch that replaces all existing rows for `keys` with `rows`."""
    patch = rows.withColumn(_KEY_ONLY, lit(False))
    patch = patch.unionByName(
        keys.withColumn(_KEY_ONLY, lit(True)), allowMissingColumns=True
    )
    return patch.withColumn(CHANGED_KEY, struct(*keys.columns))


def write_version(rows: DataFrame, folder: str, **options: Any) -> str:
    """Write rows as the next version and return its path. A random suffix keeps concurrent writers from colliding."""
    version_numbers = [
        int(_VERSION_NAME.match(name)[1])
        for name in _version_names(rows.sparkSession, folder)
    ]
    version_path = (
        f"{folder}/v{max(version_numbers, default=0) + 1:09d}_{uuid.uuid4().hex[:8]}"
    )
    codec = rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
    )
    rows.write.option("compression", codec).options(
        **options, **_SUCCESS_MARKER_OPTIONS
    ).parquet(version_path)
    return version_path


def _current_version(spark: SparkSession, folder: str) -> str | None:
    paths_newest_first = (
        f"{folder}/{name}" for name in reversed(_version_names(spark, folder))
    )
    return next(
        (
            path
            for path in paths_newest_first
            if folders.exists(spark, f"{path}/_SUCCESS")
        ),
        None,
    )


def _version_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in folders.subfolders(spark, folder)
        if _VERSION_NAME.fullmatch(name)
    ]
