"""The warehouse: one catalog namespace per layer, with Parquet tables under a single root folder.

A table is stored in `<warehouse>/<layer>/<table>/<version>`. Spark's overwrite mode deletes a table before writing
the new rows, so a failure in between loses both old and new data. Instead, each write creates a new version, and the
catalog switches to it only once it is committed. This also lets a job overwrite a table that it reads from. A merge
writes only changed rows (see `versions`).
"""

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from threading import Lock
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.sources import folders
from reelmart.sources.scratch import new_folder
from reelmart.sources.versions import StoredTable, as_patch, visible, write_version

LAYERS = ("staging", "quarantine", "modeled", "reporting")

_log = logging.getLogger(__name__)


class WarehouseError(RuntimeError):
    """Raised when a job aborts to protect the warehouse's tables."""


class TableExistsError(WarehouseError):
    """Raised when a write would unintentionally overwrite an existing table."""


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` by name and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use a letter, then letters, digits and underscores"
        )
    return name


class Namespace:
    """A warehouse layer. Initialization creates its database if needed and registers tables from previous runs."""

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.name = _validate_identifier(name)
        self._spark = spark
        self._folder = folder
        self._mark = f"A table of the reelmart layer at {folder}"
        self._own_versions: dict[str, list[str]] = defaultdict(list)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :folder",
            {"folder": folder},
        )
        for table in folders.subfolders(spark, folder):
            if stored := StoredTable.find(spark, f"{folder}/{table}"):
                self._require_own(table)
                if stored.changes:
                    self._register_with_changes(table, stored)
                else:
                    self._register(table, stored.base, stored.schema())

    def qualified(self, table: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.name}.{_validate_identifier(table)}"

    def stored(self, table: str) -> StoredTable | None:
        """Return a table's current storage paths, or None if the table was never written."""
        return StoredTable.find(self._spark, self._table_folder(table))

    def location(self, table: str) -> str | None:
        """Return the path of a table's base snapshot, or None if the table was never written."""
        return stored.base if (stored := self.stored(table)) else None

    def has(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self.stored(table) is not None

    def read(self, table: str) -> DataFrame:
        """Refresh a table or view and return its current rows."""
        self._spark.catalog.refreshTable(self.qualified(table))
        return self._spark.table(self.qualified(table))

    def require_absent(self, tables: Sequence[str]) -> None:
        """Raise `TableExistsError` if any of the tables exists in storage or in the catalog."""
        for table in tables:
            if self.has(table) or self._spark.catalog.tableExists(
                self.qualified(table)
            ):
                raise TableExistsError(
                    f"{self.qualified(table)} exists; pass replace=True to rebuild it"
                )

    def write(
        self,
        table: str,
        rows: DataFrame,
        *,
        replace: bool = True,
        only_keys: DataFrame | None = None,
        **options: Any,
    ) -> DataFrame:
        """Atomically write rows to a table and return the stored rows.

        With `only_keys`, `rows` covers only those keys, and all other keys take their rows from the base snapshot.
        `options` are passed to the Parquet writer on a full write.
        """
        if not replace:
            self.require_absent([table])
        self._require_own(table)
        if only_keys is not None:
            self.write_changes(table, as_patch(only_keys, rows))
            return self._spark.table(self.qualified(table))
        version_path = write_version(rows, self._table_folder(table), **options)
        self._register(table, version_path, visible(rows.schema))
        self._retire_own_versions(version_path)
        _log.info("wrote %s to %s", self.qualified(table), version_path)
        return self._spark.table(self.qualified(table))

    def write_changes(self, table: str, changes: DataFrame) -> None:
        """Atomically write the cumulative changes since a table's last full write."""
        stored = self.stored(table).with_changes(changes)
        self._register_with_changes(table, stored)
        self._retire_own_versions(stored.changes)
        _log.info(
            "wrote the changes of %s to %s", self.qualified(table), stored.changes
        )

    def create_empty(self, table: str, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        empty_df = self._spark.range(0).selectExpr(
            *(f"NULL AS `{name}`" for name in schema.names)
        )
        self.write(table, conform_to_schema(empty_df, schema), replace=False)

    def publish_view(
        self, view: str, query: str, parameters: Mapping[str, Any] | None = None
    ) -> None:
        """Create or replace a persistent view. `parameters` are bound to the query's `:name` markers."""
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}",
            dict(parameters or {}),
        )

    def _table_folder(self, table: str) -> str:
        return f"{self._folder}/{_validate_identifier(table)}"

    def _require_own(self, table: str) -> None:
        """Raise `TableExistsError` if the name belongs to a catalog table that this warehouse did not create."""
        name = self.qualified(table)
        catalog = self._spark.catalog
        if (
            catalog.tableExists(name)
            and catalog.getTable(name).description != self._mark
        ):
            raise TableExistsError(
                f"{name} was not made by this warehouse; choose another namespace name"
            )

    def _register(self, table: str, path: str, schema: StructType) -> None:
        """Point the catalog at a version. The table is external, so dropping it never deletes data files."""
        name = self.qualified(table)
        catalog = self._spark.catalog
        if catalog.tableExists(name):
            table_type = "VIEW" if self._is_view(name) else "TABLE"
            if (
                table_type == "TABLE"
                and self._spark.table(name).schema.simpleString()
                == schema.simpleString()
            ):
                self._spark.sql(
                    f"ALTER TABLE {name} SET LOCATION :folder", {"folder": path}
                )
                return
            self._spark.sql(f"DROP {table_type} {name}")
        catalog.createTable(
            name,
            path=path,
            source="parquet",
            schema=schema.toNullable(),
            description=self._mark,
        )

    def _register_with_changes(self, table: str, stored: StoredTable) -> None:
        """Register a table as a merge-on-read view that applies its changes to the base snapshot."""
        name = self.qualified(table)
        catalog = self._spark.catalog
        if catalog.tableExists(name) and not self._is_view(name):
            self._spark.sql(f"DROP TABLE {name}")
        escaped_comment = self._mark.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT '{escaped_comment}' AS {stored.query()}"
        )

    def _is_view(self, name: str) -> bool:
        return self._spark.catalog.getTable(name).tableType == "VIEW"

    def _retire_own_versions(self, latest_version: str) -> None:
        """Retain only the last two versions this run wrote to a folder, to limit a long-running stream's disk usage.

        The previous version is kept for in-flight readers. Versions written by other runs are never deleted.
        """
        versions = self._own_versions[latest_version.rpartition("/")[0]]
        versions.append(latest_version)
        if len(versions) > 2:
            fs, expired_path = folders.file_system(self._spark, versions.pop(0))
            fs.delete(expired_path, True)


class Warehouse:
    """The layers under one root folder. `namespaces` overrides their catalog names, as in `staging="film_staging"`."""

    def __init__(self, spark: SparkSession, folder: str, **namespaces: str) -> None:
        if unknown_layers := set(namespaces) - set(LAYERS):
            raise ValueError(
                f"unknown layers {sorted(unknown_layers)}; the layers are {list(LAYERS)}"
            )
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self._names = namespaces
        self._layers: dict[str, Namespace] = {}
        self._opening = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch folder, with unique namespace names."""
        suffix = uuid.uuid4().hex[:12]
        return cls(
            spark,
            new_folder(spark, "warehouse"),
            **{layer: f"{layer}_{suffix}" for layer in LAYERS},
        )

    @property
    def staging(self) -> Namespace:
        """Deliveries as loaded: typed, but neither deduplicated nor cleaned."""
        return self._open("staging")

    @property
    def quarantine(self) -> Namespace:
        """Rejected lines and invalid values."""
        return self._open("quarantine")

    @property
    def modeled(self) -> Namespace:
        """Deduplicated, keyed and cleaned tables."""
        return self._open("modeled")

    @property
    def reporting(self) -> Namespace:
        """Views over the modeled tables."""
        return self._open("reporting")

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL against the warehouse, using qualified table names such as `modeled.movies`."""
        for layer in LAYERS:
            self._open(layer)
        return self.spark.sql(query)

    def _open(self, layer: str) -> Namespace:
        with self._opening:
            if layer not in self._layers:
                self._layers[layer] = Namespace(
                    self.spark, self._names.get(layer, layer), f"{self.folder}/{layer}"
                )
            return self._layers[layer]
