"""Definitions of all modeled tables, shared by jobs that materialize them and queries that derive them on the fly."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart import schemas
from reelmart.modeling.cleaning import CLEANING_SPECS, LIFE_YEARS, filter_not_null
from reelmart.modeling.films import (
    bridge_table,
    drop_copies,
    role_counts,
    role_name_counts,
    role_table,
)
from reelmart.modeling.indicators import FACT_KEYS, country_dimension, fact_table
from reelmart.operators.rows import union_all
from reelmart.sources.versions import StoredTable
from reelmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ModelSpec:
    """Definition of a modeled table. `build` receives the `staged` tables followed by the `modeled` ones.

    If `can_sift` is set, `build` accepts `sift`, which produces the same rows with more scans and a smaller shuffle.
    """

    build: Callable[..., DataFrame]
    staged: tuple[str, ...] = ()
    modeled: tuple[str, ...] = ()
    can_sift: bool = False


MODEL_SPECS = {
    "movies": ModelSpec(drop_copies, ("movies",), can_sift=True),
    "ratings": ModelSpec(drop_copies, ("ratings",), can_sift=True),
    **{
        f"{role}s": ModelSpec(
            partial(role_table, role=role),
            ("people", "title_principals"),
            can_sift=True,
        )
        for role in schemas.ROLES
    },
    **{
        f"{role}_movie": ModelSpec(
            partial(bridge_table, role=role), ("title_principals",)
        )
        for role in schemas.ROLES
    },
    **{
        table: ModelSpec(spec.clean, modeled=(spec.source,))
        for table, spec in CLEANING_SPECS.items()
    },
    "countries": ModelSpec(country_dimension, ("gdp_long",)),
    **{
        name: ModelSpec(
            partial(fact_table, measure=name), (f"{name}_long",), ("countries",)
        )
        for name in FACT_KEYS
    },
}

_CLEANED_ROLES = {f"{role}s_clean": role for role in schemas.ROLES}
_HAS_LIFE_YEARS = " AND ".join(f"{year} IS NOT NULL" for year in LIFE_YEARS)


class Tables:
    """Access to the tables in a folder, which is either a warehouse or holds staged tables as `<table>.parquet`.

    If `warehouse` is given, its modeled tables take precedence over those in the folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, warehouse: Warehouse | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._modeled_in = [warehouse.folder, folder] if warehouse else [folder]
        self._written: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    def staged(self, table: str) -> DataFrame:
        """Read a staged table with its declared schema."""
        stored = StoredTable.find(self._spark, f"{self._folder}/staging/{table}")
        return (
            stored or StoredTable(self._spark, f"{self._folder}/{table}.parquet")
        ).rows(schemas.STAGED[table])

    def is_stored(self, table: str) -> bool:
        """Return whether a modeled table can be read from storage instead of derived."""
        return table in self._written or self._find(table) is not None

    def modeled(self, table: str) -> DataFrame:
        """Read a modeled table from storage if it exists, otherwise derive it on the fly."""
        if table in self._written:
            return self._written[table]
        if stored := self._find(table):
            return stored.rows()
        if table not in self._derived:
            self._derived[table] = self.derive(table)
        return self._derived[table]

    def with_copies(self, table: str) -> DataFrame:
        """Return a modeled table that may have duplicates. Deduplication reads every column and is often unneeded."""
        if self.is_stored(table):
            return self.modeled(table)
        spec = MODEL_SPECS[table]
        sources = [*map(self.staged, spec.staged), *map(self.with_copies, spec.modeled)]
        return sources[0] if spec.build is drop_copies else spec.build(*sources)

    def role_rows(self, role: str, condition: str) -> DataFrame:
        """Filter a role table by a SQL condition on person columns, pushed down to the scan if the table is derived."""
        if self.is_stored(f"{role}s"):
            return self.modeled(f"{role}s").filter(condition)
        return role_table(
            self.staged("people").filter(condition),
            self.staged("title_principals"),
            role,
        )

    def role_titles(self, *roles: str, cleaned: bool) -> DataFrame:
        """Return `category` and `title_id` from the (optionally cleaned) role tables, with `count` as the row weight.

        For tables that are not stored, this pre-aggregates each person's rows instead of joining them all to credits.
        """
        tables = {role: f"{role}s_clean" if cleaned else f"{role}s" for role in roles}
        stored = {
            role: self.modeled(table)
            for role, table in tables.items()
            if self.is_stored(table)
        }
        dfs = [
            df.selectExpr(f"'{role}' AS category", "title_id", "1L AS count")
            for role, df in stored.items()
        ]
        if derived_roles := [role for role in roles if role not in stored]:
            credits = self.staged("title_principals").filter(
                col("category").isin(derived_roles)
            )
            dfs.append(
                role_counts(
                    filter_not_null(
                        self.staged("people"), LIFE_YEARS if cleaned else ()
                    ),
                    credits,
                )
            )
        return union_all(dfs)

    def role_names(self, role: str) -> DataFrame:
        """Return `name` from a role table, with `count` as the row weight."""
        if self.is_stored(f"{role}s"):
            return self.modeled(f"{role}s").selectExpr("name", "1L AS count")
        return role_name_counts(self.staged("people"), self.modeled(f"{role}_movie"))

    def derive(self, table: str, *, whole: bool = False) -> DataFrame:
        """Recompute a modeled table from its upstream tables.

        Set `whole` if all rows and columns will be read. Extra scans are then worthwhile to avoid shuffling wide rows.
        """
        spec = MODEL_SPECS[table]
        if table in _CLEANED_ROLES:
            return spec.build(self.role_rows(_CLEANED_ROLES[table], _HAS_LIFE_YEARS))
        options = {"sift": whole} if spec.can_sift else {}
        return spec.build(
            *map(self.staged, spec.staged), *map(self.modeled, spec.modeled), **options
        )

    def store(
        self, table: str, warehouse: Warehouse, *, replace: bool = True
    ) -> DataFrame:
        """Derive a modeled table and write it to a warehouse. Tables derived afterwards read the stored result."""
        self._written[table] = warehouse.modeled.write(
            table, self.derive(table, whole=True), replace=replace
        )
        return self._written[table]

    def _find(self, table: str) -> StoredTable | None:
        candidates = (
            StoredTable.find(self._spark, f"{folder}/modeled/{table}")
            for folder in self._modeled_in
        )
        return next(filter(None, candidates), None)
