"""Primary and foreign key checks for the warehouse, since the storage layer does not enforce these constraints."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from reelmart.modeling.indicators import FACT_KEYS
from reelmart.modeling.lineage import Tables
from reelmart.operators.integrity import (
    Key,
    check_referential_integrity,
    check_primary_keys,
    profile_keys,
)
from reelmart.operators.joins import flag_matching, semi_join
from reelmart.schemas import ROLES, role_key

STAGED_KEYS = {"movies": "title_id", "people": "name_id", "ratings": "title_id"}
INDICATOR_KEYS = {"countries": "country_id", **FACT_KEYS}
MODELED_KEYS = {
    **dict.fromkeys(["ratings", "movies_clean", "movies_geo"], "title_id"),
    **{
        f"{role}s{suffix}": role_key(role)
        for role in ROLES
        for suffix in ("", "_clean")
    },
    **INDICATOR_KEYS,
}
CREDIT_IDS = ("title_id", "name_id")


def check_staging_keys(tables: Tables) -> DataFrame:
    """Check that the natural key of each staged film table is unique and non-null."""
    return check_primary_keys(
        [_staged_key(tables, table, key) for table, key in STAGED_KEYS.items()]
    )


def check_modeled_keys(
    tables: Tables, names: Iterable[str] = tuple(MODELED_KEYS)
) -> DataFrame:
    """Check that the natural or surrogate key of each modeled table is unique and non-null."""
    return check_primary_keys(
        [_modeled_key(tables, table, MODELED_KEYS[table]) for table in names]
    ).drop("key_column")


def film_foreign_keys(tables: Tables) -> list[tuple[Key, Key]]:
    """Return the foreign keys between the film tables as (child, parent) pairs."""
    credits = tables.staged("title_principals")
    cleaned_roles = tables.role_titles(*ROLES, cleaned=True)
    movies_key = _staged_key(tables, "movies", "title_id")
    foreign_keys = [
        (_staged_key(tables, "ratings", "title_id"), movies_key),
        (Key("title_principals", credits, "title_id"), movies_key),
        (
            Key("title_principals", credits, "name_id"),
            _staged_key(tables, "people", "name_id"),
        ),
    ]
    for role, bridge_key in zip(ROLES, _bridge_keys(tables, credits), strict=True):
        child_key = Key(
            f"{role}s_clean",
            cleaned_roles,
            "title_id",
            weight="count",
            where=f"category = '{role}'",
        )
        foreign_keys.append((child_key, bridge_key))
    return foreign_keys


def indicator_foreign_keys(tables: Tables) -> list[tuple[Key, Key]]:
    """Return the foreign keys from both fact tables to the countries dimension."""
    return [
        (
            _modeled_key(tables, table, "country_id"),
            _modeled_key(tables, "countries", "country_id"),
        )
        for table in FACT_KEYS
    ]


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Count the child rows and `orphans` (null or unmatched keys) for each foreign key."""
    report = check_referential_integrity(
        [*film_foreign_keys(tables), *indicator_foreign_keys(tables)]
    )
    return report.selectExpr(
        "child", "parent", "child_rows", "null_keys + dangling AS orphans", "passed"
    )


def check_bridge_keys(tables: Tables) -> DataFrame:
    """Check each bridge table against each cleaned film table, counting null keys and `orphans` separately."""
    bridge_keys = _bridge_keys(tables)
    film_keys = [
        Key(table, tables.with_copies(table), "title_id")
        for table in ("movies_clean", "movies_geo")
    ]
    report = check_referential_integrity(
        [(child, parent) for parent in film_keys for child in bridge_keys]
    )
    renames = {
        "parent": "film_table",
        "child": "bridge",
        "child_rows": "bridge_rows",
        "dangling": "orphans",
    }
    return report.select(
        "parent", "child", "child_rows", "null_keys", "dangling", "passed"
    ).withColumnsRenamed(renames)


def check_actor_coverage(tables: Tables) -> DataFrame:
    """Count all modeled films and those with no row in the actors table."""
    actors_key = Key(
        "actors", tables.role_titles("actor", cleaned=False), "title_id", weight="count"
    )
    report = check_referential_integrity(
        [(_modeled_key(tables, "movies", "title_id"), actors_key)]
    )
    return report.selectExpr(
        "child_rows AS films", "null_keys + dangling AS without_actor", "passed"
    )


def profile_cardinality(tables: Tables) -> DataFrame:
    """Count the rows, distinct films and distinct people in the credits table and each bridge table."""
    credits = tables.staged("title_principals")
    title_keys = [
        Key("title_principals", credits, "title_id"),
        *_bridge_keys(tables, credits),
    ]
    return profile_keys(
        [key._replace(column=column) for key in title_keys for column in CREDIT_IDS]
    )


def orphan_credits(
    credits: DataFrame, movies: DataFrame, people: DataFrame
) -> DataFrame:
    """Return credits whose film or person is null or unknown, with `missing_film` and `missing_person` flags."""
    flagged = flag_matching(credits, movies, "title_id", "has_film")
    flagged = flag_matching(flagged, people, "name_id", "has_person", count_in=credits)
    return flagged.filter("NOT (has_film AND has_person)").select(
        *credits.columns,
        (~col("has_film")).alias("missing_film"),
        (~col("has_person")).alias("missing_person"),
    )


def conflicting_values(df: DataFrame, key: str) -> DataFrame:
    """Return each `id` and `column_name` with conflicting values. `versions` is the distinct count, including null.

    These duplicate keys remain after exact duplicates are dropped, so they explain why a key check still fails.
    """
    duplicates = semi_join(df, df.groupBy(key).count().filter("count > 1"), key)
    as_strings = duplicates.selectExpr(
        f"{key} AS id",
        *(f"string({name}) AS {name}" for name in df.columns if name != key),
    )
    values = as_strings.unpivot("id", None, "column_name", "value").distinct()
    return (
        values.groupBy("id", "column_name")
        .agg(count("*").alias("versions"))
        .filter("versions > 1")
    )


def _staged_key(tables: Tables, table: str, column: str) -> Key:
    return Key(table, tables.staged(table), column)


def _bridge_keys(tables: Tables, credits: DataFrame | None = None) -> list[Key]:
    """Return the `title_id` key of each role's bridge table. Unmaterialized bridges share one scan of the credits."""
    keys = []
    for role in ROLES:
        if tables.is_stored(f"{role}_movie"):
            keys.append(_modeled_key(tables, f"{role}_movie", "title_id"))
        else:
            credits = credits or tables.staged("title_principals")
            keys.append(
                Key(f"{role}_movie", credits, "title_id", where=f"category = '{role}'")
            )
    return keys


def _modeled_key(tables: Tables, table: str, column: str) -> Key:
    return Key(table, tables.modeled(table), column)
