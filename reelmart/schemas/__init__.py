"""Declared schemas for the staged and cleaned tables. All columns are nullable and all numeric types are 64-bit."""

import json
from collections.abc import Iterable, Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
}


def schema_of(columns: Mapping[str, str]) -> StructType:
    """Build a schema from a mapping of column names to type names (string, bigint, double or timestamp)."""
    if unknown_types := set(columns.values()) - set(_TYPES):
        raise ValueError(
            f"unknown column types {sorted(unknown_types)}; use one of {sorted(_TYPES)}"
        )
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in columns.items()]
    )


def read_schema_file(path: Traversable) -> StructType:
    """Read a JSON schema file: a list of objects with a `name` and a `type`, in column order."""
    return schema_of(
        {
            column["name"]: column["type"]
            for column in json.loads(path.read_text(encoding="utf-8"))
        }
    )


def _derived(
    source: StructType, names: Iterable[str], **type_overrides: str
) -> StructType:
    """Build a schema for `names`, taking types from `source` unless they are set in `type_overrides`."""
    return schema_of(
        {
            name: type_overrides.get(name) or source[name].dataType.simpleString()
            for name in names
        }
    )


MOVIES = read_schema_file(files(__name__) / "movies.json")
PEOPLE = read_schema_file(files(__name__) / "people.json")
TITLE_PRINCIPALS = read_schema_file(files(__name__) / "title_principals.json")

# The demographic groups in the ratings table, in column order.
_AGES = ("0age", "18age", "30age", "45age")
VOTER_GROUPS = (
    *(f"allgenders_{age}" for age in _AGES),
    *(
        f"{gender}_{age}"
        for gender in ("males", "females")
        for age in ("allages", *_AGES)
    ),
)
RATING_TOTALS = {
    "weighted_average_vote": "double",
    "total_votes": "bigint",
    "mean_vote": "double",
    "median_vote": "double",
    **{f"votes_{score}": "bigint" for score in range(10, 0, -1)},
}
RATING_AUDIENCES = {
    f"{group}_voters_{metric}": "double"
    for group in ("top1000", "us", "non_us")
    for metric in ("rating", "votes")
}
RATINGS = schema_of(
    {
        "title_id": "string",
        **RATING_TOTALS,
        **{
            f"{group}_{metric}": "double"
            for group in VOTER_GROUPS
            for metric in ("avg_vote", "votes")
        },
        **RATING_AUDIENCES,
    }
)

INDICATOR_IDS = ("country_name", "country_code", "indicator_name", "indicator_code")
# The wide-format files have a column for 2019, but the published data ends in 2018.
WIDE_YEARS = range(1960, 2020)
PUBLISHED_YEARS = range(1960, 2019)

_INDICATOR_IDS = dict.fromkeys(INDICATOR_IDS, "string")
GDP_LONG = schema_of({**_INDICATOR_IDS, "year": "bigint", "gdp": "double"})
POPULATION_LONG = schema_of(
    {**_INDICATOR_IDS, "year": "bigint", "population": "bigint"}
)
INDICATOR_WIDE = schema_of(
    {**_INDICATOR_IDS, **{f"year_{year}": "double" for year in WIDE_YEARS}}
)

STAGED = {
    "movies": MOVIES,
    "people": PEOPLE,
    "ratings": RATINGS,
    "title_principals": TITLE_PRINCIPALS,
    "gdp_long": GDP_LONG,
    "population_long": POPULATION_LONG,
    "gdp_wide": INDICATOR_WIDE,
    "population_wide": INDICATOR_WIDE,
}

# One row per line of a delivered file. `line_id` is the arrival order, and line number 1 is the header.
DELIVERY_LINES = schema_of(
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "exported_at": "timestamp",
        "line": "string",
    }
)
REJECTED_LINES = _derived(
    DELIVERY_LINES,
    ["line_id", "file_name", "line_no", "reason", "line"],
    reason="string",
)


def _cleaned_film_schema(country_columns: Iterable[str]) -> StructType:
    replacements = {
        "date_published": [],
        "country": country_columns,
        "avg_vote": ["avg_votes"],
        "budget": ["budget_currency", "budget"],
        "worlwide_gross_income": [
            "worlwide_gross_income_currency",
            "worlwide_gross_income",
        ],
    }
    return _derived(
        MOVIES,
        [
            name
            for staged_name in MOVIES.names
            for name in replacements.get(staged_name, [staged_name])
        ],
        other_countries="string",
        avg_votes="double",
        budget_currency="string",
        budget="bigint",
        usa_gross_income="bigint",
        worlwide_gross_income_currency="string",
        worlwide_gross_income="bigint",
    )


MOVIES_CLEAN = _cleaned_film_schema(["country"])
MOVIES_GEO = _cleaned_film_schema(["country", "other_countries"])

ROLES = ("actor", "director", "writer")


def role_key(role: str) -> str:
    """Return the surrogate key column name for a role's table."""
    return f"{role}_name_id"


def role_schema(role: str) -> StructType:
    """Build a role table's schema: personal details, then the credit columns, surrogate key and cause of death."""
    excluded = {
        "name_id",
        "date_of_death",
        "place_of_death",
        "reason_of_death",
        "primary_profession",
    }
    person_columns = [name for name in PEOPLE.names if name not in excluded]
    trailing_columns = (
        ["reason_of_death", role_key(role)]
        if role == "actor"
        else [role_key(role), "reason_of_death"]
    )
    string_columns = dict.fromkeys(
        ["title_id", "category", "characters", *trailing_columns], "string"
    )
    return _derived(PEOPLE, [*person_columns, *string_columns], **string_columns)


def cleaned_role_schema(role: str) -> StructType:
    """Build a cleaned role table's schema, with integer years and the key last. Only actors keep `characters`."""
    key = role_key(role)
    excluded = {
        "date_of_birth",
        "spouses_with_children",
        key,
        *([] if role == "actor" else ["characters"]),
    }
    modeled_schema = role_schema(role)
    names = [name for name in modeled_schema.names if name not in excluded]
    return _derived(
        modeled_schema, [*names, key], birth_year="bigint", death_year="bigint"
    )
