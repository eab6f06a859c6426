"""Row-level cleaning transformations. None of them shuffles, and all work on both batch and streaming DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.functions.casts import strict_date, truncate_to_bigint
from reelmart.functions.lists import (
    first_item,
    join_list,
    drop_first_item,
    recode,
    recode_items,
    split_list,
)
from reelmart.functions.money import Money, split_money

LIST_SEPARATOR = ", "
# Maps country names in the film catalogue to the spellings used in the indicator data.
COUNTRY_SPELLINGS = {"USA": "United States", "UK": "United Kingdom"}
INCOMES = ("usa_gross_income", "worlwide_gross_income")
LIFE_YEARS = ("birth_year", "death_year")


def film_money_parsers(*, strict: bool = False) -> dict[str, Money]:
    """Return the parsing expressions for each film money column. Only worldwide income may include a remark."""
    return {
        name: split_money(
            col(name), ignore_remarks=name == "worlwide_gross_income", strict=strict
        )
        for name in ("budget", *INCOMES)
    }


def clean_movies(
    movies: DataFrame, *, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter to films with both incomes and parse their money columns into currencies and amounts.

    Malformed values become null and the row is retained, unless `strict` makes them an error. `keep` lists extra
    columns to pass through.
    """
    budget, usa, worldwide = film_money_parsers(strict=strict).values()
    parsed_columns = {
        "avg_votes": col("avg_vote"),
        "budget_currency": budget.currency,
        "budget": budget.amount,
        "usa_gross_income": usa.amount,
        "worlwide_gross_income_currency": worldwide.currency,
        "worlwide_gross_income": worldwide.amount,
    }
    return (
        filter_not_null(movies, INCOMES)
        .withColumns(parsed_columns)
        .select(*schemas.MOVIES_CLEAN.names, *keep)
    )


def primary_country(
    countries: Column, spellings: Mapping[str, str] = COUNTRY_SPELLINGS
) -> Column:
    """Return a film's first listed country, normalized with `spellings` for matching against country data."""
    return recode(first_item(countries, LIST_SEPARATOR), spellings)


def split_countries(
    movies_clean: DataFrame,
    spellings: Mapping[str, str] = COUNTRY_SPELLINGS,
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split each film's country list into a primary `country` and `other_countries`, normalized with `spellings`."""
    countries = col("country")
    others = recode_items(
        drop_first_item(split_list(countries, LIST_SEPARATOR)), spellings
    )
    columns = {
        "country": primary_country(countries, spellings),
        "other_countries": join_list(others, LIST_SEPARATOR),
    }
    return movies_clean.withColumns(columns).select(*schemas.MOVIES_GEO.names, *keep)


def clean_role(
    role_rows: DataFrame, role: str, required: tuple[str, ...] = LIFE_YEARS
) -> DataFrame:
    """Drop role rows with a null in any `required` column and truncate birth and death years to integers.

    Both years are required by default, so only deceased people remain.
    """
    year_columns = {name: truncate_to_bigint(col(name)) for name in LIFE_YEARS}
    return (
        filter_not_null(role_rows, required)
        .withColumns(year_columns)
        .select(*schemas.cleaned_role_schema(role).names)
    )


def filter_not_null(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the scan."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def worldwide_income_or_fallback(movies: DataFrame) -> DataFrame:
    """Return each film's worldwide `currency` and `amount`, falling back to the US amount (no currency) if missing.

    A malformed worldwide income yields nulls and does not trigger the fallback.
    """
    _, usa, worldwide = film_money_parsers().values()
    is_missing = col("worlwide_gross_income").isNull()
    return movies.select(
        "title_id",
        worldwide.currency.alias("currency"),
        when(is_missing, usa.amount).otherwise(worldwide.amount).alias("amount"),
        (is_missing & col("usa_gross_income").isNotNull()).alias("used_fallback"),
    )


def parse_date_columns(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Unpivot the non-null values of `columns` into `column_name`, `id`, `raw_text` and a strictly `parsed` date."""
    unpivoted = df.unpivot(id_column, list(columns), "column_name", "raw_text").filter(
        "raw_text IS NOT NULL"
    )
    parsed = strict_date(col("raw_text")).alias("parsed")
    return unpivoted.select(
        "column_name", col(id_column).alias("id"), "raw_text", parsed
    )


def repair_death_reasons(people: DataFrame) -> DataFrame:
    """Move `date_of_death` values that contain no digits to `reason_of_death` and flag those rows as `repaired`."""
    death_date = col("date_of_death")
    is_misplaced = death_date.isNotNull() & ~death_date.rlike("[0-9]")
    return people.withColumns(
        {
            "date_of_death": when(~is_misplaced, death_date),
            "reason_of_death": when(is_misplaced, death_date).otherwise(
                col("reason_of_death")
            ),
            "repaired": is_misplaced,
        }
    )


@dataclass(frozen=True)
class CleaningSpec:
    """Definition of a cleaned table, built from the rows of `source` whose `required` columns are non-null.

    A trial run also requires the `trial_required` columns, so that every row in its small sample exercises the cleaning.
    """

    source: str
    clean: Callable[..., DataFrame]
    schema: StructType
    required: tuple[str, ...] = ()
    trial_required: tuple[str, ...] = ()
    parses_money: bool = False


CLEANING_SPECS = {
    "movies_clean": CleaningSpec(
        "movies", clean_movies, schemas.MOVIES_CLEAN, INCOMES, parses_money=True
    ),
    "movies_geo": CleaningSpec(
        "movies_clean", split_countries, schemas.MOVIES_GEO, trial_required=("country",)
    ),
    **{
        f"{role}s_clean": CleaningSpec(
            f"{role}s",
            partial(clean_role, role=role),
            schemas.cleaned_role_schema(role),
            LIFE_YEARS,
        )
        for role in schemas.ROLES
    },
}
