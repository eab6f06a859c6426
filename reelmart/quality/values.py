"""Value-level checks for failed type casts and discrepancies between sources."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from reelmart.functions.casts import strict_bigint, strict_date, truncate_to_bigint
from reelmart.modeling.cleaning import INCOMES, LIFE_YEARS, film_money_parsers
from reelmart.modeling.indicators import unpivot_years, yearly_mean
from reelmart.schemas import PUBLISHED_YEARS

Conversion = Callable[[Column], Column]

# Cast functions for the staged columns that are not loaded as their target type.
INTENDED_CASTS: Mapping[str, Mapping[str, Conversion]] = {
    "movies": {
        "date_published": strict_date,
        **dict.fromkeys(["budget", *INCOMES], strict_bigint),
    },
    "people": {
        **dict.fromkeys(["date_of_birth", "date_of_death"], strict_date),
        **dict.fromkeys(LIFE_YEARS, truncate_to_bigint),
    },
}


def audit_casts(df: DataFrame, conversions: Mapping[str, Conversion]) -> DataFrame:
    """Report each column's `target_type`, non-null count and `failures` (values cast to null) in a single scan."""
    converted = {name: convert(col(name)) for name, convert in conversions.items()}
    target_types = dict(df.withColumns(converted).dtypes)
    audits = [
        struct(
            lit(name).alias("column_name"),
            lit(target_types[name]).alias("target_type"),
            count(name).alias("value_count"),
            (count(name) - count(value)).alias("failures"),
        )
        for name, value in converted.items()
    ]
    report = df.agg(array(*audits).alias("audits")).select(inline("audits"))
    return report.withColumn("passed", col("failures") == 0)


def malformed_money(movies: DataFrame) -> DataFrame:
    """Return the `title_id`, `column_name` and `raw_text` of each monetary value that cleaning cannot parse."""
    unparsed = [
        when(money.amount.isNull(), col(name)).alias(name)
        for name, money in film_money_parsers().items()
    ]
    raw_values = movies.select("title_id", *unparsed).unpivot(
        "title_id", None, "column_name", "raw_text"
    )
    return raw_values.filter("raw_text IS NOT NULL")


def reconcile_releases(
    long_df: DataFrame, wide_df: DataFrame, measure: str, *, tolerance: float = 1e-6
) -> DataFrame:
    """Return the values `added`, `withdrawn` or `revised` in a wide-format release, by country code and year.

    A value is revised if its relative change from the long-format table exceeds `tolerance`.
    """
    old = col(f"old_{measure}")
    new = col(f"new_{measure}")
    published = long_df.filter(
        col("year").between(PUBLISHED_YEARS[0], PUBLISHED_YEARS[-1])
    )
    old_df = yearly_mean(published, measure, "country_code").toDF(
        "country_code", "year", f"old_{measure}"
    )
    new_df = yearly_mean(unpivot_years(wide_df), "value", "country_code").toDF(
        "country_code", "year", f"new_{measure}"
    )
    status = (
        when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "withdrawn")
        .when(F.abs(new - old) > tolerance * F.abs(old), "revised")
    )
    joined = old_df.join(new_df, ["country_code", "year"], "full")
    return joined.select(
        "country_code", "year", status.alias("status"), old, new
    ).filter("status IS NOT NULL")
