"""Plans for data quality checks and profiling."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import credited
from reelmart.modeling.cleaning import film_money_parsers
from reelmart.modeling.indicators import FACT_KEYS
from reelmart.modeling.lineage import Tables
from reelmart.operators.rows import union_with_label
from reelmart.operators.statistics import (
    estimate_distinct,
    estimate_quantiles,
    frequent_values,
)
from reelmart.quality import coverage, keys, values
from reelmart.sources.deliveries import (
    INDICATOR_DELIVERY,
    LAYOUTS,
    indicator_file_lines,
    open_delivery,
    valid_rows,
)

BUDGET_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def check_staging_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the IDs of the staged films, people and ratings are unique and non-null."""
    return keys.check_staging_keys(Tables(spark, data_dir))


def check_modeled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the primary keys of the twelve modeled, cleaned and indicator tables."""
    return keys.check_modeled_keys(Tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each of the eight foreign keys."""
    return keys.check_foreign_keys(Tables(spark, data_dir))


def check_actor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the modeled films that have no actor."""
    return keys.check_actor_coverage(Tables(spark, data_dir))


def check_bridge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the keys of the three bridge tables against both cleaned film tables."""
    return keys.check_bridge_keys(Tables(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct films and distinct people in the credit table and its bridge tables."""
    return keys.profile_cardinality(Tables(spark, data_dir))


def list_orphan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credits that reference an unknown film or person."""
    tables = Tables(spark, data_dir)
    return keys.orphan_credits(
        tables.staged("title_principals"),
        tables.staged("movies"),
        tables.staged("people"),
    )


def link_listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each film's director, writer and cast names to people, using credits to disambiguate shared names."""
    return credited.link_listed_names(
        *map(Tables(spark, data_dir).staged, ["movies", "people", "title_principals"])
    )


def list_conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged film, people and rating IDs that have conflicting rows, and the columns that differ."""
    tables = Tables(spark, data_dir)
    conflicts = {
        table: keys.conflicting_values(tables.staged(table), key)
        for table, key in keys.STAGED_KEYS.items()
    }
    return union_with_label(conflicts, "table_name")


def list_malformed_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the modeled film budgets and incomes that cannot be parsed into a currency and an amount."""
    return values.malformed_money(Tables(spark, data_dir).modeled("movies"))


def audit_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged dates, amounts and years that cannot be cast to their target type."""
    tables = Tables(spark, data_dir)
    audits = {
        table: values.audit_casts(tables.staged(table), casts)
        for table, casts in values.INTENDED_CASTS.items()
    }
    return union_with_label(audits, "table_name")


def unmatched_film_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the film countries that are missing or spelled differently in the GDP data, and the films affected."""
    tables = Tables(spark, data_dir)
    return coverage.unmatched_film_countries(
        tables.modeled("movies_clean"), tables.staged("gdp_long")
    )


def film_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films that can be joined to a GDP value, and the dropped films by reason."""
    tables = Tables(spark, data_dir)
    return coverage.film_attrition(tables.modeled("movies"), tables.staged("gdp_long"))


def list_indicator_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of consecutive years in which a country is missing GDP or population values."""
    tables = Tables(spark, data_dir)
    return union_with_label(
        {
            name: coverage.indicator_gaps(tables.staged(f"{name}_long"), name)
            for name in FACT_KEYS
        },
        "measure",
    )


def reconcile_gdp_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that differ between the delivered wide-format GDP file and the staged long-format table."""
    lines = indicator_file_lines(
        open_delivery(spark, data_dir, INDICATOR_DELIVERY), "gdp_wide"
    )
    release_df = valid_rows(lines, LAYOUTS["gdp_wide"])
    return values.reconcile_releases(
        Tables(spark, data_dir).staged("gdp_long"), release_df, "gdp"
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID counts for each staged film table in one scan, without shuffling the IDs."""
    tables = Tables(spark, data_dir)
    id_cols = {
        **{table: (key,) for table, key in keys.STAGED_KEYS.items()},
        "title_principals": keys.CREDIT_IDS,
    }
    return union_with_label(
        {
            table: estimate_distinct(tables.staged(table), *cols)
            for table, cols in id_cols.items()
        },
        "table_name",
    )


def approx_budget_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate film budget quantiles per currency."""
    budget_parser = film_money_parsers()["budget"]
    movies = Tables(spark, data_dir).modeled("movies")
    budgets = movies.select(
        budget_parser.currency.alias("currency"), budget_parser.amount.alias("amount")
    )
    return estimate_quantiles(
        budgets, "currency", "amount", BUDGET_QUANTILES
    ).withColumnRenamed("count", "films")


def approx_frequent_people(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find the person IDs that account for at least `1 / one_in` of all credits, such as placeholder IDs."""
    frequent_df = frequent_values(
        Tables(spark, data_dir).staged("title_principals"), "name_id", one_in
    )
    return frequent_df.withColumnsRenamed(
        {"count": "approx_credits", "total": "total_credits"}
    )
