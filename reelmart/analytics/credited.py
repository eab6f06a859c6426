"""Name resolution and film profiles, built by joining films to people through the credits table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    struct,
    when,
)

from reelmart.analytics.profit import DOLLAR
from reelmart.functions.lists import split_list
from reelmart.modeling.cleaning import (
    LIST_SEPARATOR,
    film_money_parsers,
    primary_country,
    filter_not_null,
)
from reelmart.modeling.films import PERFORMER_CATEGORIES, role_name_counts
from reelmart.modeling.indicators import with_yearly_figures, yearly_mean
from reelmart.operators.joins import (
    ROW_WEIGHT,
    JoinAggregation,
    deduplicate_hot_keys,
    spread_join,
    two_sided_salted_join,
)
from reelmart.operators.rows import union_all
from reelmart.sources.scratch import materialize

# Map each role to its name list column in `movies` and in the profile output.
_ROLE_TO_MOVIE_COLUMN = {"director": "director", "writer": "writer", "actor": "actors"}
_ROLE_TO_PROFILE_COLUMN = {
    "director": "directors",
    "writer": "writers",
    "actor": "performers",
}


def link_listed_names(
    movies: DataFrame, people: DataFrame, credits: DataFrame
) -> DataFrame:
    """Resolve each name in a film's director, writer and cast lists to a `name_id`, where unambiguous.

    `status` is `by_credit` if exactly one person with the name is credited for that film and role. Otherwise it is
    `by_name` if exactly one person has the name, `unknown` if nobody does, and `ambiguous` if several do.
    """
    key_columns = ["title_id", "role", "name"]
    name_lists = movies.select(
        "title_id",
        *(col(column).alias(role) for role, column in _ROLE_TO_MOVIE_COLUMN.items()),
    )
    name_col = explode(split_list(col("names"), LIST_SEPARATOR)).alias("name")
    listed_names = (
        name_lists.unpivot("title_id", None, "role", "names")
        .select("title_id", "role", name_col)
        .filter("name != ''")
    )

    people = (
        filter_not_null(people, ("name_id", "name"))
        .filter("name != ''")
        .select("name_id", "name")
    )
    distinct_people = people.distinct()
    name_counts = distinct_people.groupBy("name").agg(
        count("*").alias("namesakes"), F.min("name_id").alias("by_name")
    )
    roles = _filter_role_credits(credits).drop("ordering")
    credited_names = two_sided_salted_join(
        roles.distinct(),
        distinct_people,
        "name_id",
        spread_by=("title_id", "name"),
        count_in=(roles, people),
    )

    # Match listed names, which have no `name_id` yet, to both credits and name counts in a single shuffle on name.
    mentions = union_all(
        [
            deduplicate_hot_keys(listed_names, "title_id", count_in=movies),
            credited_names,
        ]
    )
    agg_exprs = [
        "bool_or(name_id IS NULL) AS is_listed",
        "count(name_id) AS credited",
        "min(name_id) AS by_credit",
    ]
    mention_agg = JoinAggregation(
        [F.expr(expr) for expr in agg_exprs], by=("title_id", "role")
    )
    key_weights = listed_names.selectExpr("name", f"1L AS {ROW_WEIGHT}").union(
        role_name_counts(people, roles)
    )
    match_counts = spread_join(
        mentions,
        name_counts,
        "name",
        "left",
        count_in=key_weights,
        group_left=mention_agg,
    )
    return (
        match_counts.filter("is_listed")
        .fillna(0, ["namesakes"])
        .selectExpr(
            *key_columns,
            "CASE WHEN credited = 1 THEN by_credit WHEN namesakes = 1 THEN by_name END AS name_id",
            """CASE WHEN credited = 1 THEN 'by_credit' WHEN namesakes = 1 THEN 'by_name'
            WHEN namesakes = 0 THEN 'unknown' ELSE 'ambiguous' END AS status""",
            "namesakes",
            "credited",
        )
    )


def film_profiles(
    movies: DataFrame,
    ratings: DataFrame,
    people: DataFrame,
    credits: DataFrame,
    gdp_long: DataFrame,
    population_long: DataFrame,
) -> DataFrame:
    """Return each film with its dollar amounts, mean vote, country GDP and population, and people in billing order."""
    budget, _, income = (
        when(money.currency == DOLLAR, money.amount)
        for money in film_money_parsers().values()
    )
    films = movies.select(
        *["title_id", "title", "year"],
        primary_country(col("country")).alias("country"),
        budget.alias("budget"),
        income.alias("worldwide_income"),
        (income - budget).alias("profit"),
    )
    # Materialize the projection, or each hot key count would reread the full rows of the deduplicated `movies`.
    films = materialize(films)
    indicators = yearly_mean(gdp_long, "gdp").join(
        yearly_mean(population_long, "population"), ["country", "year"], "full"
    )
    mean_votes = ratings.groupBy("title_id").agg(avg("mean_vote").alias("mean_vote"))
    details = union_all([mean_votes, _get_names_with_billing_order(people, credits)])
    title_agg = JoinAggregation(
        [F.max("mean_vote").alias("mean_vote"), *_collect_names_by_role()]
    )
    films_with_indicators = with_yearly_figures(films, indicators, "left")
    profiles = spread_join(
        films_with_indicators,
        details,
        "title_id",
        "left",
        count_in=films,
        group_right=title_agg,
    )
    name_list_exprs = [
        f"coalesce({column}, array()) AS {column}"
        for column in _ROLE_TO_PROFILE_COLUMN.values()
    ]
    return profiles.selectExpr(
        *films.columns, "mean_vote", "gdp", "population", *name_list_exprs
    )


def _filter_role_credits(credits: DataFrame) -> DataFrame:
    """Return director, writer and performer credits with non-null film and person IDs, mapping actresses to `actor`."""
    role_credits = filter_not_null(credits, ("title_id", "name_id")).filter(
        credits.category.isin(*_ROLE_TO_MOVIE_COLUMN, *PERFORMER_CATEGORIES)
    )
    role = when(credits.category.isin(*PERFORMER_CATEGORIES), "actor").otherwise(
        credits.category
    )
    return role_credits.select("title_id", role.alias("role"), "name_id", "ordering")


def _get_names_with_billing_order(people: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the earliest billing position and lexicographically smallest name per title, role and person."""
    billing_order = (
        _filter_role_credits(credits)
        .groupBy("title_id", "role", "name_id")
        .agg(F.min("ordering").alias("ordering"))
    )
    min_names = (
        filter_not_null(people, ("name",))
        .groupBy("name_id")
        .agg(F.min("name").alias("name"))
    )
    return spread_join(billing_order, min_names, "name_id", count_in=credits)


def _collect_names_by_role() -> list[Column]:
    """Build one aggregate per role that collects `_get_names_with_billing_order` names by billing order, then ID."""
    sort_key = struct(col("ordering").isNull(), "ordering", "name_id", "name")
    return [
        sort_array(collect_list(when(col("role") == role, sort_key)))["name"].alias(
            column
        )
        for role, column in _ROLE_TO_PROFILE_COLUMN.items()
    ]
