"""Test the query plans against a synthetic six-film catalogue with hand-calculated expected results."""

from statistics import correlation

import pytest

from reelmart.plans.registry import PLANS
from tests.support import assert_same_rows, write_data_folder

US = "United States"


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


FILMS = make_records(
    "title_id title year genre duration country language director avg_vote reviews_from_users reviews_from_critics",
    ("a", "Alba", 1965, "Horror", 100, "USA", "English", "Dee", 8.5, 10.0, 40.0),
    (
        "b",
        "Brio",
        1965,
        "Horror",
        80,
        "USA, UK",
        "English",
        "Bob, Dee",
        5.0,
        30.0,
        20.0,
    ),
    ("c", "Cielo", 1966, "Drama", 90, "Mexico", "Spanish", None, 7.0, 20.0, 25.0),
    ("d", "Dusk", 2016, "Drama", 130, "USA", "None", "Dee", 6.5, 20.0, 90.0),
    ("e", "Echo", 2017, "Horror", 200, "USA", "English", "Old", 9.9),
    ("f", "Fog", 2018, None, None, None, None, "Nobody"),
)
MONEY = make_records(
    "budget usa_gross_income worlwide_gross_income",
    ("$ 2000000", "$ 4000000", "$ 5000000"),
    ("$ 1000000", "$ 100000", "$ 400000"),
    ("MXN 300000", "$ 50000", "$ 900000"),
    ("$ 4700000", "$ 150000", "$ 6700000 (estimated)"),
    ("$ 9000000",),
    (),
)
RATINGS = make_records(
    "title_id total_votes mean_vote us_voters_rating non_us_voters_rating non_us_voters_votes "
    "males_0age_avg_vote males_0age_votes votes_1 votes_2 votes_3 votes_4 votes_5 votes_6",
    ("a", 3001, 9.0, 8.0, 6.0, 1001.0, 6.0, 30.0, 1, 2, 3, 4, 5, 600),
    ("b", 3000, 8.0, 4.0, 5.0, 1000.0, 2.0, 10.0, 1, 1, 1, 1, 1),
    ("c", 10, 4.0, 3.0, 7.0, 5000.0, 5.0, 0.0, 1),
    ("d", 10, 5.0, 6.0, 5.5),
)
PEOPLE = make_records(
    "name_id name birth_name birth_year death_year",
    ("ann", "Ann", "Ann", 1900.0, 1980.0),
    ("bob", "Bob", "Robert", 1910.0, 1990.0),
    ("dee", "Dee", "Dee", 1940.0),
    ("dee2", "Dee"),
    ("old", "Old", None, 1930.0, 2019.0),
)
CREDITS = make_records(
    "category title_id name_id ordering",
    *[
        ("actor", "a", "ann"),
        ("actor", "b", "bob", 2),
        ("actor", "b", "ann"),
        ("actor", "c", "dee"),
    ],
    *[
        ("writer", "a", "ann"),
        ("writer", "b", "ann"),
        ("writer", "c", "bob"),
        ("writer", "d", "dee"),
    ],
    *[
        ("director", "a", "dee"),
        ("director", "d", "dee"),
        ("director", "e", "old"),
        ("actress", "d", "ann"),
    ],
)
GDP = make_records(
    "country_name year gdp",
    (US, 1965, 100.0),
    (US, 1965, 300.0),
    (US, 2016, 500.0),
    ("Mexico", 1966, 50.0),
)
POPULATION = make_records(
    "country_name year population", (US, 1965, 10), (US, 2016, 20), (US, 2017, 21)
)

# Values for the three cleaned US films (a, b and d); monetary amounts are in millions.
US_GDP, US_PROFITS = [200, 200, 500], [3, -0.6, 2]
US_FIGURES = {
    "duration": [100, 80, 130],
    "rating": [9, 8, 5],
    "budget": [2, 1, 4.7],
    "income": [5, 0.4, 6.7],
}

# Plan name -> (columns to compare, expected rows).
EXPECTED_RESULTS = {
    "popular_movies_of_year": ("title total_votes", [("Alba", 3001)]),
    "top_rated_in_genre": ("title mean_vote", [("Alba", 9.0)]),
    "actors_using_birth_name": (
        "title name",
        [("Alba", "Ann"), ("Brio", "Ann"), ("Cielo", "Dee")],
    ),
    "recent_directors_no_death_year": (
        "title name",
        [("Dusk", "Dee"), ("Dusk", "Dee"), ("Fog", None)],
    ),
    "us_writers_using_birth_name": ("title name", [("Alba", "Ann"), ("Dusk", "Dee")]),
    "writers_rated_abroad": (
        "title_id name",
        [("a", "Ann"), ("c", "Bob"), ("d", "Dee")],
    ),
    "avg_budget_by_language": ("*", [("English", 1.5e6)]),
    "max_duration_by_genre": ("*", [("Horror", 100)]),
    "low_votes_by_title": ("*", [("a", 15), ("c", None)]),
    "max_ratings_by_writer": ("*", [("Ann", 8.0, 6.0), ("Bob", 3.0, 7.0)]),
    "critic_reviews_above_user_avg": ("*", [(1965, 40.0), (1966, 25.0)]),
    "genres_below_avg_budget": ("*", [("Drama", 1e5, 2.5e6)]),
    "titles_above_avg_vote": ("*", [("a", "Alba", 8.5), ("c", "Cielo", 7.0)]),
    "gdp_vs_budget_by_year": ("*", [(50.0, 3e5, 9e5, 1966)]),
    "population_vs_vote_by_year": ("*", [(10.0, 1965, 8.5), (20.0, 2016, 5.0)]),
    "gdp_vs_duration_by_year": ("*", [(90.0, 1965, 200.0), (130.0, 2016, 500.0)]),
    "flops_by_country_year": ("*", [(US, 1965, 200.0, 2, 1), (US, 2016, 500.0, 1, 0)]),
    "gdp_vs_rating_gap": (
        "*",
        [
            (US, 1965, 200.0, 6.0, 5.5),
            (US, 2016, 500.0, 6.0, 5.5),
            ("Mexico", 1966, 50.0, 3.0, 7.0),
        ],
    ),
    "gdp_correlations": (
        "*",
        [
            (US, measure, 3, correlation(US_GDP, values))
            for measure, values in US_FIGURES.items()
        ]
        + [
            ("Mexico", measure, 1, None) for measure in ("duration", "rating", "income")
        ],
    ),
    "profit_correlations": (
        "*",
        [(m, 3, correlation(US_PROFITS, US_FIGURES[m])) for m in ("budget", "rating")],
    ),
    "actor_profit_and_rating": (
        "*",
        [("ann", 2, 1.2e6, 8.5), ("bob", 1, -6e5, 8.0), ("dee", 1, None, 4.0)],
    ),
    "ratings_by_audience": ("*", [("Horror", "males_0age", 2, 40.0, 5.0, 8.75)]),
    "link_listed_names": (
        "title_id name_id status",
        [
            ("a", "dee", "by_credit"),
            ("b", "bob", "by_name"),
            ("b", None, "ambiguous"),
            ("d", "dee", "by_credit"),
        ]
        + [("e", "old", "by_credit"), ("f", None, "unknown")],
    ),
    "build_film_profiles": (
        "title_id profit gdp population performers",
        [
            ("a", 3_000_000, 200.0, 10.0, ["Ann"]),
            ("b", -600_000, 200.0, 10.0, ["Bob", "Ann"]),
            ("c", None, 50.0, None, ["Dee"]),
            ("d", 2_000_000, 500.0, 20.0, ["Ann"]),
            ("e", None, None, 21.0, []),
            ("f", None, None, None, []),
        ],
    ),
}


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory):
    movies = [film | financials for film, financials in zip(FILMS, MONEY, strict=True)]
    return write_data_folder(
        tmp_path_factory.mktemp("catalogue"),
        movies=[*movies, movies[0]],
        ratings=[*RATINGS, RATINGS[0]],
        people=PEOPLE,
        title_principals=CREDITS,
        gdp_long=GDP,
        population_long=POPULATION,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_plan_returns_expected_rows(spark, catalogue, name):
    columns, expected_rows = EXPECTED_RESULTS[name]
    assert_same_rows(
        PLANS[name](spark, catalogue).select(*columns.split()), expected_rows
    )
