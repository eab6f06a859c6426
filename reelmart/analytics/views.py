"""The six reporting views.

Persistent views require SQL text, so each query is defined once in Spark SQL and reused for DataFrame inputs.
Each query pre-aggregates its tables to the join grain, so duplicate keys do not cause fan-out.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class View:
    """A SQL query with `{table}` placeholders, `:parameter` markers and default parameter values."""

    name: str
    query: str
    defaults: Mapping[str, Any] = field(default_factory=dict)

    @property
    def tables(self) -> set[str]:
        """The names of the tables that the view reads."""
        return set(re.findall(r"{(\w+)}", self.query))

    def arguments(self, **parameters: Any) -> dict[str, Any]:
        """Merge `parameters` over the defaults, raising `TypeError` for unknown names."""
        if unknown := set(parameters) - set(self.defaults):
            raise TypeError(f"{self.name} has no parameters {sorted(unknown)}")
        return {**self.defaults, **parameters}

    def over(self, tables: Mapping[str, DataFrame], **parameters: Any) -> DataFrame:
        """Apply the view's query to the given tables and return the result."""
        spark = next(iter(tables.values())).sparkSession
        return spark.sql(self.query, self.arguments(**parameters), **tables)

    def publish(self, tables: Mapping[str, DataFrame], **parameters: Any) -> DataFrame:
        """Create or replace a temporary view in the given tables' session and return its DataFrame."""
        df = self.over(tables, **parameters)
        df.createOrReplaceTempView(self.name)
        return df


INCOME_VS_BUDGET = View(
    "v_avg_income_versus_budget",
    """
    SELECT *
    FROM (
        SELECT genre, avg(usa_gross_income) AS avg_gross_income, avg(budget) AS avg_budget
        FROM {movies_clean}
        GROUP BY genre
    )
    WHERE avg_gross_income > :income_above
    ORDER BY genre
    """,
    {"income_above": 60_000},
)

GENRES_ABOVE_AVG_BUDGET = View(
    "v_avg_gross_income_per_genre_greater_than_avg_budget",
    """
    WITH genres AS (SELECT genre, avg(usa_gross_income) AS avg_usa_gross_income FROM {movies_clean} GROUP BY genre)
    SELECT *
    FROM genres
    WHERE avg_usa_gross_income > (SELECT avg(budget) FROM {movies_clean})
    ORDER BY genre
    """,
)

# Aggregate ratings by title and US rating rather than by title alone. This gives the join its own shuffle on both
# sides, which adaptive query execution (AQE) needs to split the skewed partition of a title with many writers.
MAX_RATINGS_PER_WRITER = View(
    "v_max_ratings_per_writer",
    """
    WITH credited AS (SELECT DISTINCT name, title_id FROM {writers_clean}),
    rated AS (
        SELECT title_id, us_voters_rating AS us, max(non_us_voters_rating) AS non_us
        FROM {ratings}
        GROUP BY title_id, us_voters_rating
    )
    SELECT name, max(us) AS max_us_rating, max(non_us) AS max_non_us_rating
    FROM credited JOIN rated USING (title_id)
    GROUP BY name
    """,
)

# In the next three views, `{gdp}` and `{population}` are indicator tables with a `country_name` column.
GDP_VS_BUDGET = View(
    "v_avg_gdp_to_budget",
    """
    WITH economy AS (SELECT year, avg(gdp) AS avg_gdp FROM {gdp} WHERE country_name = :country GROUP BY year),
    films AS (
        SELECT year, avg(budget) AS avg_budget, avg(worlwide_gross_income) AS avg_worldwide_income
        FROM {movies_geo}
        WHERE country = :country AND budget IS NOT NULL
        GROUP BY year
    )
    SELECT avg_gdp, avg_budget, avg_worldwide_income, year
    FROM films JOIN economy USING (year)
    ORDER BY year
    """,
    {"country": "Mexico"},
)

GDP_VS_DURATION = View(
    "v_avg_gdp_to_duration",
    """
    WITH economy AS (SELECT year, avg(gdp) AS avg_gdp FROM {gdp} WHERE country_name = :country GROUP BY year),
    films AS (SELECT year, avg(duration) AS avg_duration FROM {movies_geo} WHERE country = :country GROUP BY year)
    SELECT avg_duration, year, avg_gdp
    FROM films JOIN economy USING (year)
    ORDER BY year
    """,
    {"country": "United States"},
)

POPULATION_VS_VOTE = View(
    "v_avg_population_to_vote",
    """
    WITH residents AS (
        SELECT year, avg(population) AS avg_population FROM {population} WHERE country_name = :country GROUP BY year
    ),
    titles AS (
        SELECT title_id, year, count(*) AS films FROM {movies_geo} WHERE country = :country GROUP BY title_id, year
    ),
    rated AS (SELECT title_id, sum(mean_vote) AS total, count(mean_vote) AS votes FROM {ratings} GROUP BY title_id),
    years AS (
        SELECT year, try_divide(sum(films * total), sum(films * votes)) AS avg_vote
        FROM titles JOIN rated USING (title_id)
        GROUP BY year
    )
    SELECT avg_population, year, avg_vote
    FROM years JOIN residents USING (year)
    ORDER BY year
    """,
    {"country": "United States"},
)

VIEWS = (
    INCOME_VS_BUDGET,
    GENRES_ABOVE_AVG_BUDGET,
    MAX_RATINGS_PER_WRITER,
    GDP_VS_BUDGET,
    GDP_VS_DURATION,
    POPULATION_VS_VOTE,
)
