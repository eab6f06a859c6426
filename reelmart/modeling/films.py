"""Modeled film tables: deduplicated films and ratings, plus a role table and a bridge table for each role."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
)

from reelmart.functions.keys import uuid_of
from reelmart.operators.joins import spread_join, two_sided_salted_join
from reelmart.operators.sieve import BloomFilter
from reelmart.schemas import role_key, role_schema

PERFORMER_CATEGORIES = ("actor", "actress")


def drop_copies(staged: DataFrame, *, sift: bool = False) -> DataFrame:
    """Remove exact duplicate rows. Rows that share an id but differ in another column are all retained.

    With `sift`, a Bloom filter limits the shuffle to possible duplicates, at the cost of scanning the table three times.
    """
    if sift:
        candidates, unique_rows = BloomFilter.of_repeated(staged, struct("*")).split(
            staged
        )
        return unique_rows.unionByName(drop_copies(candidates))
    # With dozens of separate grouping columns, the generated code is too long for the JVM to compile.
    return staged.select(struct("*").alias("row")).distinct().select("row.*")


def role_table(
    people: DataFrame,
    credits: DataFrame,
    role: str,
    categories: Sequence[str] | None = None,
    *,
    sift: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Join a role's credits to the matching `people` rows and give each result row a surrogate key.

    The grain is the credit, and nothing is deduplicated. By default only the category equal to `role` is included, so
    the actors table excludes actresses unless `categories` lists them.

    The key is a hash that includes the positions of both source rows. Duplicates therefore get distinct keys without
    a shuffle to number them, and a retried task generates the same keys.

    With `sift`, an extra scan of the credits builds a Bloom filter that drops most people without the role before the
    shuffle. See `two_sided_salted_join` for `partitions`.
    """
    row_id = monotonically_increasing_id()
    role_credits = credits.filter(
        col("category").isin(*(categories or [role])) & col("name_id").isNotNull()
    )
    joined = two_sided_salted_join(
        role_credits.withColumn("credit_place", row_id),
        people.withColumn("person_place", row_id),
        "name_id",
        spread_by=("title_id", "name"),
        count_in=(role_credits, people),
        sift=sift,
        partitions=partitions,
    )
    surrogate_key = uuid_of(
        concat_ws("/", lit(role), "credit_place", "person_place", "name_id", "title_id")
    )
    return joined.withColumn(role_key(role), surrogate_key).select(
        *role_schema(role).names
    )


def role_counts(people: DataFrame, credits: DataFrame) -> DataFrame:
    """Return `category`, `title_id` and the role table row `count` for each credit with a match in `people`."""
    rows_per_person = people.groupBy("name_id").count()
    return spread_join(
        credits.select("category", "title_id", "name_id"), rows_per_person, "name_id"
    ).drop("name_id")


def role_name_counts(people: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return `name` and the role table row `count` for each `people` row with a credit in `bridge`."""
    return spread_join(
        people.select("name_id", "name"), bridge.groupBy("name_id").count(), "name_id"
    ).drop("name_id")


def bridge_table(credits: DataFrame, role: str) -> DataFrame:
    """Build a role's film-to-person bridge, retaining duplicates and unmatched ids. Actors also get `characters`."""
    columns = ["title_id", "name_id", *(["characters"] if role == "actor" else [])]
    return credits.filter(col("category") == role).select(*columns)


def performer_credits(credits: DataFrame) -> DataFrame:
    """Return `title_id` and `name_id` for actor and actress credits where both are non-null."""
    return (
        credits.filter(col("category").isin(*PERFORMER_CATEGORIES))
        .select("title_id", "name_id")
        .dropna()
    )
