"""Running counts of incoming credits that reference an unknown film or person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmart.schemas import schema_of
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.arrivals import Feed, consume

TABLE = "credit_checks"

_COUNTS = {
    "credits": "is_film",
    "without_film": "is_film AND unknown",
    "without_person": "NOT is_film AND unknown",
}
_SCHEMA = schema_of(
    {"category": "string", **dict.fromkeys(_COUNTS, "bigint"), "last_batch": "string"}
)


def keep_credit_checks(
    credits: Sequence[Feed],
    movies: DataFrame,
    people: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None,
) -> DataFrame:
    """Check incoming credits against static film and people tables, and return the stored counts per category."""
    if not warehouse.quarantine.has(TABLE):
        warehouse.quarantine.create_empty(TABLE, _SCHEMA)
    # The cached lookup stays partitioned by id, so each micro-batch shuffles only its own ids.
    ids = movies.selectExpr("true AS is_film", "title_id AS id").union(
        people.selectExpr("false", "name_id")
    )
    known_ids = ids.distinct().persist()

    def check_batch(batch_df: DataFrame, batch_key: str) -> None:
        _add(count_orphans(batch_df, known_ids), batch_key, warehouse)

    try:
        consume(credits, warehouse, TABLE, check_batch, every)
    finally:
        known_ids.unpersist()
    return warehouse.quarantine.read(TABLE).drop("last_batch")


def count_orphans(credits: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Compute partial credit and orphan counts in a single pass. Sum them by `category` to get the totals."""
    foreign_keys = credits.selectExpr(
        "category", "stack(2, true, title_id, false, name_id) AS (is_film, id)"
    )
    lookup_df = known_ids.withColumn("found", lit(True))
    counts_by_id = (
        foreign_keys.groupBy("category", "is_film", "id")
        .count()
        .join(lookup_df, ["is_film", "id"], "left")
    )
    count_exprs = [
        f"if({condition}, count, 0) AS {name}" for name, condition in _COUNTS.items()
    ]
    return counts_by_id.withColumn("unknown", col("found").isNull()).selectExpr(
        "category", *count_exprs
    )


def _add(counts: DataFrame, batch_key: str, warehouse: Warehouse) -> None:
    """Add a micro-batch's counts to the stored totals, unless an interrupted run already added them.

    The batch key is written atomically with the totals, so the two are always consistent.
    """
    stored_df = warehouse.quarantine.read(TABLE)
    if stored_df.filter(col("last_batch") == batch_key).isEmpty():
        combined_df = stored_df.drop("last_batch").unionByName(counts)
        totals = combined_df.groupBy("category").agg(
            *(F.sum(name).alias(name) for name in _COUNTS)
        )
        warehouse.quarantine.write(
            TABLE, totals.withColumn("last_batch", lit(batch_key))
        )
