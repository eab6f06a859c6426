"""End-to-end builds of the warehouse's film and indicator tables from CSV deliveries."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from reelmart.modeling.cleaning import CLEANING_SPECS
from reelmart.modeling.indicators import FACT_KEYS, fact_table
from reelmart.modeling.lineage import MODEL_SPECS, Tables
from reelmart.operators.integrity import Key, check_referential_integrity, profile_keys
from reelmart.operators.sizes import estimate_sort_partitions
from reelmart.quality.keys import (
    INDICATOR_KEYS,
    STAGED_KEYS,
    check_modeled_keys,
    indicator_foreign_keys,
)
from reelmart.schemas import ROLES, STAGED
from reelmart.sources.deliveries import (
    INDICATOR_TABLES,
    indicator_file_lines,
    is_archive,
    read_delivery,
)
from reelmart.sources.scratch import Scratch
from reelmart.sources.versions import StoredTable
from reelmart.sources.warehouse import Warehouse, WarehouseError
from reelmart.workflows.cleaning import clean_changes, run_cleaning
from reelmart.workflows.concurrency import run_concurrently
from reelmart.workflows.loading import load_deliveries

# The modeled film tables, grouped into independent chains in dependency order.
_MOVIE_CHAINS = [("movies", "movies_clean", "movies_geo")]
_RATING_CHAINS = [("ratings",)]
_PEOPLE_CHAINS = [
    chain
    for role in ROLES
    for chain in ((f"{role}s", f"{role}s_clean"), (f"{role}_movie",))
]
FILM_CHAINS = _MOVIE_CHAINS + _RATING_CHAINS + _PEOPLE_CHAINS
MODELED_FILM_TABLES = [table for chain in FILM_CHAINS for table in chain]
_CREDIT_DERIVED_TABLES = [
    table
    for table in MODELED_FILM_TABLES
    if "title_principals" in MODEL_SPECS[table].staged
]


class IntegrityError(WarehouseError):
    """Raised when a build's output tables violate a key constraint that the build should guarantee."""


def build_films(
    warehouse: Warehouse,
    *,
    movies: str,
    people: str,
    ratings: str,
    title_principals: str,
    layouts: Mapping[str, str] | None = None,
    max_rejected: int | None = None,
    strict: bool = False,
    dump: bool = False,
) -> DataFrame:
    """Load, model and clean the four film deliveries at the given locations, replacing all 17 tables.

    Films, ratings and people run as three concurrent branches; if one fails, the others still finish.
    `layouts` maps a table to a JSON schema file or `detect`. A delivery with more than `max_rejected` invalid lines
    fails its branch, as do malformed monetary values if `strict` is set. `dump` enables the cleaning jobs' text dumps.
    Returns each table's `row_count` and `id_count`, the number of distinct films (or distinct people for `people`).
    """
    spark = warehouse.spark

    def run_branch(chains: Sequence[Sequence[str]], **locations: str) -> None:
        deliveries = {
            table: read_delivery(spark, location)
            for table, location in locations.items()
        }
        load_deliveries(warehouse, deliveries, max_rejected, layouts)
        run_chains(warehouse, chains, partial(store_chain, strict=strict, dump=dump))

    branches = [
        partial(run_branch, _MOVIE_CHAINS, movies=movies),
        partial(run_branch, _RATING_CHAINS, ratings=ratings),
        partial(
            run_branch, _PEOPLE_CHAINS, people=people, title_principals=title_principals
        ),
    ]
    run_concurrently(spark, branches)
    staged_ids = {**STAGED_KEYS, "title_principals": "title_id"}
    return _report_table_counts(
        warehouse,
        staged_ids,
        dict.fromkeys(MODELED_FILM_TABLES, "title_id"),
        "id_count",
    )


def run_chains(
    warehouse: Warehouse,
    chains: Sequence[Sequence[str]],
    process_chain: Callable[..., None],
) -> None:
    """Run `store_chain` or `update_chain` on several chains concurrently.

    The staged credits are partitioned by role in one scan, so each role and bridge table reads only its partition.
    """
    spark, role_credits = warehouse.spark, None
    with Scratch(spark, "credits") as scratch:
        if any(table in _CREDIT_DERIVED_TABLES for chain in chains for table in chain):
            credits = Tables(spark, warehouse.folder).staged("title_principals")
            role_credits = scratch.save_split(
                credits.drop("ordering", "job"), "category", ROLES
            )
        run_concurrently(
            spark,
            [
                partial(process_chain, warehouse, chain, role_credits)
                for chain in chains
            ],
        )


def store_chain(
    warehouse: Warehouse,
    chain: Sequence[str],
    role_credits: DataFrame | None = None,
    *,
    strict: bool = False,
    dump: bool = False,
) -> None:
    """Rebuild a chain's modeled and cleaned tables in order from their upstream warehouse tables.

    If given, `role_credits` is read instead of the full staged credits table.
    """
    source_table = _single_source_table(warehouse, chain)
    for table in chain:
        if table in CLEANING_SPECS:
            run_cleaning(warehouse, table, dump=dump, strict=strict)
        elif table in _CREDIT_DERIVED_TABLES and role_credits is not None:
            _store_from_credits(warehouse, table, role_credits)
        else:
            Tables(warehouse.spark, warehouse.folder).store(table, warehouse)
        if source_table:
            warehouse.modeled.stored(table).note_origin(source_table)


def update_chain(
    warehouse: Warehouse, chain: Sequence[str], role_credits: DataFrame | None = None
) -> None:
    """Produce the same result as `store_chain`, writing only the rows of changed films where possible.

    An incremental update requires a chain derived per film from one staged table that has had no full write since.
    """
    source = _single_source_table(warehouse, chain)
    tables = map(warehouse.modeled.stored, chain)
    if not (
        source
        and source.changes
        and all(table and table.stems_from(source) for table in tables)
    ):
        store_chain(warehouse, chain, role_credits)
        return
    (root, *cleaned_tables), (keys, changes) = chain, source.changed()
    warehouse.modeled.write(
        root,
        MODEL_SPECS[root].build(changes.to(STAGED[root]), sift=True),
        only_keys=keys,
    )
    for table in cleaned_tables:
        clean_changes(warehouse, table)


def build_indicators(
    warehouse: Warehouse,
    delivery: str | None = None,
    *,
    files: Mapping[str, str] | None = None,
    layouts: Mapping[str, str] | None = None,
    replace: bool = False,
    max_rejected: int | None = None,
) -> DataFrame:
    """Load the four indicator files, build the country dimension and both fact tables, and validate their keys.

    `files` maps a table to a file of any name; other tables default to `<table>.csv` in `delivery`. A missing CSV
    file is an error. `layouts` maps a table to a JSON schema file or `detect`, e.g. to handle a new year column.

    A rebuild may reassign country ids, so existing modeled tables are overwritten only with `replace`; otherwise the
    job fails before writing anything. A file with more than `max_rejected` invalid lines fails it before modeling.
    Returns each table's `row_count` and `country_count`.
    """
    spark, files = warehouse.spark, files or {}
    if set(files) - set(INDICATOR_TABLES) or (
        delivery is None and set(files) != set(INDICATOR_TABLES)
    ):
        raise ValueError(
            f"files are for the tables {INDICATOR_TABLES}, and without a delivery each needs one"
        )
    if not replace:
        warehouse.modeled.require_absent(list(INDICATOR_KEYS))

    def read_lines(table: str) -> DataFrame:
        if table not in files and is_archive(delivery):
            return indicator_file_lines(read_delivery(spark, delivery), table)
        return read_delivery(spark, files.get(table, f"{delivery}/{table}.csv"))

    load_deliveries(
        warehouse,
        {table: read_lines(table) for table in INDICATOR_TABLES},
        max_rejected,
        layouts,
    )
    tables = Tables(spark, warehouse.folder)
    store_indicator_model(tables, warehouse, list(FACT_KEYS))

    checks = [
        check_modeled_keys(tables, INDICATOR_KEYS),
        check_referential_integrity(indicator_foreign_keys(tables)),
    ]
    pk_failures, fk_failures = run_concurrently(
        spark, [check.filter("NOT passed").collect for check in checks]
    )
    if pk_failures or fk_failures:
        raise IntegrityError(
            f"the indicator tables fail their checks: {pk_failures + fk_failures}"
        )
    staged_ids = dict.fromkeys(INDICATOR_TABLES, "country_name")
    return _report_table_counts(
        warehouse,
        staged_ids,
        dict.fromkeys(INDICATOR_KEYS, "country_id"),
        "country_count",
    )


def store_indicator_model(
    tables: Tables, warehouse: Warehouse, facts: Sequence[str] = ()
) -> DataFrame:
    """Overwrite and return the country dimension, rebuilding `facts` and any existing fact tables with its new ids.

    If an id is reassigned, existing fact tables are truncated first, so a partial failure cannot leave facts that
    reference the wrong country.
    """
    modeled, countries = warehouse.modeled, tables.derive("countries")
    existing_facts = [table for table in FACT_KEYS if modeled.has(table)]
    if existing_facts and not (
        modeled.has("countries")
        and modeled.read("countries").subtract(countries).isEmpty()
    ):
        for table in existing_facts:
            modeled.write(table, modeled.read(table).limit(0))
    countries = modeled.write("countries", countries)

    def write_fact_table(table: str) -> None:
        modeled.write(
            table, fact_table(tables.staged(f"{table}_long"), countries, table)
        )

    run_concurrently(
        warehouse.spark,
        [partial(write_fact_table, table) for table in {*facts, *existing_facts}],
    )
    return countries


def _store_from_credits(
    warehouse: Warehouse, table: str, role_credits: DataFrame
) -> None:
    """Rebuild a role or bridge table. The join's partition count is still estimated from the full staged tables."""
    spec = MODEL_SPECS[table]
    tables = Tables(warehouse.spark, warehouse.folder)
    sources = {name: tables.staged(name) for name in spec.staged}
    options = (
        {"sift": True, "partitions": estimate_sort_partitions(*sources.values())}
        if spec.can_sift
        else {}
    )
    sources["title_principals"] = role_credits
    warehouse.modeled.write(table, spec.build(*sources.values(), **options))


def _single_source_table(
    warehouse: Warehouse, chain: Sequence[str]
) -> StoredTable | None:
    """Return the chain's sole staged source if each film's output depends only on that film's rows in it, else None."""
    return (
        warehouse.staging.stored(chain[0])
        if tuple(chain) in _MOVIE_CHAINS + _RATING_CHAINS
        else None
    )


def _report_table_counts(
    warehouse: Warehouse,
    staged: Mapping[str, str],
    modeled: Mapping[str, str],
    alias: str,
) -> DataFrame:
    """Return each table's `layer`, `table_name`, `row_count` and, as `alias`, the distinct count of its key column."""
    layers = {
        "staging": (warehouse.staging, staged),
        "modeled": (warehouse.modeled, modeled),
    }
    keys = [
        Key(f"{layer}.{table}", namespace.read(table), column)
        for layer, (namespace, key_columns) in layers.items()
        for table, column in key_columns.items()
    ]
    return profile_keys(keys).selectExpr(
        "split_part(table_name, '.', 1) AS layer",
        "split_part(table_name, '.', 2) AS table_name",
        "row_count",
        f"distinct_values AS {alias}",
    )
