"""The job that builds any of the five cleaned tables, and its trial run on a small sample."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from reelmart.modeling.cleaning import CLEANING_SPECS, CleaningSpec, filter_not_null
from reelmart.quality.values import malformed_money
from reelmart.sources.dumps import dump_rows, run_folder
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Warehouse, conform_to_schema
from reelmart.workflows.concurrency import run_concurrently

TRIAL_ROWS = 50


def run_cleaning(
    warehouse: Warehouse, table: str, *, dump: bool = True, strict: bool = False
) -> DataFrame:
    """Create or replace a cleaned table from its source table, using its declared schema, and return its rows.

    With `dump`, the input and output rows are also written as text under `dumps/<table>/<start time>`.
    When cleaning films, unparseable monetary values are written to the quarantine table `<table>_malformed_money`.
    With `strict`, any such value also fails the job, leaving the cleaned table unchanged.
    """
    spec = CLEANING_SPECS[table]
    if strict and spec.parses_money:
        spec = replace(spec, clean=partial(spec.clean, strict=True))
    source = filter_not_null(warehouse.modeled.read(spec.source), spec.required)
    return _clean_into(warehouse, table, spec, source, dump)


def clean_changes(warehouse: Warehouse, table: str) -> None:
    """Propagate a source table's changes to a cleaned table that was built from the source's base snapshot.

    The quarantine table of malformed monetary values still covers all films.
    """
    spec = CLEANING_SPECS[table]
    source = warehouse.modeled.stored(spec.source)
    keys, changes = source.changed()
    warehouse.modeled.write(
        table, conform_to_schema(spec.clean(changes), spec.schema), only_keys=keys
    )
    if spec.parses_money:
        _quarantine_malformed_money(
            warehouse, table, filter_not_null(source.rows(), spec.required)
        )


def run_cleaning_trial(
    warehouse: Warehouse, table: str, source: DataFrame, num_rows: int = TRIAL_ROWS
) -> DataFrame:
    """Like `run_cleaning`, but clean an arbitrary sample of `source` into `<table>_trial`, leaving `table` as is."""
    spec = CLEANING_SPECS[table]
    # `limit` is nondeterministic, so materialize the sample to keep the dumps consistent with the table.
    sample_df = materialize(
        filter_not_null(source, spec.required + spec.trial_required).limit(num_rows)
    )
    return _clean_into(warehouse, f"{table}_trial", spec, sample_df, dump=True)


def _clean_into(
    warehouse: Warehouse, target: str, spec: CleaningSpec, source: DataFrame, dump: bool
) -> DataFrame:
    cleaned_df = conform_to_schema(spec.clean(source), spec.schema)
    writes = [partial(warehouse.modeled.write, target, cleaned_df)]
    if dump:
        folder = run_folder(f"{warehouse.folder}/dumps/{target}")
        writes += [
            partial(dump_rows, source, f"{folder}/input"),
            partial(dump_rows, cleaned_df, f"{folder}/output"),
        ]
    if spec.parses_money:
        writes.append(partial(_quarantine_malformed_money, warehouse, target, source))
    return run_concurrently(warehouse.spark, writes)[0]


def _quarantine_malformed_money(
    warehouse: Warehouse, target: str, source: DataFrame
) -> None:
    warehouse.quarantine.write(f"{target}_malformed_money", malformed_money(source))
