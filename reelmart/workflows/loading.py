"""Load deliveries into the staging layer."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from reelmart.functions.csv_text import CsvLayout
from reelmart.schemas import read_schema_file, schema_of
from reelmart.sources.deliveries import LAYOUTS, rejected_lines, valid_rows
from reelmart.sources.inference import infer_layout
from reelmart.sources.warehouse import Warehouse, WarehouseError
from reelmart.workflows.concurrency import run_concurrently

DETECT = "detect"


class RejectedDeliveryError(WarehouseError):
    """Raised when a delivery has more invalid lines than the load allows."""


def choose_layout(
    table: str, lines: DataFrame, layouts: Mapping[str, str] | None
) -> CsvLayout:
    """Return a staging table's declared layout, unless `layouts` overrides it with a JSON schema file or `detect`.

    An override allows reordered, missing and new columns. Columns known to downstream jobs keep their declared types,
    as do the year columns of a wide file, so a non-numeric value rejects its line instead of widening the column to
    string.
    """
    declared = LAYOUTS[table]
    override = (layouts or {}).get(table)
    if override is None:
        return declared
    layout = (
        infer_layout(lines)
        if override == DETECT
        else replace(declared, schema=read_schema_file(Path(override)))
    )
    types = {
        field.name: field.dataType.simpleString()
        for field in [*layout.schema, *declared.schema]
    }
    columns = {
        name: "double" if re.fullmatch(r"year_\d{4}", name) else types[name]
        for name in layout.schema.names
    }
    return replace(
        layout, schema=schema_of(columns), allow_short_lines=declared.allow_short_lines
    )


def load_delivery(
    warehouse: Warehouse,
    table: str,
    lines: DataFrame,
    layout: CsvLayout | None = None,
    *,
    keep: Sequence[str] = (),
    max_rejected: int | None = None,
) -> DataFrame:
    """Overwrite a staging table with a delivery's valid lines and return its rows.

    Invalid lines and unexpected headers go to the quarantine table of the same name, with file and line number. If
    their count exceeds `max_rejected`, the load fails and the staging table is left unchanged. `layout` defaults to the
    table's declared layout, and `keep` lists additional columns of `lines` to store.
    """
    layout = layout or LAYOUTS[table]
    write_staging = partial(
        warehouse.staging.write, table, valid_rows(lines, layout, keep=keep)
    )
    write_quarantine = partial(
        warehouse.quarantine.write,
        table,
        rejected_lines(lines, layout, check_headers=True),
    )
    if max_rejected is None:
        return run_concurrently(warehouse.spark, [write_staging, write_quarantine])[0]
    if (rejected_count := write_quarantine().count()) > max_rejected:
        raise RejectedDeliveryError(
            f"{rejected_count} bad lines, listed in {warehouse.quarantine.qualified(table)}"
        )
    return write_staging()


def load_deliveries(
    warehouse: Warehouse,
    deliveries: Mapping[str, DataFrame],
    max_rejected: int | None = None,
    layouts: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Load deliveries into their staging tables concurrently. See `choose_layout` for `layouts`."""

    def load(table: str, lines: DataFrame) -> DataFrame:
        return load_delivery(
            warehouse,
            table,
            lines,
            choose_layout(table, lines, layouts),
            max_rejected=max_rejected,
        )

    loads = [partial(load, table, lines) for table, lines in deliveries.items()]
    return dict(zip(deliveries, run_concurrently(warehouse.spark, loads), strict=True))
