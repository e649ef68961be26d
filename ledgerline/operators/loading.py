"""Inserting rows into model tables: omitted columns take their defaults.

An insert names some columns; the rest take the table's declared default
(a literal, or the current time) or null. A column the rows do carry keeps
its values, nulls included: a default fills only what was left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.model import TableSpec


def apply_defaults(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """``rows`` shaped as ``spec``'s table, cast to its types."""
    defaults = dict(spec.defaults)
    present = set(rows.columns)
    cols = []
    for field in spec.schema.fields:
        if field.name in present:
            value = F.col(field.name)
        elif defaults.get(field.name) == "now":
            value = F.current_timestamp()
        elif field.name in defaults:
            value = F.lit(defaults[field.name])
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name, metadata=dict(field.metadata)))
    return rows.select(*cols)
