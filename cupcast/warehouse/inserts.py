"""Helpers for creating typed tables and inserting rows with a subset of their columns."""

from datetime import datetime

from pyspark.sql import DataFrame

from cupcast.operators.screening import validate_rows
from cupcast.sources.folders import Folder
from cupcast.sources.literals import create_literal_table
from cupcast.sources.tables import Table
from cupcast.warehouse.schema import TableSpec


def create_table(folder: Folder, spec: TableSpec) -> Table:
    """Create an empty table from `spec` in `folder`, replacing any existing table."""
    table = Table(folder, spec.schema)
    table.replace(create_literal_table(folder.spark, [], spec.schema))
    return table


def insert_rows(
    table: Table, spec: TableSpec, df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Append valid rows with defaults for missing columns, and return rows that can't be cast."""
    target_types = {
        field.name: spec.fields[field.name].data_type.simpleString()
        for field in df.schema
        if field.dataType != spec.fields[field.name].data_type
    }
    accepted, rejected = validate_rows(df, target_types)
    table.append(spec.complete(accepted, loaded_at))
    return rejected
