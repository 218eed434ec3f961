"""Export job: copy the warehouse to a relational database for tools that require one."""

from pyspark.sql import SparkSession

from cupcast.sources.jdbc import Database
from cupcast.sources.literals import create_literal_table
from cupcast.tournament import CURRENT_YEAR
from cupcast.warehouse.database import column_definitions
from cupcast.warehouse.schema import PREDICTIONS, TABLES
from cupcast.warehouse.store import Snapshot, Warehouse

# Records which snapshot the database's keys come from. Written last, so it also marks completion.
VERSION_TABLE = "warehouse_version"
INCOMING_TABLE = "predictions_incoming"


def export_warehouse(
    spark: SparkSession, warehouse_dir: str, database: Database
) -> Snapshot:
    """Recreate every warehouse table in the database from the current snapshot.

    Tables are created with primary keys, foreign keys and defaults. Retrying a task lost just after
    its commit would duplicate rows; the key constraints then fail the job, which is safe to rerun.
    """
    snapshot = Warehouse(spark, warehouse_dir).current()
    with database.transaction(spark) as transaction:
        for table in (VERSION_TABLE, *(spec.name for spec in reversed(TABLES))):
            transaction.drop_if_exists(table)
        for spec in TABLES:
            columns = column_definitions(transaction, spec)
            transaction.execute(f"CREATE TABLE {spec.name} ({columns})")
    for spec in TABLES:
        database.append(spec.name, snapshot.read(spec))
    database.replace(
        VERSION_TABLE,
        create_literal_table(spark, [(snapshot.folder.uri,)], "uri string"),
    )
    return snapshot


def export_predictions(
    spark: SparkSession,
    warehouse_dir: str,
    database: Database,
    model_version: str,
    year: int = CURRENT_YEAR,
) -> Snapshot:
    """Overwrite the database's predictions for one model version and edition only.

    Rows are loaded into a staging table first, so the replacement is atomic for readers.
    """
    snapshot = Warehouse(spark, warehouse_dir).current()
    if database.query(spark, f"SELECT * FROM {VERSION_TABLE}").first() != (
        snapshot.folder.uri,
    ):
        raise ValueError(
            "The database has the keys of another refresh; export all tables first"
        )
    key = (model_version, snapshot.edition_id(year))
    partition_df = create_literal_table(
        spark, [key], "model_version string, edition_id bigint"
    )
    database.replace(INCOMING_TABLE, snapshot.predictions.read(partition_df))
    with database.transaction(spark) as transaction:
        version_column, edition_column = map(transaction.quoted, partition_df.columns)
        predicate = (
            f"CAST({version_column} AS VARCHAR(1000)) = ? AND {edition_column} = ?"
        )
        transaction.execute(f"DELETE FROM {PREDICTIONS.name} WHERE {predicate}", *key)
        transaction.execute(
            f"INSERT INTO {PREDICTIONS.name} SELECT * FROM {INCOMING_TABLE}"
        )
        transaction.execute(f"DROP TABLE {INCOMING_TABLE}")
    return snapshot
