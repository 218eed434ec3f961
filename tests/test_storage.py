import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cupcast import scratch
from cupcast.operators.graphs import connected_components
from cupcast.sources import batch_tables
from cupcast.sources.batch_tables import BatchTable
from cupcast.sources.folders import Folder
from cupcast.sources.jdbc import session_database
from cupcast.sources.tables import PartitionedTable, Table, list_superseded_versions
from tests.comparison import sort_rows, collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "a table, 100% ä"))


def test_replace_overwrites_schema(table, folder):
    target = Table(folder)
    assert not target.exists()
    target.replace(table(SCHEMA, [("a", 1)]))
    target.replace(table("other int", [2]))
    target.append(table("other int", [3]))
    assert target.read().columns == ["other"]
    assert collect_sorted_rows(target.read()) == [(2,), (3,)]


@pytest.mark.parametrize(
    "kind", [Table, lambda folder: PartitionedTable(folder, ["key"])]
)
def test_failed_write_leaves_table_unchanged(table, folder, kind):
    target = kind(folder)
    target.replace(table(SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException, match="disk full"):
        target.replace(
            target.read().withColumn("value", F.raise_error("disk full").cast("int"))
        )
    assert collect_sorted_rows(target.read()) == [("a", 1)]
    target.replace(target.read().withColumn("value", F.col("value") + 1))
    assert collect_sorted_rows(target.read()) == [("a", 2)]


def test_partition_overwrite_handles_arbitrary_key_values(table, folder):
    keys = ["a", "A", "a/..", "a%2F..", "*", "", None, "x" * 500]
    target = PartitionedTable(folder, ["key"], SCHEMA)
    target.replace(table(SCHEMA, [(key, 1) for key in keys]))
    target.replace(
        table(SCHEMA, [("a", 2), ("a", 2), (None, 2)]), table("key string", ["*"])
    )
    unchanged = [(key, 1) for key in keys if key not in ("a", None, "*")]
    assert collect_sorted_rows(target.read()) == sort_rows(
        [("a", 2), ("a", 2), (None, 2), *unchanged]
    )
    assert collect_sorted_rows(target.read(table("key string", ["A", "*", "new"]))) == [
        ("A", 1)
    ]


def test_version_is_superseded_once_all_its_partitions_are_replaced(table, folder):
    unpartitioned = Table(folder / "plain")
    partitioned = PartitionedTable(folder / "sliced", ["key"])
    for keys in ("ab", "a", "a", "c"):
        for target in (unpartitioned, partitioned):
            target.replace(table("key string", keys))
    assert [
        int(version.name[1:])
        for version in list_superseded_versions(unpartitioned.folder)
    ] == [1, 2, 3]
    assert [
        int(version.name[1:])
        for version in list_superseded_versions(partitioned.folder)
    ] == [2]


def test_batch_table_compacts_parts_and_reads_without_directory_listing(
    table, folder, monkeypatch
):
    monkeypatch.setattr(batch_tables, "PARTS_PER_MERGE", 3)
    target = BatchTable(folder, SCHEMA)
    assert target.read().isEmpty()
    for batch_id in (*range(11), 10):
        target.append(
            table(SCHEMA, [("a", batch_id)] * (batch_id != 4)), f"batch {batch_id}"
        )
    assert len(target.manifest().parts) <= 3
    assert len(target.superseded()) == len(folder.glob("batch-*")) - len(
        target.manifest().parts
    )
    monkeypatch.delattr(Folder, "glob")
    assert collect_sorted_rows(target.read()) == [
        ("a", batch_id) for batch_id in range(11) if batch_id != 4
    ]


def test_connected_components_retains_at_most_two_checkpoints(spark, monkeypatch):
    original_store = scratch._store
    checkpoint_paths = []
    retained_counts = []

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        checkpoint_paths.extend([path] * ("moved" in df.columns))
        retained_counts.append(
            sum(Folder(spark, checkpoint).exists() for checkpoint in checkpoint_paths)
        )
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count)
    components_df = connected_components(
        spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_sorted_rows(components_df) == [(node, 0) for node in range(21)]
    assert len(checkpoint_paths) > 3 and max(retained_counts) == 2


def test_temporary_folder_context_only_deletes_folder_it_created(folder):
    with folder.for_the_block():
        folder.touch("file")
        with pytest.raises(FileExistsError), folder.for_the_block():
            pass
        assert (folder / "file").exists()
    assert not folder.exists()


def test_materialize_writes_to_checkpoint_dir(spark, settings, tmp_path):
    with settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings({scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.cupcast.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.new_scratch_path(spark, "rows")


def test_jdbc_round_trip_preserves_rows(spark, table):
    rows = [
        ("Zoë ", 1),
        ("zoë", None),
        ("zoë", None),
        (None, 3),
        ("", 4),
        ("x" * 40_000, 5),
    ]
    with session_database(spark) as database:
        database.replace("things", table("stale int", [1]))
        database.replace("things", table(SCHEMA, rows[:3]))
        database.append("things", table(SCHEMA, rows[3:]))
        assert collect_sorted_rows(
            database.read(spark, "things", "value", range(2, 4))
        ) == sort_rows(rows)
        assert collect_sorted_rows(
            database.query(spark, 'SELECT sum("value") AS total FROM things')
        ) == [(13,)]
