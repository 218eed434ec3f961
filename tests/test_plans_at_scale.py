"""Check query plans for large, skewed tables where one key holds a third of the rows."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.operators.lookups import lookup
from cupcast.operators.ordering import number_rows
from cupcast.queries import catalog, history, panels
from cupcast.scratch import materialize
from cupcast.warehouse.integrity import find_violations
from cupcast.warehouse.schema import FACT_MATCHES

# Scale the AQE skew thresholds down to test size and disable the session's forced skew join optimization.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
REPORTS = [
    name
    for name, query in catalog.get_queries_by_name().items()
    if query.__module__.rpartition(".")[2] in ("panels", "scores", "history", "audits")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_lookup_uses_skew_join_between_aggregations(
    spark, as_on_a_cluster, settings, plan_of
):
    with settings(LOW_SKEW_THRESHOLD_SETTINGS):
        df = spark.range(0, 90_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS payload"
        )
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        totals = joined_df.groupBy("key").agg(
            F.max("payload"), F.sum("count").alias("pairs")
        )
        assert max(row.pairs for row in totals.collect()) > 30_000**2
        assert "skew=true" in plan_of(totals)


def test_number_rows_distributes_identical_rows_across_partitions(
    spark, as_on_a_cluster
):
    constant_df = spark.range(0, 8000, 1, 8).selectExpr("id DIV 8000 AS value")
    assert len(number_rows(constant_df, ["value"], "no").inputFiles()) >= 3


@pytest.mark.parametrize("query", [panels.top_contenders, panels.squad_leaders])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query(spark, small_dir)))


@pytest.mark.parametrize(
    ("name", "most"), [("top_scorers", 6), ("possession_gauge", 11)]
)
def test_panels_stay_within_shuffle_limit(
    spark, small_dir, as_on_a_cluster, plan_of, name, most
):
    df = catalog.get_queries_by_name()[name](spark, small_dir)
    df.collect()
    assert len(re.findall(r"- Exchange ", plan_of(df))) <= most


def test_table_constraints_are_checked_in_one_scan(spark, table, plan_of):
    facts = materialize(table(FACT_MATCHES.schema, []))
    parent_tables = {
        parent: table(parent.schema, [])
        for parent in FACT_MATCHES.foreign_keys.values()
    }
    assert (
        plan_of(find_violations(FACT_MATCHES, facts, parent_tables)).count("FileScan")
        == 1
    )


def test_results_scan_prunes_notes_and_pushes_down_filter(
    spark, small_dir, settings, plan_of
):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(history.head_to_head(spark, small_dir))
    assert "notes" not in plan
    assert "IsNotNull(score1)" in plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_python_udfs(spark, small_dir, plan_of, name):
    plan = plan_of(catalog.get_queries_by_name()[name](spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
