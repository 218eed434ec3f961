"""Row numbering, ranking and running totals over groups too large for one task.

A window function processes each group in a single task. These operators range-partition the data,
process the partitions in parallel, and offset each by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupcast.operators.lookups import lookup
from cupcast.scratch import materialize
from cupcast.sources.literals import create_literal_table

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROWS_PER_PARTITION = 1 << 33


def nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def number_rows(df: DataFrame, order_by: Order, name: str, start: int = 1) -> DataFrame:
    """Add gapless row numbers sorted by `order_by`. Tied rows get consecutive numbers."""
    partitioned = _range_partition(df, order_by).sortWithinPartitions(*order_by)
    numbered = partitioned.withColumn(
        name, F.monotonically_increasing_id() % ROWS_PER_PARTITION + 1
    )
    return _add_partition_offsets(numbered, [], [name]).withColumn(
        name, F.col(name) + (start - 1)
    )


def add_running_totals(
    df: DataFrame,
    order_by: Order,
    counts: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running totals of `counts` within each `by` group. Counts must be non-negative."""
    window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {name: F.sum(count).over(window) for name, count in counts.items()}
    return _add_partition_offsets(
        _range_partition(df, [*by, *order_by]).withColumns(totals), by, list(counts)
    )


def rank_descending(df: DataFrame, measures: Sequence[str], name: str) -> DataFrame:
    """Rank rows by `measures` descending, with gaps after ties as in SQL RANK. Scans `df` twice."""
    tie_counts = df.groupBy(*measures).agg(F.count("*").alias("_tied"))
    cumulative = add_running_totals(
        tie_counts, [F.desc(measure) for measure in measures], {"_reached": "_tied"}
    )
    return lookup(
        df,
        cumulative.selectExpr(*measures, f"_reached - _tied + 1 AS {name}"),
        measures,
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so skewed groups are pruned early.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def number_rows_in_file_order(df: DataFrame, name: str) -> DataFrame:
    """Number the rows of a Parquet table from 1 by file path and row index, without sorting them.

    The numbers depend only on the files, not on input splits or task retries.
    """
    file_count = len(df.inputFiles())
    if file_count == 0:
        return df.withColumn(name, F.monotonically_increasing_id() + 1)
    indexed = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    row_number_expr = "_row + 1"
    if file_count > 1:
        row_counts = indexed.groupBy("_file").agg(F.count("*").alias("_size"))
        indexed = lookup(
            indexed,
            add_running_totals(row_counts, ["_file"], {"_end": "_size"}),
            ["_file"],
        )
        row_number_expr += " + _end - _size"
    return indexed.withColumn(name, F.expr(row_number_expr)).drop(
        "_file", "_row", "_size", "_end"
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition by `order_by`, breaking ties by input partition id to spread skewed values."""
    partitioned = df.withColumn("_range", F.spark_partition_id()).repartitionByRange(
        *order_by, "_range"
    )
    return partitioned.withColumn("_range", F.spark_partition_id())


def _add_partition_offsets(
    partitioned: DataFrame, by: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Convert per-partition running totals into running totals over entire groups.

    Only a partition's last group can continue into the next, so one row per partition is collected
    and broadcast. The input is materialized first because Spark resamples range bounds per action.
    """
    materialized_df = materialize(partitioned)
    if len(materialized_df.inputFiles()) <= 1:
        return materialized_df.drop("_range")
    # Totals never decrease within a group, so a partition's maximum row has its last group's totals.
    local_totals = materialized_df.select("_range", *by, *totals)
    last_rows = sorted(
        local_totals.groupBy("_range").agg(F.max(F.struct(*by, *totals))).collect()
    )

    offset_rows, previous_group, offsets = [], None, []
    for (_, last_row), (next_partition, _) in zip(last_rows, last_rows[1:]):
        group, sums = last_row[: len(by)], last_row[len(by) :]
        offsets = (
            [a + b for a, b in zip(offsets, sums)] if group == previous_group else sums
        )
        previous_group = group
        offset_rows.append((next_partition, *group, *offsets))

    keys = ["_range", *by]
    offsets_df = create_literal_table(
        materialized_df.sparkSession, offset_rows, local_totals.schema
    )
    offsets_df = offsets_df.select(F.struct("*").alias("_carry"))
    join_condition = [F.col(key).eqNullSafe(F.col(f"_carry.{key}")) for key in keys]
    return (
        materialized_df.join(F.broadcast(offsets_df), join_condition, "left")
        .withColumns(
            {
                total: F.expr(f"{total} + coalesce(_carry.{total}, 0)")
                for total in totals
            }
        )
        .drop("_range", "_carry")
    )
