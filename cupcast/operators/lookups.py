"""Lookup joins that tolerate skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 10_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of `table` to `rows`. Null keys never match.

    `on` lists the join keys, or maps key columns of `rows` to those of `table`.

    Spark broadcasts `table` if it is small enough. Otherwise both sides are shuffled and adaptive
    query execution (AQE) splits skewed partitions. AQE only does so if the join shares its
    partitioning with no upstream or downstream operator, so the join uses copies of the keys
    that the optimizer doesn't recognise as the originals.
    """
    key_pairs = on.items() if isinstance(on, Mapping) else [(key, key) for key in on]
    left_keys, right_keys = zip(*key_pairs)
    keys = [f"_key{position}" for position in range(len(left_keys))]

    def copy_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        copies = [
            f"IF({c} IS NULL, NULL, {c}) AS {key}" for c, key in zip(columns, keys)
        ]
        return df.selectExpr("*", *copies)

    return (
        copy_keys(rows, left_keys)
        .join(copy_keys(table, right_keys).drop(*right_keys), keys, how)
        .drop(*keys)
    )


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly evaluate `table` and mark it for broadcast if it has at most `max_rows` rows.

    Spark estimates an aggregate to be as large as its input, and would shuffle the other side of
    a join before learning the actual size. A larger table is returned unchanged.
    """
    head = table.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(head, table.schema))


def canonicalize(rows: DataFrame, aliases: DataFrame, **columns: str) -> DataFrame:
    """Add the canonical form of name columns, given as `new_column="name_column"`.

    Aliases are matched exactly and resolved one hop only. Names without an alias are unchanged.
    """
    targets = drop_identity_aliases(aliases).selectExpr(
        "raw_name", "canonical_name AS _canonical"
    )
    for canonical_column, raw_column in columns.items():
        rows = lookup(rows, targets, {raw_column: "raw_name"})
        rows = rows.withColumn(
            canonical_column, F.coalesce("_canonical", raw_column)
        ).drop("_canonical")
    return rows


def expand_aliases(
    members: DataFrame, name_column: str, aliases: DataFrame
) -> DataFrame:
    """Repeat each member for every `spelling` that resolves to the value in its `name_column`.

    Looking up raw names in the result joins the large side once, whereas joining to aliases and
    then to members would join it twice.
    """
    aliased = drop_identity_aliases(aliases).selectExpr(
        "raw_name AS spelling", f"canonical_name AS {name_column}"
    )
    unaliased = members.withColumn("spelling", F.col(name_column)).join(
        aliased, "spelling", "left_anti"
    )
    return unaliased.unionByName(aliased.join(members, name_column))


def drop_identity_aliases(aliases: DataFrame) -> DataFrame:
    """Drop aliases that map a name to itself. They are common and don't need to be joined."""
    return aliases.where("raw_name != canonical_name")
