"""Fuzzy name matching within edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.operators.lookups import lookup

# Sentinel values for `cut`, which otherwise holds the 1-based position of the deleted character.
NO_DELETION = 0
ANY_POSITION = -1


def find_nearest_names(names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return `nearest`, `distance` and `candidates` for each `name` within one edit of a known name.

    Both inputs must hold distinct names, which are trimmed and lowercased for comparison. Other
    columns of `names` are preserved. Ties resolve to the known name that sorts first.

    Two names are one edit apart if deleting the same position from both gives the same string, or
    if deleting a character from one gives the other. Known names are aggregated to a count and a
    minimum name per deletion variant, so the cost doesn't grow with the number of similar names.
    """
    index = (
        _generate_deletion_variants(
            known_names, if_uncut=[NO_DELETION], if_shortened=ANY_POSITION
        )
        .groupBy("remainder", "cut")
        .agg(F.count("*").alias("hits"), F.min("name").alias("first_hit"))
    )
    probes = _generate_deletion_variants(
        names, if_uncut=[NO_DELETION, ANY_POSITION], if_shortened=NO_DELETION
    )
    is_exact_match = F.expr(f"position = {NO_DELETION} AND cut = {NO_DELETION}")
    matches = (
        lookup(probes, index, ["remainder", "cut"], "inner")
        .groupBy(*names.columns, "letters")
        .agg(
            F.sum("hits").alias("hits"),
            F.min("first_hit").alias("first_hit"),
            F.max(F.when(is_exact_match, F.col("hits"))).alias("equals"),
            F.max(F.when(is_exact_match, F.col("first_hit"))).alias("first_equal"),
        )
    )
    # An exact match also matches once per character position, so subtract those duplicate hits.
    return matches.selectExpr(
        *names.columns,
        "coalesce(first_equal, first_hit) AS nearest",
        "IF(equals IS NULL, 1, 0) AS distance",
        "hits - letters * coalesce(equals, 0) AS candidates",
    )


def _generate_deletion_variants(
    names: DataFrame, if_uncut: list[int], if_shortened: int
) -> DataFrame:
    """Generate each name and its single-character deletions, once per `cut` value they may match on."""
    # Repartition first: Spark sizes tasks by the input, and each name explodes into many rows.
    positions = (
        names.repartition(names.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("*", "lower(trim(name)) AS folded")
        .selectExpr("*", "length(folded) AS letters")
        .selectExpr("*", "explode(sequence(0, letters)) AS position")
    )
    # Deleting any character of a run such as 'll' gives the same variant, which must count once.
    is_run_end = F.expr(
        "substr(folded, position, 1) != substr(folded, position + 1, 1)"
    )
    match_positions = (
        F.when(F.col("position") == NO_DELETION, F.lit(if_uncut))
        .when(is_run_end, F.array("position", F.lit(if_shortened)))
        .otherwise(F.array("position"))
    )
    variant = F.expr(
        "left(folded, position - 1) || substr(folded, position + 1) AS remainder"
    )
    return positions.select(
        *names.columns,
        "letters",
        "position",
        variant,
        F.explode(match_positions).alias("cut"),
    )
