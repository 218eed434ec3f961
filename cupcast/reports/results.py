"""Reports on match results. Tied scores count as draws, and rows are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupcast.functions.casts import parse_date
from cupcast.functions.text import followed_by
from cupcast.operators.lookups import canonicalize, lookup
from cupcast.operators.members import union_all
from cupcast.operators.ordering import rank_descending
from cupcast.scratch import materialize

POINTS_EXPR = (
    "CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END"
)
FOUR_YEARS_IN_DAYS = 1461
GROUP_STAGE_PATTERN = r"(?i)\Agroup stage\z"
SHOOTOUT_WIN_PATTERN = " win [0-9]+-[0-9]+ pens"

# HyperLogLog sketches with 2^13 buckets have a standard error of about 1.2% and use at most 8 KB.
SKETCH_BITS = 13

# Aggregate expressions for a country's match record, keyed by output column.
RECORD_AGGREGATIONS = {
    "wins": "count_if(scored > conceded)",
    "draws": "count_if(scored = conceded)",
    "losses": "count_if(scored < conceded)",
    "goals_for": "sum(scored)",
    "goals_against": "sum(conceded)",
}


def with_countries(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `home_country` and `away_country`, the canonical names of the two teams."""
    return canonicalize(matches, aliases, home_country="team1", away_country="team2")


def get_valid_matches(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return matches whose home and away countries are non-null and different."""
    return with_countries(matches, aliases).where("home_country != away_country")


def get_completed_matches(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return valid matches where both scores are non-null."""
    return get_valid_matches(
        matches.where("score1 IS NOT NULL AND score2 IS NOT NULL"), aliases
    )


def unpivot_matches(matches: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each match to one row per team: `country_name`, `opponent`, `scored`, `conceded`."""
    return matches.selectExpr(
        *columns,
        """stack(2, home_country, away_country, score1, score2,
                    away_country, home_country, score2, score1)
           AS (country_name, opponent, scored, conceded)""",
    )


def build_all_time_table(matches: DataFrame) -> DataFrame:
    """Build all-time standings, ranked by points, then goal difference, then goals scored."""
    standings = _aggregate_records(
        unpivot_matches(matches), "country_name"
    ).withColumns(
        {
            "points": F.expr("3 * wins + draws"),
            "difference": F.expr("goals_for - goals_against"),
        }
    )
    rank_columns = ["points", "difference", "goals_for"]
    ranked = rank_descending(materialize(standings), rank_columns, "table_rank")
    return ranked.drop("difference").withColumnsRenamed(
        {"wins": "won", "draws": "drawn", "losses": "lost"}
    )


def compute_head_to_head(matches: DataFrame) -> DataFrame:
    """Aggregate results per pair of opponents; `country_a` is the name that sorts first."""
    normalized_pairs = matches.selectExpr(
        "least(home_country, away_country) AS country_a",
        "greatest(home_country, away_country) AS country_b",
        "IF(home_country < away_country, score1, score2) AS score_a",
        "IF(home_country < away_country, score2, score1) AS score_b",
        "date",
    )
    return normalized_pairs.groupBy("country_a", "country_b").agg(
        F.count("*").alias("played"),
        F.expr("count_if(score_a > score_b) AS wins_a"),
        F.expr("count_if(score_a = score_b) AS draws"),
        F.expr("count_if(score_a < score_b) AS wins_b"),
        F.sum("score_a").alias("goals_a"),
        F.sum("score_b").alias("goals_b"),
        F.max(parse_date(F.col("date"))).alias("last_meeting"),
    )


def compute_recent_form(
    matches: DataFrame, lookback_days: int = FOUR_YEARS_IN_DAYS
) -> DataFrame:
    """Compute each country's rolling record over the `lookback_days` before each match date.

    Matches are pre-aggregated by day, so a country's window holds at most one row per calendar day.
    The result is the difference of two cumulative sums, as a sliding frame is recomputed per row.
    """
    dated = matches.withColumn("match_date", parse_date(F.col("date"))).dropna(
        subset=["match_date"]
    )
    daily = _aggregate_records(
        unpivot_matches(dated, "match_date"), "country_name", "match_date"
    )
    country_window = Window.partitionBy("country_name").orderBy("day")
    preceding = country_window.rangeBetween(Window.unboundedPreceding, -1)
    expired = country_window.rangeBetween(Window.unboundedPreceding, -lookback_days - 1)
    rolling_sums = [
        (
            F.zeroifnull(F.sum(c).over(preceding))
            - F.zeroifnull(F.sum(c).over(expired))
        ).alias(c)
        for c in RECORD_AGGREGATIONS
    ]
    return (
        daily.withColumn("day", F.unix_date("match_date"))
        .select("country_name", "match_date", *rolling_sums)
        .withColumnsRenamed(
            {"goals_for": "goals_scored", "goals_against": "goals_received"}
        )
    )


def get_knockout_winners(matches: DataFrame) -> DataFrame:
    """Return the winner of each knockout match. Shoot-out winners are only recorded in `notes`."""
    home_won_shootout, away_won_shootout = (
        followed_by(F.col("notes"), F.col(team), SHOOTOUT_WIN_PATTERN)
        for team in ("team1", "team2")
    )
    is_draw = F.col("score1") == F.col("score2")
    home_won = F.when(~is_draw, F.col("score1") > F.col("score2")).when(
        home_won_shootout != away_won_shootout, home_won_shootout
    )
    return (
        matches.where(~F.col("stage").rlike(GROUP_STAGE_PATTERN))
        .withColumn("home_won", home_won)
        .selectExpr(
            "year",
            "stage",
            "home_country",
            "away_country",
            "CASE home_won WHEN true THEN home_country WHEN false THEN away_country END AS winner",
            """CASE WHEN score1 != score2 THEN 'score'
                    WHEN home_won IS NULL THEN 'unknown'
                    ELSE 'penalties' END AS decided_by""",
        )
    )


def compute_stage_totals(matches: DataFrame, editions: DataFrame) -> DataFrame:
    """Total matches, goals and draws by year and stage, by year, and overall, adding the host."""
    stage_totals = (
        matches.where("score1 IS NOT NULL AND score2 IS NOT NULL")
        .groupBy("year", "stage")
        .agg(
            F.count("*").alias("matches"),
            F.expr("sum(score1 + score2) AS goals"),
            F.expr("count_if(score1 = score2) AS draws"),
        )
    )
    # A rollup would triple the rows before aggregating, and omit the grand total on empty input.
    sums = [
        F.zeroifnull(F.sum(column)).alias(column)
        for column in ("matches", "goals", "draws")
    ]
    levels = {
        "stage": stage_totals,
        "edition": stage_totals.groupBy("year").agg(*sums),
        "all": stage_totals.agg(*sums),
    }
    totals = union_all(
        df.withColumn("level", F.lit(level)) for level, df in levels.items()
    )
    hosts = editions.groupBy("year").agg(F.min("host").alias("host_nation"))
    return lookup(totals, hosts, ["year"]).selectExpr(
        "level",
        "year",
        "stage",
        "host_nation",
        "matches",
        "goals",
        "draws",
        "try_divide(goals, matches) AS goals_per_match",
    )


def compute_home_advantage(
    matches: DataFrame, aliases: DataFrame, confederations: DataFrame
) -> DataFrame:
    """Aggregate results by confederation and ground (home, away, neutral or unknown)."""
    ground = """
        CASE WHEN played_in IS NULL THEN 'unknown' WHEN played_in = country_name THEN 'home'
             WHEN played_in = opponent THEN 'away' ELSE 'neutral' END"""
    results = unpivot_matches(
        canonicalize(matches, aliases, played_in="country"), "played_in"
    )
    totals = _aggregate_records(
        results.withColumn("ground", F.expr(ground)), "country_name", "ground"
    )
    return (
        lookup(totals, confederations, ["country_name"])
        .groupBy("confederation", "ground")
        .agg(
            F.sum("played").alias("appearances"),
            *(
                F.sum(c).alias(c)
                for c in ("wins", "draws", "goals_for", "goals_against")
            ),
            F.expr("sum(wins) / sum(played) AS win_rate"),
        )
    )


def estimate_distinct_counts(matches: DataFrame) -> DataFrame:
    """Return each country's match count and approximate distinct opponent and venue counts."""

    def hll_count(column: str) -> str:
        # Hash the values first because the sketch ignores empty strings.
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS})) AS {column}s"

    return (
        unpivot_matches(matches, "venue")
        .groupBy("country_name")
        .agg(
            F.count("*").alias("played"),
            F.expr(hll_count("opponent")),
            F.expr(hll_count("venue")),
        )
    )


def _aggregate_records(results: DataFrame, *group_columns: str) -> DataFrame:
    aggregations = (
        F.expr(expr).alias(name) for name, expr in RECORD_AGGREGATIONS.items()
    )
    return results.groupBy(*group_columns).agg(
        F.count("*").alias("played"), *aggregations
    )
