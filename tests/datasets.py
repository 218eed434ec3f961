"""Small staging datasets for tests. All names, numbers and malformed strings are synthetic."""

import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cupcast.sources.staging import SCHEMAS
from cupcast.tournament import TARGETS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
LATE_TABLES = {
    f"late_{s}": f"stg_{s}" for s in ("matches", "players", "teams", "editions")
}
TABLES = (*SCHEMAS, *LATE_TABLES)
NAN = float("nan")
INF = float("inf")
TOO_BIG = 2**31

ALIASES = {
    "Republic of Avon": "Avon",
    "Avon": "Avon",
    "Old Brill": "Brill, United",
    "Brill, United": "Brill",
    "Ping": "Pong",
    "Pong": "Ping",
    "Into Ping": "Ping",
    "Tesa?o": "Tesaçao",
    "Ghost": "Nowhere",
}
COUNTRIES = [
    *["Avon"] * 8,
    *"avon Avo Avonn Brill Bril Brall Tesaçao Zed ｚ 𝒜lba 𝒜lb Émor".split(),
    *[raw for raw in ALIASES if raw != "Ghost"],
    "Avon ",
    "E\N{COMBINING ACUTE ACCENT}mor",
    "St. (K)\\E*",
    "",
    None,
]
UNKNOWN_COUNTRIES = ["Ghost", "Atlantis", "Tesao", "TesaÃ§ao", "tesa?o", "Tesa?o "]
DAYS = [
    *"2014-06-14 2018-06-13 2018-06-14 2018-06-15 2020-02-29 2022-06-14 2022-06-15".split()
    * 3,
    *"2018-6-9 2019-02-29 2014 17/06/2018 0000-01-01 1500-01-01 TBD".split(),
    "2018-06-14 18:00",
    "2018-06-14\n",
    " 2018-06-14",
    None,
]
COUNTS = [0, 1, 2, 3] * 6 + [
    -1,
    TOO_BIG - 1,
    TOO_BIG,
    -TOO_BIG,
    -TOO_BIG - 1,
    None,
    None,
]
NUMBER_TEXTS = [
    "120",
    " 7 ",
    "1e3",
    "-.5",
    "5.",
    "+3",
    "1.2bn",
    "40d",
    "NaN",
    "1e999",
    "",
    None,
]
SCORES = [0.0, 0.03125, 0.09375, 0.1, 0.25, 0.250001, 0.7, 0.99999, 1.0]


def get_arrow_schema(table: str) -> pa.Schema:
    ddl = SCHEMAS[LATE_TABLES.get(table, table)]
    if table == "stg_teams":
        ddl = f"team string, {ddl}, pens_won double"
    columns = (column.split() for column in ddl.split(","))
    return pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    for table in TABLES:
        arrow_table = pa.Table.from_pylist(
            tables.get(table, []), get_arrow_schema(table)
        )
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def to_csv(table: str, rows: list[dict], **dialect) -> str:
    """Serialize rows as a source CSV file, which has no `row_no` column."""
    buffer = io.StringIO()
    columns = [name for name in get_arrow_schema(table).names if name != "row_no"]
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate each table from a few values, mostly edge cases, so keys repeat and scores tie."""
    rng = random.Random(seed)

    def generate_rows(count: int, **column_values: list) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    all_countries = COUNTRIES + UNKNOWN_COUNTRIES
    ranks = [1, 2, 2, 3, 40, TOO_BIG, None]
    tables = {
        "country_name_map": [
            {"raw_name": r, "canonical_name": c} for r, c in ALIASES.items()
        ],
        "stg_matches": generate_rows(
            400,
            year=[2014, 2018, 2022, 2026, 2027, TOO_BIG, None],
            stage=[
                "Group Stage",
                "group STAGE",
                "Group Stage ",
                "Final",
                "Semi-final",
                None,
            ],
            team1=COUNTRIES,
            team2=COUNTRIES,
            score1=COUNTS,
            score2=COUNTS,
            venue=['The "Old" Field', "Park, North", "", None],
            country=COUNTRIES,
            date=DAYS,
            notes=[
                "Avon win 4-3 pens",
                "AET\nRepublic of Avon win 10-9 pens, at last",
                "Avon win 4-3 pens; Brill win 4-3 pens",
                "St. (K)\\E* win 5-4 pens",
                "Avon win on pens",
                None,
            ],
        )
        + [
            {"team1": "Isle 2", "team2": "Isle 1", "score1": 1, "score2": 0},
            {"team1": "Hermit", "team2": "Hermit", "score1": 1, "score2": 1},
            {"team2": "Visitor"},
        ],
        "stg_players": generate_rows(
            300,
            player=[
                "Ann Oak",
                "ann oak",
                "Bo Elm",
                "Cy Ash",
                "Dee Yew",
                "Éd Fir",
                "",
                None,
            ],
            team_country=all_countries,
            position=["GK", "FW,MF", None],
            club=["Rovers", "Rovers ", None],
            goals=COUNTS,
            assists=[
                0.0,
                1.0,
                0.5,
                1.5,
                2.5,
                -0.5,
                2147483647.4,
                2147483647.5,
                NAN,
                INF,
                None,
            ],
            pens_made=COUNTS,
            games=COUNTS,
        )
        + [{"team_country": "No Players"}],
        "stg_teams": generate_rows(
            150,
            team=all_countries,
            team_country=all_countries,
            avg_age=[
                26.25,
                26.35,
                -26.25,
                27.0,
                0.0,
                -0.0,
                999.94,
                999.95,
                2980.0,
                NAN,
                None,
            ],
            possession=[50.5, 41.125, 1.005, 60.0, 999.994, 999.995, -INF, NAN, None],
            goals=COUNTS,
            goals_against=COUNTS,
            shots=COUNTS,
            cards_yellow=COUNTS,
            cards_red=COUNTS,
        ),
        "stg_field": generate_rows(
            20,
            team=COUNTRIES,
            group_name=["A", "B", "C", None],
            confederation=["North", "South", "north", None],
            world_rank=ranks,
        ),
        "stg_fixtures": generate_rows(
            60,
            stage=["Group Stage", "Final", None],
            team1=[*COUNTRIES, "Winner A"],
            team2=COUNTRIES,
            date=DAYS,
            team1_world_rank=ranks,
            team2_world_rank=ranks,
        ),
        "stg_editions": generate_rows(
            14,
            year=[2010, 2014, 2018, TOO_BIG, None],
            host=["Avon", "Avon / Zed", None],
            champion=["Brill", "Old Brill", None],
            runner_up=["Zed", None],
            goals=[150, TOO_BIG, None],
            attendance=[1000, TOO_BIG, None],
        ),
        "stg_top_scorers": generate_rows(
            12,
            year=[2006, 2010, 2014, 2018, None],
            player=["Ann Oak", "Bo Elm / Cy Ash", None],
            position=["GK", None],
            goals=[*COUNTS, 5],
            assists=COUNTS,
            matches_played=COUNTS,
        ),
        "model_scores": generate_rows(
            500,
            model_version=["form_v1", "form_v2", "odd/ä = 100%*"],
            year=[2018, 2022, 2026, 2026],
            scored_at=[
                datetime(2026, 3, 29, 2, 30),
                datetime(2026, 3, 29, 2, 30, 0, 417),
            ],
            team=all_countries,
            **dict.fromkeys(TARGETS, SCORES),
        ),
        "stg_train": make_team_history(
            rng, 1500, [2014, 2018, 2022] * 2 + [None], COUNTRIES
        ),
        "stg_test": [
            row
            | dict.fromkeys(TARGETS)
            | {"continent": rng.choice(["East", "Outer Isles", None])}
            for row in make_team_history(rng, 120, [2026], all_countries)
        ],
    }
    return tables | {"raw_files": make_csv_delivery(tables)}


def make_late_tables() -> dict[str, list[dict]]:
    """Generate late-arriving edge-case rows with a country and edition new to the dimensions."""
    tables = make_edge_case_tables(seed=8)
    tables["stg_matches"].append(
        {"year": 2022, "team1": "Ghost", "team2": "Atlantis", "date": "?"}
    )
    tables["stg_editions"] += [{"year": 2022}, {"year": 2026, "host": "Zed"}]
    return {
        late_table: tables[staging_table]
        for late_table, staging_table in LATE_TABLES.items()
    }


def make_team_history(
    rng: random.Random, count: int, years: list, teams: list
) -> list[dict]:
    """Generate training rows with missing features, where better-ranked teams advance further."""
    rows = []
    for row_no in rng.sample(range(-5, 3 * count), count):
        rank = rng.randint(1, 60)
        noisy_rank = rank + rng.gauss(0, 6)
        features = {
            name: rng.choice([0, 1, 5, None])
            for name in get_arrow_schema("stg_train").names
        }
        labels = {
            t: int(noisy_rank < threshold)
            for t, threshold in zip(TARGETS, (6, 10, 16, 24))
        }
        if rng.random() < 0.03:
            labels[rng.choice(TARGETS)] = rng.choice([None, 2, -1])
        overrides = {
            "row_no": row_no,
            "version": rng.choice(years),
            "team": rng.choice(teams),
            "continent": rng.choice(["East", "east", "Far West", "O'Land", None]),
            "is_host": 0,
            "finals_before": None,
            "rank_pre_tournament": rank if rng.random() > 0.02 else None,
            "squad_total_market_value_eur": rng.choice(NUMBER_TEXTS),
            "squad_avg_age": rng.choice([25.5, 28.0, NAN, INF, None]),
        }
        rows.append(features | overrides | labels)
    return rows


def make_csv_delivery(tables: dict[str, list[dict]]) -> list[dict]:
    """Serialize all staging tables except top scorers as CSV files in several dialects."""
    contents = [("referees", b"referee,games\nKim,3\n")]
    for table, rows in tables.items():
        if table.startswith("stg_") and table != "stg_top_scorers":
            plain = to_csv(table, rows[0::2], lineterminator="\n") + "\n\n"
            quoted = to_csv(table, rows[1::2], quoting=csv.QUOTE_ALL).removesuffix(
                "\r\n"
            )
            header_only = to_csv(table, [])
            payloads = [
                plain.encode(),
                quoted.encode("latin-1", "replace"),
                header_only.encode(),
            ]
            contents += [(table.removeprefix("stg_"), payload) for payload in payloads]
    return [
        {
            "file_id": n,
            "source": source,
            "file_name": f"{source}_{n}.csv",
            "content": content,
        }
        for n, (source, content) in enumerate(contents)
    ]
