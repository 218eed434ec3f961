import hashlib

import pytest
from cupcast.plans import increment
from cupcast.plans.increment import load_increment
from cupcast.sources.staging import Staging
from cupcast.warehouse import facts
from cupcast.warehouse.integrity import (
    IntegrityError,
    has_valid_integer_keys,
    find_violations,
)
from cupcast.warehouse.schema import (
    DIM_COUNTRY,
    DIM_PLAYER,
    FACT_MATCHES,
)
from cupcast.warehouse.store import Warehouse
from tests.comparison import collect_sorted_rows


def test_incremental_load_is_atomic_and_idempotent(
    spark, staged, tmp_path, monkeypatch
):
    matches = [{"team1": "Avon", "team2": "Zed"}] * 2 + [
        {"team1": "Brill", "date": "TBD"}
    ]
    warehouse = Warehouse(spark, str(tmp_path))

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(facts, "team_facts", interrupt)
        load_increment(spark, staged(stg_matches=matches), str(tmp_path))
    assert warehouse.current().read(DIM_COUNTRY).isEmpty()

    insert_counts = collect_sorted_rows(
        load_increment(spark, staged(stg_matches=matches), str(tmp_path))
    )
    assert {
        ("dim_country", 3),
        ("dim_tournament_edition", 1),
        ("fact_matches", 2),
    } < set(insert_counts)
    assert (
        collect_sorted_rows(
            load_increment(spark, staged(stg_matches=matches[::-1]), str(tmp_path))
        )
        == insert_counts
    )
    assert warehouse.current().read(FACT_MATCHES).count() == 2
    assert collect_sorted_rows(
        warehouse.current().rejected(FACT_MATCHES), "team1", "reason"
    ) == [("Brill", "date is no valid date")]


@pytest.mark.parametrize(
    ("spec", "schema", "row", "fault"),
    [
        (
            DIM_COUNTRY,
            "country_id bigint, country_name string",
            (2, "Avon"),
            "is repeated",
        ),
        (
            FACT_MATCHES,
            "match_id bigint, home_country_id bigint",
            (1, 9),
            "not in dim_country",
        ),
    ],
)
def test_load_with_constraint_violation_is_not_committed(
    spark, table, tmp_path, spec, schema, row, fault
):
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.rebuild() as base_snapshot:
        base_snapshot.write(
            DIM_COUNTRY, table("country_id bigint, country_name string", [(1, "Avon")])
        )
    with pytest.raises(IntegrityError, match=fault), base_snapshot.extend(
        "faulty"
    ) as new_snapshot:
        new_snapshot.write(spec, table(schema, [row]))
    assert len(warehouse.current().parts) == 1


def test_row_hash_distinguishes_column_values_without_json(table):
    rows = [
        ("a", None, 1),
        (None, "a", 1),
        ("a", "", 1),
        ("", "a", 1),
        ("a", None, None),
    ]
    int_df, bigint_df = (
        table(f"x string, `y z` string, n {dtype}", rows) for dtype in ("int", "bigint")
    )
    hashes = [
        collect_sorted_rows(df.select(increment._hash_row_values(df)))
        for df in (int_df, bigint_df)
    ]
    assert hashes[0] == hashes[1] and len(set(hashes[0])) == len(rows)
    assert "json" not in str(increment._hash_row_values(bigint_df))


def test_skips_load_already_stored_under_json_checksum(spark, staged, tmp_path):
    source_dir = staged(stg_matches=[{"team1": "Avon"}])
    warehouse = Warehouse(spark, str(tmp_path))
    fingerprint = increment._fingerprint_tables(
        Staging(spark, source_dir), increment.INPUTS, increment._hash_row_json
    )
    warehouse.create()
    with warehouse.current().extend(
        hashlib.sha256(f"2026 {fingerprint}".encode()).hexdigest()
    ):
        pass
    load_increment(spark, source_dir, str(tmp_path))
    assert len(warehouse.current().parts) == 2


@pytest.mark.parametrize(
    ("row", "sound"),
    [
        ((2, "Ada", 64), True),
        ((63, "Ada", None), False),
        ((-1, "Ada", None), False),
        ((None, "Ada", None), False),
        ((2, None, None), False),
        ((2, "Ada", 0), False),
        ((2, "Ada", 2**40 + 63), False),
    ],
)
def test_bitmap_key_validation_detects_violations(table, row, sound):
    ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    valid_rows = [(key, "Bo", (-1, 63, None)[n % 3]) for n, key in enumerate(ids)]
    df = table(
        "player_id bigint, player_name string, country_id bigint", [*valid_rows, row]
    )
    parent_tables = {DIM_COUNTRY: table("country_id bigint", [-1, 63, 63, 64, None])}
    assert has_valid_integer_keys(DIM_PLAYER, df, parent_tables) is sound
    assert find_violations(DIM_PLAYER, df, parent_tables).isEmpty() is sound
