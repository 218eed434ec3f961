from datetime import date
from decimal import Decimal

import pytest

from cupcast.functions.casts import cast_column, to_finite_number, round_probability
from cupcast.operators.screening import validate_rows
from tests.comparison import collect_sorted_rows
from tests.datasets import INF, NAN

CONVERSIONS = {
    ("double", "int"): {
        2.5: 2,
        3.5: 4,
        -0.5: 0,
        2147483647.5: None,
        NAN: None,
        INF: None,
    },
    ("bigint", "int"): {-(2**31): -(2**31), 2**31: None, None: None},
    ("string", "int"): {" 7 ": 7, "+3": 3, "2.5": 2, "1e2": 100, "4d": None, "": None},
    ("string", "bigint"): {str(2**63 - 1): 2**63 - 1, str(2**64): None},
    ("string", "double"): {
        "-.5": -0.5,
        "5.": 5.0,
        "7f": None,
        "NaN": None,
        "1,000": None,
    },
    ("double", "decimal(4,1)"): {
        26.25: Decimal("26.3"),
        -26.25: Decimal("-26.3"),
        999.95: None,
    },
    ("double", "decimal(5,2)"): {1.005: Decimal("1.01"), 1000.0: None, NAN: None},
    ("string", "date"): {
        "2020-02-29": date(2020, 2, 29),
        "2019-02-29": None,
        "2020": None,
        "2020-2-9": None,
        "2020-02-09 18:00": None,
        "2020-02-09\n": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("staged_as", "wanted"), CONVERSIONS)
def test_cast_column(table, settings, ansi, staged_as, wanted):
    cases = CONVERSIONS[staged_as, wanted]
    with settings({"spark.sql.ansi.enabled": ansi}):
        df = table(f"value {staged_as}", cases)
        converted = df.select(cast_column(df, "value", wanted)).collect()
    assert [row[0] for row in converted] == list(cases.values())


def test_infinite_values_become_null(table):
    df = table("`a.b` string", ["1e999", "1e3"])
    assert collect_sorted_rows(df.select(to_finite_number(df, "a.b"))) == [
        (1000.0,),
        (None,),
    ]


def test_probabilities_are_rounded_half_to_even(table):
    rounded_df = table("p double", [0.03125, 0.09375, 0.99999]).select(
        round_probability("p")
    )
    assert [str(row[0]) for row in rounded_df.collect()] == [
        "0.0312",
        "0.0938",
        "1.0000",
    ]


def test_validate_rows_allows_optional_nulls_and_reports_first_error(table):
    df = table(
        "name string, goals string", [("a", None), ("b", "2"), ("c", "x"), (None, "x")]
    )
    valid_df, rejected_df = validate_rows(df, {"goals": "int"}, required=["name"])
    assert collect_sorted_rows(valid_df) == [("a", None), ("b", 2)]
    assert collect_sorted_rows(rejected_df) == [
        ("c", "x", "goals is no valid int"),
        (None, "x", "name is missing"),
    ]
