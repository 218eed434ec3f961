"""Strict casts that return null for invalid values, with or without ANSI mode.

Spark's built-in casts are too lenient for a warehouse: they accept '40d' as a number and '2014' as
a date, and they truncate 3.5 to 3.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

PROBABILITY_TYPE = "decimal(5,4)"


def quoted(name: str) -> str:
    """Quote a column name as an identifier, since file headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def number(df: DataFrame, name: str) -> Column:
    """Cast a staged numeric or string column to double."""
    value = F.col(quoted(name))
    return parse_number(value) if _is_string_column(df, name) else value.cast("double")


def to_finite_number(df: DataFrame, name: str) -> Column:
    """Cast to double like `number`, replacing NaN and infinite values with null."""
    value = number(df, name)
    return F.when(F.abs(value) < float("inf"), value)


def truncate_to_integer(value: Column) -> Column:
    """Truncate a number or numeric string to an integer, or return null if that isn't possible."""
    text = value.cast("string")
    parsed = F.coalesce(parse_integer(text), parse_number(text).try_cast("bigint"))
    return F.when(F.typeof(value) == "string", parsed).otherwise(
        value.try_cast("bigint")
    )


def is_missing(df: DataFrame, name: str) -> Column:
    """Check whether a value is null or NaN."""
    value = F.col(quoted(name))
    return (
        value.isNull()
        if _is_string_column(df, name)
        else value.isNull() | F.isnan(value)
    )


def cast_column(df: DataFrame, name: str, sql_type: str) -> Column:
    """Cast a staged column to a warehouse type, nulling missing, invalid or out-of-range values.

    Integer types round half to even. Decimal types round the value as written, half away from zero.
    """
    value = F.col(quoted(name))
    if sql_type == "string":
        return value.cast("string")
    if sql_type == "date":
        return parse_date(value.cast("string"))
    if isinstance(df.schema[name].dataType, IntegralType):
        return value.try_cast(sql_type)
    if sql_type not in ("int", "bigint"):
        return number(df, name).try_cast(sql_type)
    rounded = F.rint(number(df, name)).try_cast(sql_type)
    if _is_string_column(df, name):
        # Parse as an integer first, since large values lose precision when cast through a double.
        return F.coalesce(parse_integer(value).try_cast(sql_type), rounded)
    return rounded


def round_probability(score: Column | str) -> Column:
    """Round a score half to even to the published precision of four decimal places."""
    return F.bround(score, 4).cast(PROBABILITY_TYPE)


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)
