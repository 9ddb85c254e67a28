"""Strict string parsers that return null for malformed input instead of failing the task."""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
RESULT_ID_PATTERN = r"\A[0-9]{1,18}\z"
JSON_SENTINEL = secrets.token_hex(12)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign as ``data_type``; null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a number with an optional exponent, rounding half-up to the scale of ``data_type``."""
    # Treat tiny values as 0: rescaling 1e-999999999 would build a number with that many digits.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-40
    return F.when(
        text.rlike(DECIMAL_PATTERN),
        F.when(is_near_zero, "0").otherwise(text).try_cast(data_type),
    )


def parse_result_id(result_id: Column) -> Column:
    """Parse a ledger id as a bigint; null for manually entered ids such as ``fix-812``."""
    return F.when(result_id.rlike(RESULT_ID_PATTERN), result_id.try_cast("bigint"))


def wrap_with_sentinel(column: str, sentinel: str) -> str:
    """Build SQL that wraps a string column in a JSON array, followed by ``sentinel``.

    ``sentinel`` is a JSON value containing `JSON_SENTINEL`. Spark's JSON functions ignore anything
    after the first value. The sentinel parses as the array's second element only if the string is
    exactly one value, and it is random, so producers cannot forge it.
    """
    return f"concat('[', {column}, ',{sentinel}]')"


def is_json_object(column: str) -> Column:
    """Check whether a string column contains exactly one complete JSON object."""
    second_element = f"get_json_object({wrap_with_sentinel(column, json.dumps(JSON_SENTINEL))}, '$[1]')"
    return F.expr(
        rf"({column} RLIKE r'\A\s*\{{' AND {second_element} = '{JSON_SENTINEL}') IS TRUE"
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(expression))
