"""Safe casting and parsing of raw values. Invalid input yields null instead of an error, regardless of ANSI mode.

SAS stores every number as a double and CSV stores it as text; neither distinguishes empty strings
from missing values. Each function takes a column name and returns an expression for its typed value.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.sql import literal, quoted

SAS_EPOCH = date(1960, 1, 1)


def _cast_in_range(name: str, min_value: int, max_value: int, data_type: str) -> Column:
    # Check the range first so that NaN and overflow avoid the slow exception path of try_cast.
    value = quoted(name)
    exclusive_min = min(float(min_value - 1), math.nextafter(min_value, -math.inf))
    in_range = f"{value} > {literal(exclusive_min)} AND {value} < {max_value + 1}D"
    return F.expr(f"if({in_range}, try_cast({value} AS {data_type}), NULL)")


def whole_number(name: str) -> Column:
    """Truncate a double to an int; null if it is NaN or overflows 32 bits."""
    return _cast_in_range(name, -(2**31), 2**31 - 1, "INT")


def long_number(name: str) -> Column:
    """Truncate a double to a bigint; null if it is NaN or overflows 64 bits."""
    return _cast_in_range(name, -(2**63), 2**63 - 1, "BIGINT")


def day_number(name: str) -> Column:
    """Cast a SAS date to integer days since 1960-01-01; null outside the years 1 to 9999."""
    return _cast_in_range(
        name, (date.min - SAS_EPOCH).days, (date.max - SAS_EPOCH).days, "INT"
    )


def whole_number_equals(name: str, number: int | None) -> Column:
    """Test whether ``whole_number(name)`` equals ``number``, using a range filter for predicate pushdown."""
    if number is None:
        return whole_number(name).isNull()
    lower_bound = f">= {number}D" if number > 0 else f"> {number - 1}D"
    upper_bound = f"<= {number}D" if number < 0 else f"< {number + 1}D"
    return F.expr(f"{quoted(name)} {lower_bound} AND {quoted(name)} {upper_bound}")


def day_to_date(name: str) -> Column:
    """Convert integer days since the SAS epoch to a date."""
    return F.expr(f"date_add(DATE '{SAS_EPOCH}', {quoted(name)})")


def present_text(name: str) -> Column:
    """Replace empty strings with null."""
    return F.expr(f"nullif({quoted(name)}, '')")


def parse_whole(name: str) -> Column:
    """Parse an integer string as a bigint, allowing a sign and surrounding spaces; null for anything else."""
    text = quoted(name)
    return F.expr(
        rf"if({text} RLIKE '^ *[+-]?[0-9]+ *\\z', try_cast({text} AS BIGINT), NULL)"
    )


def parse_decimal(name: str) -> Column:
    """Parse a string as a double, accepting the ``parse_whole`` format plus an optional fractional part."""
    text = quoted(name)
    pattern = r"^ *[+-]?[0-9]+([.][0-9]+)? *\\z"
    return F.expr(f"if({text} RLIKE '{pattern}', try_cast({text} AS DOUBLE), NULL)")


def parse_compact_date(name: str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date; null unless it is a valid date of exactly eight digits."""
    text = quoted(name)
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return F.expr(
        rf"if({text} RLIKE '^(?!0000)[0-9]{{8}}\\z', try_cast({iso_date} AS DATE), NULL)"
    )
