"""SQL expressions for parsing numeric strings. Invalid values return null instead of raising.

Spark's built-in casts are too permissive for uploads: they accept ``2d``, ``NaN`` and ``0x1p3`` as
numbers. Values are therefore validated with a regex before they are cast.
"""

from collections.abc import Iterable

_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_ZERO_PATTERN = r"\A[^1-9eE]*+(?:[eE]|\z)"
# A signed 64-bit integer has at most 19 significant digits.
_EXCESS_PRECISION_PATTERN = r"\A[^1-9eE]*+[1-9][0-9]{18,}[1-9]"
# Fewer than 309 digits cannot overflow a double.
_CAST_SAFE_PATTERN = r"\A[0-9-]{0,308}+\z"


def all_cast_safe(columns: Iterable[str]) -> str:
    """Check that the columns contain only digits and minus signs and can be cast directly.

    This is a fast path for most rows: one regex match per row is much cheaper than one per column.
    """
    return f"concat_ws('', {', '.join(columns)}) RLIKE r'{_CAST_SAFE_PATTERN}'"


def finite_double(value: str) -> str:
    """Cast ``value`` to a double. Overflow returns null, since infinity modulo infinity is NaN."""
    return f"nanvl(try_cast({value} AS DOUBLE) % double('inf'), NULL)"


def parse_double(cell: str) -> str:
    """Parse a finite double in decimal or scientific notation, ignoring surrounding spaces."""
    return f"IF({cell} RLIKE r'{_NUMBER_PATTERN}', {finite_double(cell)}, NULL)"


def strict_number(cell: str, sql_type: str) -> str:
    """Parse ``cell`` as ``sql_type``, rejecting integers with a decimal point or exponent."""
    if sql_type == "double":
        return parse_double(cell)
    return (
        f"IF({cell} RLIKE r'{_INTEGER_PATTERN}', try_cast({cell} AS {sql_type}), NULL)"
    )


def lenient_number(cell: str, sql_type: str) -> str:
    """Parse ``cell`` as ``sql_type``, also accepting integers written as ``2.0`` or ``5e+04``.

    These formats are parsed as decimals because a double cannot represent every 64-bit id.
    """
    if sql_type == "double":
        return parse_double(cell)
    as_double = f"try_cast({cell} AS DOUBLE)"
    as_decimal = f"try_cast(trim({cell}) AS DECIMAL(38, 19))"
    return f"""CASE
        WHEN {cell} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({cell} AS {sql_type})
        WHEN {cell} NOT RLIKE r'{_NUMBER_PATTERN}' OR {as_double} % 1 <> 0 THEN NULL
        WHEN {as_double} = 0 THEN IF({cell} RLIKE r'{_ZERO_PATTERN}', 0, NULL)
        WHEN replace({cell}, '.') RLIKE r'{_EXCESS_PRECISION_PATTERN}' THEN NULL
        WHEN {as_decimal} % 1 = 0 THEN try_cast({as_decimal} AS {sql_type})
    END"""
