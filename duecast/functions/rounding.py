"""Half-up rounding (ties away from zero) that compensates for floating-point error."""

_GUARD_DECIMALS = 8
_ULP_ADJUSTMENT_FACTOR = 1 + 2.0**-50


def round_aggregate(value: str, decimals: int) -> str:
    """Round an aggregate value.

    Depending on row order, floating-point summation can leave a mean slightly below an exact tie.
    Rounding to a higher precision first makes the result independent of partitioning.
    """
    return f"round(round(CAST({value} AS DOUBLE), {decimals + _GUARD_DECIMALS}), {decimals})"


def percent(numerator: str, denominator: str, decimals: int) -> str:
    """Compute the ratio as a rounded percentage, or null if ``denominator`` is 0."""
    return round_aggregate(f"try_divide(100D * ({numerator}), {denominator})", decimals)


def share(numerator: str, denominator: str) -> str:
    """Compute the unrounded ratio, or 0 if ``denominator`` is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def round_per_row(value: str, decimals: int) -> str:
    """Round a row-level ratio or probability.

    Spark's ``round`` converts each double to a string and then to a BigDecimal, which costs more
    than all other features combined. This uses floating-point arithmetic only: scaling up by a few
    ULPs breaks exact ties so that ``rint`` rounds them away from zero. Adding 0 normalizes
    negative zero.
    """
    scale = 10.0**decimals
    return f"(rint(({value}) * {scale * _ULP_ADJUSTMENT_FACTOR!r}D) / {scale!r}D + 0D)"
