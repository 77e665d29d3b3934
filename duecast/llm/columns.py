"""Column helpers that let operators handle DataFrames with arbitrary extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often a lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_row(frame: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``temp_cols``, avoiding name collisions."""
    return frame.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unpack_row(frame: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, which replace fields of the same name."""
    replaced_cols = {name.rpartition(".")[2].lower() for name in extra_cols}
    passthrough_cols = (
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    )
    return frame.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *extra_cols
    )
