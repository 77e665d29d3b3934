"""Helpers for building projections and bucketing rules as SQL strings."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

Scalar = str | int | float | None


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def sql_literals(values: Iterable[Scalar]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def to_select_exprs(columns: Mapping[str, str]) -> list[str]:
    """Convert a name-to-expression mapping to ``selectExpr`` arguments."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def array_of(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def struct_of(**fields: str) -> str:
    """Build a SQL struct from the given named expressions."""
    return f"struct({', '.join(to_select_exprs(fields))})"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Join the sorted names of the true conditions with commas; empty if none match."""
    name_exprs = (
        f"IF({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def _partition_by(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def window_sum(expr: str, keys: Sequence[str]) -> str:
    """Sum ``expr`` over a window partitioned by ``keys``."""
    return f"sum({expr}) OVER ({_partition_by(keys)})"


def preceding_sum(expr: str, keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Sum ``expr`` over the preceding rows in each ``keys`` partition; 0 for the first row."""
    window = (
        f"{_partition_by(keys)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    return f"(sum({expr}) OVER ({window}) - {expr})"


@dataclass(frozen=True)
class ThresholdRules:
    """Ordered threshold rules in which the first match determines the result.

    ``ThresholdRules("<", {25: "young", 65: "adult"}, "elderly")`` gives "young" below 25, "adult"
    below 65 and "elderly" for the rest. Nulls match no threshold and fall back to ``otherwise``.
    """

    comparison: str
    results: Mapping[Scalar, Scalar]
    otherwise: Scalar = None

    @property
    def outcomes(self) -> tuple[Scalar, ...]:
        """All possible results, including the default."""
        return (*self.results.values(), self.otherwise)

    def of(self, value: str) -> str:
        """Build a CASE expression that applies the rules to ``value``."""
        cases = " ".join(
            f"WHEN {value} {self.comparison} {literal(threshold)} THEN {literal(result)}"
            for threshold, result in self.results.items()
        )
        return f"CASE {cases} ELSE {literal(self.otherwise)} END"
