"""Scalar expressions for missing values, flags, binning and strings."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "?"


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | Sequence | None) -> str:
    """Format a scalar or sequence as a SQL literal.

    Long expressions are built as SQL because every Column operation is a call into the JVM. Strings
    with special characters are hex-encoded to prevent SQL injection from data values.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        is_safe = re.fullmatch(r"[\w .,:<=>?/-]*", value, re.ASCII)
        return f"'{value}'" if is_safe else f"string(X'{value.encode().hex()}')"
    if isinstance(value, Sequence):
        return f"array({', '.join(map(literal, value))})"
    return str(value) if isinstance(value, Integral) else f"double('{float(value)!r}')"


def present_text(column: str) -> Column:
    """Replace the missing-value marker with null."""
    return F.expr(f"nullif({quoted(column)}, '{MISSING_TEXT}')")


def present_number(column: str) -> Column:
    """Replace NaN with null."""
    return F.expr(f"nanvl({quoted(column)}, NULL)")


def fill_missing_text(column: str) -> Column:
    """Replace null with the missing-value marker so that both are grouped together."""
    return F.expr(f"coalesce({quoted(column)}, '{MISSING_TEXT}')")


def equals_flag(column: str, value: str) -> Column:
    """Return 1 if the string equals ``value``, 0 if not, or null if it is missing."""
    return (present_text(column) == value).cast("int")


def contains_flag(column: str, substring: str) -> Column:
    """Return 1 if the string contains ``substring``, 0 if not, or null if it is missing."""
    return present_text(column).contains(substring).cast("int")


def above_flag(column: str, threshold: float | None) -> Column:
    """Return 1 if the value exceeds ``threshold``, 0 if not, or null if either is missing."""
    return (present_number(column) > F.lit(threshold)).cast("int")


def recode_values(column: str, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches using ``mapping``, leaving other values unchanged."""
    value = F.col(column)
    return F.coalesce(
        *(F.when(value == old, new) for old, new in mapping.items()), value
    )


@dataclass(frozen=True)
class Bands:
    """Labelled right-closed bins: ``labels[i]`` covers ``(edges[i], edges[i + 1]]``."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("Bands need rising edges, one more than there are labels")

    def of(self, column: str) -> Column:
        """Return the value's bin label, or null if it is out of range."""
        value = present_number(column)
        bin_expr = F.when(value <= self.edges[0], None)
        for edge, label in zip(self.edges[1:], self.labels):
            bin_expr = bin_expr.when(value <= edge, label)
        return bin_expr


def number_as_text(column: str) -> Column:
    """Format a number as a string, with no decimal point or exponent for whole numbers."""
    value = quoted(column)
    return F.expr(f"""CASE WHEN {value} % 1 != 0 THEN string({value})
                 WHEN abs({value}) < 1e18 THEN string(bigint({value}))
                 WHEN {value} IS NOT NULL THEN format_string('%.0f', {value}) END""")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace in linear time."""
    space = r"\p{IsWhite_Space}"
    return F.regexp_replace(text, rf"\A{space}++|(?<!{space}){space}++\z", "")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({quoted(column)})"
    micros_per_day = 86_400_000_000
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day}))"
    )
