"""Lookup joins that tolerate heavily skewed join keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.values import literal, quoted
from evenhand.runtime import materialize_with_size

INLINE_BYTES = 64 * 2**10
BROADCAST_BYTES = 32 * 2**20
SALTS = 64


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size, with few rows per key."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, lookup_df: DataFrame) -> "Lookup":
        return cls(*materialize_with_size(lookup_df))

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Add the lookup table's columns to ``rows`` using an inner or left join.

        Small tables are broadcast; larger ones use a shuffle join with hot keys salted.
        """
        if self.size <= BROADCAST_BYTES:
            return rows.join(F.broadcast(self.table), list(on), how)
        return salted_join(rows, self.table, on, how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Shuffle join with hot keys salted and their lookup rows replicated ``SALTS`` times.

    A frequent-items sketch finds every key with a frequency above ``1 / (4 * SALTS)``. Other keys
    are not replicated, so the lookup table barely grows.
    """
    # Equal numbers of different types hash differently, so cast both sides to a common type.
    key_schema = rows.select(*on).union(lookup_df.select(*on)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    [hot_keys] = (
        rows.select(key_hash.alias("key")).freqItems(["key"], 1 / (4 * SALTS)).first()
    )
    n_salts = F.when(key_hash.isin(hot_keys), SALTS).otherwise(1)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(*map(_to_hashable, rows.dtypes)), n_salts)
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _to_hashable(column: tuple[str, str]) -> Column:
    """Convert (name, dtype) to a column; Spark cannot hash maps or variants, so stringify them."""
    name, dtype = column
    value = F.col(quoted(name))
    return value.cast("string") if "map<" in dtype or "variant" in dtype else value


class ColumnLookup:
    """A lookup table for the values of multiple columns, distinguished by ``source_column``.

    Most vocabularies are small enough to inline into the query plan as literals, so looking up
    many columns needs no joins. There is no size limit: larger vocabularies fall back to joins.
    """

    def __init__(self, lookup_df: DataFrame) -> None:
        self.table, self._size = materialize_with_size(lookup_df)
        self._rows = self.table.collect() if self._size <= INLINE_BYTES else None

    def attach(
        self,
        rows: DataFrame,
        on: Mapping[str, str],
        key: str,
        output_cols: Mapping[str, str],
    ) -> DataFrame:
        """Add lookup values for each source column in ``on``; unmatched rows get null.

        ``on`` maps a source column to the column of ``rows`` that must equal the table's ``key``.
        ``output_cols`` maps lookup columns to name templates, where ``{}`` is the source column.
        """
        dtypes, inlined = dict(self.table.dtypes), {}
        for source, join_col in on.items():
            aliases = {
                field: template.format(source)
                for field, template in output_cols.items()
            }
            if self._rows is None:
                lookup_df = self.table.filter(F.col("source_column") == source).select(
                    key, *aliases
                )
                lookup = Lookup(lookup_df.toDF(join_col, *aliases.values()), self._size)
                rows = lookup.join(rows, [join_col], "left")
                continue
            entries = [row for row in self._rows if row.source_column == source]
            keys, *values = (
                f"CAST({literal([row[field] for row in entries])} AS array<{dtypes[field]}>)"
                for field in (key, *aliases)
            )
            index = f"int(array_position({keys}, {quoted(join_col)})) - 1"
            inlined |= {
                name: f"get({arr}, {index})"
                for name, arr in zip(aliases.values(), values)
            }
        return rows.withColumns({name: F.expr(sql) for name, sql in inlined.items()})
