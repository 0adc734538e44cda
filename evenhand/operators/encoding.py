"""Fit a feature catalog on a table and use it to encode and decode rows.

The catalog stays a DataFrame, so this module does not limit vocabulary size.
:class:`evenhand.models.encoder.Encoder` is the in-memory representation bundled with a model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.features import ABOVE, EQUALS, SCALED, numeric_feature_sql
from evenhand.functions.shapes import stack_rows
from evenhand.functions.values import MISSING_TEXT, literal, present_number, quoted
from evenhand.operators.cleaning import missing_as_null
from evenhand.operators.lookup import ColumnLookup
from evenhand.operators.ordering import median, with_row_number
from evenhand.operators.profiling import value_counts

CATALOG_COLUMNS = (
    "feature_no",
    "feature",
    "source_column",
    "kind",
    "category",
    "center",
    "spread",
    "n_ones",
)


@dataclass(frozen=True)
class Encoding:
    """Encoding specification for one column; see ``functions.features`` for the kinds.

    ``cutoff`` applies to kind ``above`` and defaults to the column's exact median. ``dropped`` is
    a category excluded from one-hot encoding.
    """

    column: str
    kind: str
    cutoff: float | None = None
    dropped: str | None = None


def fit_catalog(df: DataFrame, encodings: Sequence[Encoding]) -> DataFrame:
    """Fit a catalog with one row per feature, indexed in ``encodings`` order, then by category."""
    df = missing_as_null(df, [encoding.column for encoding in encodings])
    encodings = [
        (
            replace(e, cutoff=median(df, e.column))
            if e.kind == ABOVE and e.cutoff is None
            else e
        )
        for e in encodings
    ]
    feature_dfs = []
    if categorical := [encoding for encoding in encodings if encoding.kind == EQUALS]:
        feature_dfs.append(_fit_categories(df, categorical))
    if numeric := [encoding for encoding in encodings if encoding.kind != EQUALS]:
        feature_dfs.append(df.agg(stack_rows(map(_numeric_stats, numeric))))
    column_no = F.array_position(
        F.lit([e.column for e in encodings]), F.col("source_column")
    )
    catalog_df = reduce(DataFrame.unionByName, feature_dfs).withColumn(
        "column_no", column_no
    )
    return (
        with_row_number(catalog_df, [], ["column_no", "category"], "feature_no")
        .withColumn("feature_no", F.expr("int(feature_no)"))
        .select(*CATALOG_COLUMNS)
    )


def compute_z_scores(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build z-scores from each column's mean and population stddev; missing values become null."""
    cleaned_df = missing_as_null(df, columns)
    stats_df = cleaned_df.agg(
        stack_rows(_numeric_stats(Encoding(c, SCALED)) for c in columns)
    )
    return {
        row.feature: F.when(
            F.isnotnull(present_number(row.feature)),
            F.expr(
                numeric_feature_sql(quoted(row.feature), SCALED, row.center, row.spread)
            ),
        )
        for row in stats_df.collect()
    }


def apply_catalogs(
    df: DataFrame,
    catalogs_df: DataFrame,
    text_cols: Sequence[str],
    dropped: Mapping[str, str],
) -> DataFrame:
    """Encode each row once per ``model_id`` in the stored catalogs, without refitting.

    Adds ``features``, the non-zero (feature_no, value) pairs in ascending order, and
    ``unseen_columns``, the text columns whose value is not missing, in the catalog or dropped.
    """
    is_categorical = F.col("kind") == EQUALS
    spec = F.struct("feature_no", "source_column", "kind", "center", "spread")
    numeric_specs = (
        catalogs_df.groupBy("model_id")
        .agg(F.collect_list(F.when(~is_categorical, spec)))
        .collect()
    )
    lookup = ColumnLookup(
        catalogs_df.filter(is_categorical & (F.col("category") != MISSING_TEXT))
        .groupBy("source_column", "category")
        .agg(F.collect_list(F.array("model_id", "feature_no")).alias("uses"))
    )
    joined_df = lookup.attach(
        df, dict(zip(text_cols, text_cols)), "category", {"uses": "_uses_{}"}
    )
    model_ids = (
        f"CAST({literal([model_id for model_id, _ in numeric_specs])} AS array<bigint>)"
    )

    def build_entry(feature_no: int, source: str, *params) -> str:
        return f"({feature_no} AS feature_no, {numeric_feature_sql(quoted(source), *params)} AS value)"

    feature_exprs, unseen_exprs = [], []
    for model_id, model_specs in numeric_specs:
        entries = f"array((0 AS feature_no, 0D AS value){''.join(', ' + build_entry(*s) for s in model_specs)})"
        feature_exprs.append(
            f"if(model_id = {model_id}, filter({entries}, e -> e.value != 0), array())"
        )
    for name in sorted(text_cols):
        matches = f"filter(coalesce({quoted(f'_uses_{name}')}, array()), use -> use[0] = model_id)"
        feature_exprs.append(
            f"transform({matches}, use -> (int(use[1]) AS feature_no, 1D AS value))"
        )
        ignored_values = literal([MISSING_TEXT, dropped.get(name, MISSING_TEXT)])
        is_unseen = f"size({matches}) = 0 AND NOT array_contains({ignored_values}, {quoted(name)})"
        unseen_exprs.append(f"if({is_unseen}, {literal([name])}, array())")
    return joined_df.withColumn("model_id", F.expr(f"explode({model_ids})")).select(
        "model_id",
        *df.columns,
        F.expr(f"sort_array(concat({', '.join(feature_exprs)})) AS features"),
        F.expr(f"concat({', '.join(unseen_exprs)}) AS unseen_columns"),
    )


def _fit_categories(df: DataFrame, encodings: Sequence[Encoding]) -> DataFrame:
    masked_df = df.withColumns(
        {
            e.column: F.nullif(e.column, F.lit(e.dropped))
            for e in encodings
            if e.dropped is not None
        }
    )
    return value_counts(masked_df, [e.column for e in encodings]).selectExpr(
        "concat(column_name, '_', text) AS feature",
        "column_name AS source_column",
        f"'{EQUALS}' AS kind",
        "text AS category",
        "double(NULL) AS center",
        "double(NULL) AS spread",
        "n AS n_ones",
    )


def _numeric_stats(encoding: Encoding) -> dict:
    col_sql = quoted(encoding.column)
    stats = {
        "feature": encoding.column,
        "source_column": encoding.column,
        "kind": encoding.kind,
        "category": F.expr("string(NULL)"),
        "center": F.expr("double(NULL)"),
        "spread": F.expr("double(NULL)"),
        "n_ones": F.expr("bigint(NULL)"),
    }
    if encoding.kind == SCALED:
        stats["center"] = F.expr(f"avg({col_sql})")
        # Floating-point error can give a constant column a tiny non-zero standard deviation.
        stats["spread"] = F.expr(
            f"if(min({col_sql}) = max({col_sql}), 0D, stddev_pop({col_sql}))"
        )
    elif encoding.kind == ABOVE:
        stats["feature"] = f"{encoding.column}_binary"
        stats["center"] = F.lit(encoding.cutoff).cast("double")
        stats["n_ones"] = F.count_if(F.expr(col_sql) > stats["center"])
    return stats


@dataclass(frozen=True)
class _FeatureBlock:
    """The contiguous range of feature vector indices for one source column."""

    offset: int = 0
    width: int = 0
    center: float | None = None
    spread: float | None = None


class TableEncoder:
    """Encodes rows as feature vectors and decodes them using a fitted catalog."""

    def __init__(self, catalog_df: DataFrame, encodings: Sequence[Encoding]) -> None:
        self._kinds = {encoding.column: encoding.kind for encoding in encodings}
        self._categorical = [
            column for column, kind in self._kinds.items() if kind == EQUALS
        ]
        self._lookup = ColumnLookup(catalog_df)
        self.catalog = self._lookup.table
        layout_df = self.catalog.groupBy("source_column").agg(
            F.min("feature_no"), F.count("*"), F.max("center"), F.max("spread")
        )
        fitted_blocks = {
            column: _FeatureBlock(*stats) for column, *stats in layout_df.collect()
        }
        self._blocks = {
            column: fitted_blocks.get(column, _FeatureBlock()) for column in self._kinds
        }
        self.n_features = sum(block.width for block in self._blocks.values())

    @classmethod
    def fit(cls, df: DataFrame, encodings: Sequence[Encoding]) -> "TableEncoder":
        return cls(fit_catalog(df, encodings), encodings)

    def number(self, column: str) -> Column:
        """Return the encoded feature expression for a numeric column."""
        block = self._blocks[column]
        kind = self._kinds[column]
        return F.expr(
            numeric_feature_sql(quoted(column), kind, block.center, block.spread)
        )

    def with_ones(self, df: DataFrame, output_col: str = "ones") -> DataFrame:
        """Add the sparse encoding: the indices of active one-hot features, in ascending order."""
        index_cols = [f"_at_{column}" for column in self._categorical]
        indices = F.array_remove(
            F.array(*(F.coalesce(c, F.lit(-1)) for c in index_cols)), -1
        )
        return (
            self._with_positions(df).withColumn(output_col, indices).drop(*index_cols)
        )

    def with_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the dense feature vector. Null or unseen categories are encoded as all zeros."""
        parts = []
        for column, block in self._blocks.items():
            if self._kinds[column] != EQUALS:
                parts.append(F.array(self.number(column)))
                continue
            # Build each one-hot block by slicing a constant array with a single 1 in the middle.
            zeros = f"array_repeat(0D, {block.width})"
            start = f"coalesce({block.offset + block.width + 1} - {quoted(f'_at_{column}')}, 1)"
            parts.append(
                F.expr(
                    f"slice({zeros} || array(1D) || {zeros}, {start}, {block.width})"
                )
            )
        return self._with_positions(df).select(
            *df.columns, F.concat(*parts).alias(output_col)
        )

    def decode(self, df: DataFrame, vector_col: str = "features") -> DataFrame:
        """Add the source columns decoded from dense vectors; ``above`` features stay binary."""
        spans = [
            (self._blocks[c].offset, self._blocks[c].width) for c in self._categorical
        ]
        active_position = (
            f"array_position(slice({quoted(vector_col)}, span[0] + 1, span[1]), 1D)"
        )
        active_indices = f"""transform(CAST({literal(spans)} AS array<array<int>>),
                             span -> int({active_position}) + span[0] - 1)"""
        exprs = {}
        for column, block in self._blocks.items():
            if self._kinds[column] == EQUALS:
                # An all-zero block gives index offset - 1, which matches none of its categories.
                exprs[f"_at_{column}"] = F.get("_ones", self._categorical.index(column))
            elif self._kinds[column] == SCALED:
                exprs[column] = (
                    F.get(vector_col, block.offset) * block.spread + block.center
                )
            else:
                exprs[column] = F.get(vector_col, block.offset)
        join_keys = {column: f"_at_{column}" for column in self._categorical}
        decoded_df = df.withColumn("_ones", F.expr(active_indices)).withColumns(exprs)
        decoded_df = self._lookup.attach(
            decoded_df, join_keys, "feature_no", {"category": "{}"}
        )
        return decoded_df.select(*df.columns, *self._blocks)

    def _with_positions(self, df: DataFrame) -> DataFrame:
        join_keys = {column: column for column in self._categorical}
        return self._lookup.attach(df, join_keys, "category", {"feature_no": "_at_{}"})
