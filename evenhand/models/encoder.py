"""The fitted feature encoder bundled with each model."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from xxhash import xxh64_intdigest

from evenhand.functions.features import EQUALS, numeric_feature_sql
from evenhand.functions.values import MISSING_TEXT, quoted
from evenhand.runtime import collect_at_most

MAX_FEATURES_CONFIG_KEY = "spark.evenhand.model.maxFeatures"
DEFAULT_MAX_FEATURES = 2_000_000
_SPARK_HASH_SEED = 42
_BITS_BEYOND_DOUBLE = 11


def get_max_features(spark: SparkSession) -> int:
    """Return the maximum features per model. The limit exists because models are broadcast."""
    return int(spark.conf.get(MAX_FEATURES_CONFIG_KEY, str(DEFAULT_MAX_FEATURES)))


@dataclass(frozen=True)
class Feature:
    """A model feature. See ``functions.features`` for the supported kinds."""

    name: str
    source_column: str
    kind: str
    category: str | None = None
    center: float | None = None
    spread: float | None = None

    @classmethod
    def from_row(cls, row: Row) -> "Feature":
        return cls(
            row.feature,
            row.source_column,
            row.kind,
            row.category,
            row.center,
            row.spread,
        )


@dataclass
class Slot:
    """One element of a model's input vector: a numeric feature or a categorical column's level."""

    feature: Feature
    levels: dict[str, int] = field(default_factory=dict)

    def sql(self, source_sql: str | None = None) -> str:
        """Return SQL for the numeric feature or the category hash.

        Hashing keeps the vocabulary out of the query plan. ``source_sql`` is an expression to
        encode instead of the feature's source column.
        """
        feature = self.feature
        source_sql = source_sql or quoted(feature.source_column)
        if feature.kind != EQUALS:
            return numeric_feature_sql(
                source_sql, feature.kind, feature.center, feature.spread
            )
        category_sql = f"coalesce(string({source_sql}), '{MISSING_TEXT}')"
        return f"double(shiftrightunsigned(xxhash64({category_sql}), {_BITS_BEYOND_DOUBLE}))"

    def values_of(self, sql_values: np.ndarray) -> np.ndarray:
        """Convert :meth:`sql` results to inputs. Hashes map to 1-based levels, or 0 if unknown."""
        if not self.levels:
            return sql_values
        hashes, levels = self._levels_by_hash
        indices = np.searchsorted(hashes, sql_values)
        return np.where(hashes[indices] == sql_values, levels[indices], 0.0)

    @cached_property
    def _levels_by_hash(self) -> np.ndarray:
        hash_to_level = {np.inf: 0}
        for category, level in self.levels.items():
            if category not in (None, MISSING_TEXT):
                category_hash = (
                    xxh64_intdigest(category.encode(), _SPARK_HASH_SEED)
                    >> _BITS_BEYOND_DOUBLE
                )
                if hash_to_level.setdefault(category_hash, level) != level:
                    raise ValueError(
                        f"The category {category!r} has the hash of another"
                    )
        return np.array(sorted(hash_to_level.items())).T.copy()


class Encoder:
    """Encodes raw columns as model inputs.

    The input has one slot per numeric feature and one per categorical column, rather than one per
    category. This keeps rows compact when they are cached for training or sent to Python.
    """

    def __init__(self, features: Iterable[Feature]) -> None:
        self.features = tuple(features)
        self.slots: list[Slot] = []
        self.slot_of = np.zeros(len(self.features), dtype=np.intp)
        self.level_of = np.zeros(len(self.features), dtype=np.intp)
        slot_indices = {}
        for feature_idx, feature in enumerate(self.features):
            slot_key = feature.source_column if feature.kind == EQUALS else feature_idx
            if slot_key not in slot_indices:
                slot_indices[slot_key] = len(self.slots)
                self.slots.append(Slot(feature))
            self.slot_of[feature_idx] = slot_indices[slot_key]
            if feature.kind == EQUALS:
                levels = self.slots[slot_indices[slot_key]].levels
                self.level_of[feature_idx] = levels.setdefault(
                    feature.category, len(levels) + 1
                )

    @classmethod
    def from_catalog(cls, catalog: DataFrame) -> "Encoder":
        """Build an encoder from a fitted or stored feature catalog."""
        rows = collect_at_most(
            catalog, get_max_features(catalog.sparkSession), "features in one model"
        )
        return cls(map(Feature.from_row, sorted(rows, key=lambda row: row.feature_no)))

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def slots_of(self, column: str) -> list[int]:
        """Return the indices of the slots derived from a source column."""
        return [
            i
            for i, slot in enumerate(self.slots)
            if slot.feature.source_column == column
        ]

    def inputs_sql(self, *extra_exprs: str) -> str:
        """Return SQL for an array of doubles: the row's slots followed by ``extra_exprs``."""
        return (
            f"array({', '.join([*(slot.sql() for slot in self.slots), *extra_exprs])})"
        )

    def inputs_of(self, sql_values: np.ndarray) -> np.ndarray:
        """Convert :meth:`inputs_sql` results to model inputs, leaving extra columns unchanged."""
        inputs = np.array(sql_values, order="F")
        for slot_idx, slot in enumerate(self.slots):
            inputs[:, slot_idx] = slot.values_of(inputs[:, slot_idx])
        return inputs

    def expand(
        self, inputs: np.ndarray, feature_indices: Sequence[int] | slice
    ) -> np.ndarray:
        """Expand a slot matrix to one column per selected feature, one-hot encoding categories."""
        values = inputs[:, self.slot_of[feature_indices]]
        levels = self.level_of[feature_indices]
        return np.where(levels > 0, values == levels.astype(values.dtype), values)

    def present_in(self, inputs: np.ndarray) -> np.ndarray:
        """Return the indices of all numeric features and of the categories found in ``inputs``."""
        slot_offsets = np.cumsum([0, *(len(slot.levels) + 1 for slot in self.slots)])
        categorical_slots = [i for i, slot in enumerate(self.slots) if slot.levels]
        is_present = np.zeros(slot_offsets[-1], bool)
        is_present[slot_offsets[:-1]] = is_present[
            inputs[:, categorical_slots].astype(np.intp)
            + slot_offsets[categorical_slots]
        ] = True
        return np.flatnonzero(is_present[slot_offsets[self.slot_of] + self.level_of])

    def weighted_sums(self, inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute ``features @ weights`` slot by slot so that identical rows get identical sums."""
        sums = np.zeros((len(inputs), weights.shape[1]), dtype=weights.dtype)
        for contribution in self.weighted_parts(inputs, weights):
            sums += contribution
        return sums

    def weighted_parts(
        self, inputs: np.ndarray, weights: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each slot's contribution to :meth:`weighted_sums`."""
        for slot_idx, (slot, values) in enumerate(zip(self.slots, inputs.T)):
            feature_mask = self.slot_of == slot_idx
            if slot.levels:
                level_weights = np.zeros(
                    (len(slot.levels) + 1, weights.shape[1]), dtype=weights.dtype
                )
                np.add.at(
                    level_weights, self.level_of[feature_mask], weights[feature_mask]
                )
                yield level_weights[values.astype(np.intp)]
            else:
                yield values[:, None].astype(weights.dtype) * weights[feature_mask]
