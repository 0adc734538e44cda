"""Serialize and load models as tables of encoder features plus tree nodes or network parameters."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import astuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from evenhand.models.adversarial import Network
from evenhand.models.encoder import Encoder, Feature, get_max_features
from evenhand.models.scoring import ModelSet
from evenhand.models.trees import Node, TreeEnsemble
from evenhand.runtime import collect_at_most, run_concurrently, create_small_dataframe
from evenhand.sources.tables import SCHEMAS, read_table

MAX_MODELS = 64
MAX_NODES = 2_000_000


def load_stored_models(spark: SparkSession, tables_dir: str) -> ModelSet:
    """Load all tree ensembles from the input tables for scoring."""
    tables = (
        read_table(spark, tables_dir, name) for name in ("model_features", "tree_nodes")
    )
    return ModelSet(spark, load_ensembles(*tables))


def load_encoders(model_features: DataFrame) -> dict[int, Encoder]:
    """Load encoders keyed by model_id. Feature numbers must be contiguous and start at 0."""
    by_model = defaultdict(dict)
    limit = get_max_features(model_features.sparkSession)
    rows = model_features.limit(limit + 1).collect()
    if len(rows) > limit:
        ids = collect_at_most(
            model_features.select("model_id").distinct(), MAX_MODELS, "models"
        )
        dfs = (model_features.filter(model_features.model_id == id_) for (id_,) in ids)
        rows = [
            row
            for df in dfs
            for row in collect_at_most(df, limit, "features in one model")
        ]
    for row in rows:
        by_model[row.model_id][row.feature_no] = Feature.from_row(row)
    for model_id, features in by_model.items():
        if sorted(features) != list(range(len(features))):
            raise ValueError(
                f"The encoder of model {model_id} lacks some of its features"
            )
    return {
        id_: Encoder(map(features.get, sorted(features)))
        for id_, features in sorted(by_model.items())
    }


def load_ensembles(
    model_features: DataFrame, tree_nodes: DataFrame
) -> dict[int, TreeEnsemble]:
    """Load tree ensembles, raising an error if one uses a feature missing from its encoder."""
    encoders, node_rows = run_concurrently(
        tree_nodes.sparkSession,
        lambda: load_encoders(model_features),
        lambda: collect_at_most(tree_nodes, MAX_NODES, "stored tree nodes"),
    )
    models = defaultdict(lambda: defaultdict(dict))
    for row in node_rows:
        models[row.model_id][row.tree_no][row.node_no] = row
    if unmatched_ids := sorted(set(models) - set(encoders)):
        raise ValueError(f"Models {unmatched_ids} have trees but no encoder")
    return {
        id_: TreeEnsemble(
            encoders[id_], [_build_tree(trees[tree_no], 0) for tree_no in sorted(trees)]
        )
        for id_, trees in sorted(models.items())
    }


def _build_tree(node_rows: Mapping[int, Row], node_no: int) -> Node:
    row = node_rows[node_no]
    children = (
        _build_tree(node_rows, i) if i >= 0 else None
        for i in (row.left_no, row.right_no)
    )
    return Node(row.feature_no, row.threshold, *children, row.leaf_value, row.cover)


def encoder_to_df(
    spark: SparkSession, encoder: Encoder, model_id: int = 0
) -> DataFrame:
    """Convert an encoder to a DataFrame with the ``model_features`` schema."""
    rows = (
        (model_id, i, *astuple(feature)) for i, feature in enumerate(encoder.features)
    )
    return create_small_dataframe(spark, rows, SCHEMAS["model_features"])


def ensemble_to_df(
    spark: SparkSession, model: TreeEnsemble, model_id: int = 0
) -> DataFrame:
    """Convert an ensemble's trees to a DataFrame with the ``tree_nodes`` schema."""
    rows = []
    for tree_no, root in enumerate(model.trees):
        node_numbers = {node: node_no for node_no, node in enumerate(root.walk())}
        for node, node_no in node_numbers.items():
            split = (node.feature_no, node.threshold)
            children = (
                node_numbers.get(node.left, -1),
                node_numbers.get(node.right, -1),
            )
            rows.append(
                (model_id, tree_no, node_no, *split, *children, node.value, node.cover)
            )
    return create_small_dataframe(spark, rows, SCHEMAS["tree_nodes"])


def network_to_df(spark: SparkSession, model: Network, model_id: int = 0) -> DataFrame:
    """Convert a network's parameters to a single-row DataFrame."""
    row = (model_id, model.parameters)
    return create_small_dataframe(
        spark, [row], "model_id bigint, parameters array<float>"
    )


def load_networks(
    model_features: DataFrame, parameters: DataFrame
) -> dict[int, Network]:
    """Load networks keyed by model_id from :func:`encoder_to_df` and :func:`network_to_df` rows."""
    encoders = load_encoders(model_features)
    return {
        row.model_id: Network(
            encoders[row.model_id], np.array(row.parameters, dtype=np.float32)
        )
        for row in collect_at_most(
            parameters, len(encoders), "networks, one per encoder"
        )
    }
