"""Small edge-case datasets covering all input tables.

All data is synthetic, including the malformed lines and the model server responses.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from evenhand import census
from evenhand.sources.tables import SCHEMAS

NAN = float("nan")
START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
FIRST_ID = 2**40

COLUMN_VALUES = {
    "age": [16.0, 17.0, 22.0, 35.0, 36.0, 37.0, 38.0, 52.0, 90.0, 91.0],
    "workclass": ["Company", "Company", "Owner", "Company ", "company"],
    "fnlwgt": [1000.0, 2000.0, 12345678901234.0],
    "education": ["School", "Degree", "O'Level", "${env:HOME}"],
    "education_num": [1.0, 9.0, 10.0, 13.0, 16.0],
    "marital_status": ["Wedded", "Unwed", "NA"],
    "occupation": [
        "Café",
        "Café",
        "Clerk, night",
        'The "blue" lock',
        "a\\b",
        "x" * 500,
    ],
    "relationship": ["Husband", "Wife", "Dependent"],
    "race": ["North", "South", " ?"],
    "sex": ["Male", "Male", "Male", "Female", "Female", "male", "Other"],
    "capital_gain": [0.0, 0.0, 0.0, 500.0, 4000.0, 5000.0, 7000.0, 99999.0],
    "capital_loss": [0.0, 0.0, 0.0, 0.0, 1500.0],
    "hours_per_week": [0.0, 1.0, 25.0, 39.0, 40.0, 40.0, 40.0, 55.0, 100.0, 101.0],
    "native_country": ["Velmora", "Velmora", "Velmora", "￮land", "\U0001f30dland"],
    "income": [">50K", ">50K", ">50K.", "<=50K", "<=50K", "<=50K", "<=50K.", ">50k"],
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet part file to each named table, filling missing columns with nulls."""
    for name, rows in tables.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype]) for column, dtype in _columns(name)
        )
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), part_path)
    return str(folder)


def tuples_to_rows(table_name: str, values) -> list[dict]:
    """Convert tuples in the table's column order to dicts keyed by column name."""
    return [
        dict(zip((column for column, _ in _columns(table_name)), row)) for row in values
    ]


def _columns(table_name: str) -> list[list[str]]:
    return [column.split() for column in SCHEMAS[table_name].split(", ")]


def _make_records(rng: random.Random) -> list[dict]:
    def sample_value(field: str):
        missing_values = [None, NAN if field in census.NUMERIC_FIELDS else "?"]
        return rng.choice(
            missing_values if rng.random() < 0.04 else COLUMN_VALUES[field]
        )

    records = [
        {field: sample_value(field) for field in census.FIELDS} for _ in range(110)
    ]
    records += [records[0] | {"fnlwgt": float(weight)} for weight in range(25)]
    records += [
        dict.fromkeys(census.FIELDS),
        dict.fromkeys(census.FIELDS) | {"age": NAN, "sex": "?"},
    ]
    return [
        {
            "row_id": FIRST_ID + i,
            **record,
            "recorded_at": START_TIME + timedelta(minutes=i),
        }
        for i, record in enumerate(records)
    ]


def _make_features(model_id: int, columns: list[str]) -> list[dict]:
    features = []
    for column in columns:
        if column == "age":
            features.append(("age_binary", column, "above", "", 37.0, 1.0))
        elif column in census.SCALED_ATTRIBUTES:
            features.append(
                (column, column, "scaled", "", COLUMN_VALUES[column][3], 8.0)
            )
        else:
            categories = (
                ["Male"]
                if column == "sex"
                else sorted(set(COLUMN_VALUES[column]))[model_id - 7 :][:5]
            )
            features += [
                (f"{column}_{name}", column, "equals", name, 0.0, 1.0)
                for name in categories
            ]
    if model_id == 8:
        features.append(("long_week", "hours_per_week", "above", "", 40.0, 1.0))
    return tuples_to_rows(
        "model_features", ((model_id, i, *row) for i, row in enumerate(features))
    )


def _make_trees(rng: random.Random, model_id: int, features: list[dict]) -> list[dict]:
    model_features = [
        feature for feature in features if feature["model_id"] == model_id
    ]
    protected_features = [
        feature
        for feature in model_features
        if feature["source_column"] in ("age", "sex")
    ]
    numeric_features = [
        feature for feature in model_features if feature["kind"] == "scaled"
    ]
    rows = []
    for tree_no, depth in enumerate([3, 0, 6, 2, 4, 1]):
        nodes = []
        split_features = [
            *rng.sample(model_features, 4),
            rng.choice(protected_features),
            *rng.sample(numeric_features, 2),
        ]

        def build_subtree(remaining_depth: int) -> tuple[int, int]:
            node_no = len(nodes)
            nodes.append(
                (-1, 0.0, -1, -1, round(rng.uniform(-1, 1), 9), rng.randint(1, 50))
            )
            if remaining_depth:
                feature = rng.choice(split_features)
                threshold = 0.5
                if feature["kind"] == "scaled":
                    threshold = (
                        rng.choice(COLUMN_VALUES[feature["source_column"]])
                        - feature["center"]
                    ) / 8
                left = build_subtree(remaining_depth - 1)
                right = build_subtree(rng.randrange(remaining_depth))
                split = (feature["feature_no"], threshold, left[0], right[0])
                nodes[node_no] = (*split, 0.0, left[1] + right[1])
            return node_no, nodes[node_no][-1]

        build_subtree(depth)
        rows += [(model_id, tree_no, i, *node) for i, node in enumerate(nodes)]
    return tuples_to_rows("tree_nodes", rng.sample(rows, len(rows)))


def _make_replies() -> list[tuple]:
    def make_body(*texts) -> str:
        return json.dumps({"id": 1, "choices": [{"text": text} for text in texts]})

    claims = "- sex_Male: -0.25 contribution\n- Sex_Male: 1 contribution\n- a: b: 1 contribution"
    bodies = [
        make_body(f" \r\n{claims}\n- age_binary: 1. contribution ", "second"),
        make_body(
            "- z: 1 contribution\r\n- y: 2 contribution\n- y: 3 contribution\n- a: 0 contribution"
        ),
        make_body("- age_binary: 0.1 contribution\n" * 6),
        make_body("- age_binary: 0.1 contribution\n" * 5),
        make_body(" \n"),
        make_body(None),
        make_body(7),
        make_body(),
        make_body("cut off")[:-2],
        make_body("followed") + " by more",
        '{"choices": [{"text": "first"}, 3]}',
        '{"choices": {"text": "no list"}}',
        '{"Choices": [{"text": "wrong case"}]}',
        "[" + make_body("in a list") + "]",
        "{'choices': []}",
        "null",
        "<html>busy</html>",
        "",
        None,
    ]
    responses = [(200, text) for text in bodies * 3]
    responses += [(None, None), (400, bodies[0]), (399, bodies[0])]
    return [
        (i, i % 40 * 2, *response, START_TIME) for i, response in enumerate(responses)
    ]
