"""Tests for data profiling, cleaning, feature encoding and dataset splits."""

import math
from collections import Counter

import numpy as np
import pandas as pd
from pytest import approx

from evenhand import census
from evenhand.functions.features import ABOVE, EQUALS, SCALED
from evenhand.operators.cleaning import fill_missing, fit_fill_values, load_fill_values
from evenhand.operators.encoding import Encoding, TableEncoder, fit_catalog
from evenhand.operators.profiling import sample_rows, sketch_profile
from evenhand.operators.splits import assign_splits
from evenhand.plans import cleaning, features, profiles
from evenhand.sources.outputs import Outputs
from tests.comparing import assert_binomial, collect_by_key
from tests.odd_world import write_tables


def test_imputation_uses_smallest_mode_and_interpolated_median(spark, either_size):
    words = [*"bacbac", None]
    numbers = [1.0, 2.0, 3.0, 4.0, None, None, None]
    rows = [(word, number, None) for word, number in zip(words, numbers)]
    df = spark.createDataFrame(rows, "word string, number double, unknown string")
    fill_values = load_fill_values(fit_fill_values(df, ["word", "unknown"], ["number"]))
    assert fill_values == {"word": "a", "number": 2.5}
    missing_df = spark.createDataFrame([("?", float("nan"), None)], df.schema)
    assert fill_missing(missing_df, fill_values).first() == ("a", 2.5, None)


def test_cleaning_deduplicates_before_imputation(spark, tmp_path):
    base_record = {"age": 30.0, "sex": "Male", "income": ">50K", "fnlwgt": 1.0}
    variants = [{}, {"fnlwgt": 2.0}, {"sex": "?"}, {"sex": None}, {"income": ">50K."}]
    records = [
        base_record | variant | {"row_id": i} for i, variant in enumerate(variants)
    ]
    output_dir = str(tmp_path / "out")
    clean_df = cleaning.clean_census(
        spark, write_tables(tmp_path, census_records=records), output_dir
    )
    assert sorted(
        clean_df.select("row_id", "sex", "race", "income_class").collect()
    ) == [(row_id, "Male", None, 1) for row_id in (0, 2, 4)]
    fill_values = load_fill_values(Outputs(spark, output_dir).read("fill_values"))
    assert fill_values == {"age": 30, "sex": "Male", "income_class": 1}


def test_feature_encoding_round_trip(spark, either_size):
    rows = [
        (0, "b", 1.0, 0.1, 20.0, None),
        (1, "a", 2.0, 0.1, 30.0, None),
        (2, None, 3.0, 0.1, 40.0, None),
    ]
    df = spark.createDataFrame(
        rows, "id long, word string, x double, flat double, age double, no string"
    )
    encoding_specs = [
        ("word", EQUALS),
        ("no", EQUALS),
        ("x", SCALED),
        ("flat", SCALED),
        ("age", ABOVE, 30.0),
    ]
    encoder = TableEncoder.fit(df, [Encoding(*spec) for spec in encoding_specs])
    vectors_df = encoder.with_vector(df).select("id", "features")
    z = math.sqrt(1.5)
    assert dict(vectors_df.collect()) == {
        0: approx([0, 1, -z, 0, 0]),
        1: approx([1, 0, 0, 0, 0]),
        2: approx([0, 0, z, 0, 1]),
    }
    decoded_df = encoder.decode(vectors_df).select("id", "word", "x", "flat", "no")
    assert sorted(decoded_df.collect()) == [approx((*row[:4], None)) for row in rows]


def test_fit_catalog_ignores_missing_values(spark):
    rows = [
        ("?", 1.0),
        ("a", 2.0),
        ("a", 3.0),
        (None, 4.0),
        ("b", float("nan")),
        ("b", None),
    ]
    df = spark.createDataFrame(rows, "word string, x double").selectExpr("*", "x AS y")
    encodings = [
        Encoding("x", SCALED),
        Encoding("word", EQUALS, dropped="b"),
        Encoding("y", ABOVE),
    ]
    catalog_df = fit_catalog(df, encodings).orderBy("feature_no")
    assert catalog_df.select("feature", "center", "spread", "n_ones").collect() == [
        ("x", 2.5, approx(math.sqrt(1.25)), None),
        ("word_a", None, None, 2),
        ("y_binary", 2.5, None, 2),
    ]


def test_splits_have_exact_sizes_regardless_of_partitioning(spark, either_size):
    df = spark.range(103).selectExpr(
        "id", "CASE WHEN id < 75 THEN 0 WHEN id < 100 THEN 1 END AS y"
    )
    rows = assign_splits(df, "id", "y").collect()
    sizes = Counter((row.y, row.split) for row in rows)
    sizes_by_label = [
        [sizes[y, split] for split in ("train", "val", "test")] for y in (0, 1, None)
    ]
    assert sizes_by_label == [[45, 15, 15], [15, 5, 5], [1, 1, 1]]
    assert set(assign_splits(df.repartition(7), "id", "y").collect()) == set(rows)
    assert set(assign_splits(df, "id", "y", seed=1).collect()) != set(rows)


def test_census_splits_are_exact_and_uncorrelated_with_row_id(spark, medium_tables):
    stratified_pdf = features.stratified_split(spark, medium_tables).toPandas()
    groups = [features.random_split(spark, medium_tables).toPandas()]
    for pdf in groups + [stratum for _, stratum in stratified_pdf.groupby("label")]:
        n_test = math.ceil(len(pdf) / 5)
        sizes = pdf.split.value_counts()
        assert (sizes.test, sizes.val) == (n_test, math.ceil((len(pdf) - n_test) / 4))
        for subset in (pdf[pdf.row_id < pdf.row_id.median()], pdf[pdf.row_id % 2 == 0]):
            assert_binomial((subset.split == "test").sum(), len(subset), 0.2)


def test_row_count_hint_does_not_change_sample(spark):
    df = spark.range(20_000)
    sample = sample_rows(df, "id", 300).collect()
    assert sample_rows(df, "id", 300, out_of=20_000).collect() == sample


def test_approx_profile_is_within_error_bounds(spark, medium_tables):
    records_pdf = pd.read_parquet(f"{medium_tables}/census_records.parquet").replace(
        "?", np.nan
    )
    column_stats = collect_by_key(
        profiles.approx_census_profile(spark, medium_tables), "column_name"
    )
    assert set(column_stats) == set(census.FIELDS)
    for name, row in column_stats.items():
        values = records_pdf[name].dropna()
        assert row.n_present == len(values)
        assert row.n_distinct == approx(values.nunique(), rel=0.03)
        if name in census.NUMERIC_FIELDS:
            assert (values < row.median_value).mean() <= 0.502
            assert (values > row.median_value).mean() <= 0.502
        else:
            assert row.mode_value == values.mode()[0]


def test_sketch_profile_handles_unique_and_all_null_columns(spark):
    df = spark.range(50_000).selectExpr(
        "string(id) AS a", "string(NULL) AS b", "double(NULL) AS c"
    )
    column_stats = collect_by_key(sketch_profile(df, df.columns), "column_name")
    assert int(column_stats["a"].mode_value) in range(50_000)
    assert column_stats["b"][1:] == column_stats["c"][1:] == (0, 0, None, None)
