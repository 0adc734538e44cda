"""Feature encoding and dataset splits for the census."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand import census
from evenhand.functions.features import ABOVE, EQUALS, SCALED, UNSCALED
from evenhand.operators.encoding import (
    Encoding,
    TableEncoder,
    apply_catalogs,
    fit_catalog,
)
from evenhand.operators.splits import (
    assign_splits,
    balanced_weight,
    class_distribution,
    class_sizes,
)
from evenhand.plans.cleaning import (
    BANDED_ATTRIBUTES,
    BANDED_CATEGORIES,
    BANDED_NUMBERS,
    CleanCensus,
    bin_complete_records,
)
from evenhand.runtime import run_concurrently, create_small_dataframe, spread
from evenhand.sources.outputs import Outputs
from evenhand.sources.tables import read_table

# The reference level is implied by the others, so it is dropped from the one-hot encoding.
DROPPED_LEVELS = {"sex": "Female"}

BANDED_ENCODINGS = (
    *(Encoding(name, EQUALS) for name in BANDED_CATEGORIES),
    *(Encoding(name, UNSCALED) for name in BANDED_NUMBERS),
)


def build_census_encodings(
    median_age: float | None, drop_levels: bool = True
) -> list[Encoding]:
    """Define four standardized features, one-hot categories and an above-median age flag."""
    dropped_levels = DROPPED_LEVELS if drop_levels else {}
    return [
        *(Encoding(name, SCALED) for name in census.SCALED_ATTRIBUTES),
        *(
            Encoding(name, EQUALS, dropped=dropped_levels.get(name))
            for name in census.TEXT_ATTRIBUTES
        ),
        Encoding("age", ABOVE, cutoff=median_age),
    ]


def feature_catalog(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the cleaned census catalog: names, scaling statistics and vocabularies."""
    clean = CleanCensus.read(spark, tables_dir)
    catalog = fit_catalog(clean.rows, build_census_encodings(clean.median_age))
    return Outputs(spark, output_dir).write("feature_catalog", catalog)


def encode_features(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the cleaned records in sparse form and write the catalog mapping indices to names."""
    clean = CleanCensus.read(spark, tables_dir)
    encoder = TableEncoder.fit(clean.rows, build_census_encodings(clean.median_age))
    Outputs(spark, output_dir).write("feature_catalog", encoder.catalog)
    return encoder.with_ones(clean.rows).select(
        "row_id",
        *(encoder.number(name).alias(f"{name}_z") for name in census.SCALED_ATTRIBUTES),
        "ones",
        encoder.number("age").cast("int").alias("age_binary"),
        F.lit(encoder.n_features).alias("n_features"),
        "income_class",
    )


def prepare_training_table(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table, partitioned by split, and its fitted preprocessing artifacts."""
    outputs = Outputs(spark, output_dir)
    clean = CleanCensus.read(spark, tables_dir, outputs)

    def fit_encoder() -> TableEncoder:
        encoder = TableEncoder.fit(clean.rows, build_census_encodings(clean.median_age))
        outputs.write("feature_catalog", encoder.catalog)
        return encoder

    def assign_splits_and_weights() -> DataFrame:
        split_df = assign_splits(clean.rows, "row_id", "income_class")
        class_counts = class_sizes(split_df.filter("split = 'train'"), "income_class")
        return split_df.withColumn(
            "class_weight", balanced_weight("income_class", class_counts)
        )

    encoder, weighted_df = run_concurrently(
        spark, fit_encoder, assign_splits_and_weights
    )
    # The writer needs rows sorted by split, and sorting is much cheaper before adding vectors.
    vectors = encoder.with_vector(weighted_df.sortWithinPartitions("split"))
    training_df = vectors.select(
        "row_id", "income_class", "split", "class_weight", "features"
    )
    return outputs.write("training_table", training_df, partition_by=["split"])


def apply_stored_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode raw records with each stored encoder and list the columns with unseen categories."""
    records = spread(read_table(spark, tables_dir, "census_records"))
    catalogs = read_table(spark, tables_dir, "model_features")
    return apply_catalogs(
        records, catalogs, census.TEXT_ATTRIBUTES, DROPPED_LEVELS
    ).selectExpr(
        "model_id",
        "row_id",
        "features.feature_no AS feature_nos",
        "features.value AS feature_values",
        "unseen_columns",
    )


def encode_decode_binned_table(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the labelled, binned records as vectors, then decode them back into columns."""
    binned_df = bin_complete_records(spark, tables_dir).filter("label IS NOT NULL")
    encoder = TableEncoder.fit(
        binned_df, [*BANDED_ENCODINGS, Encoding("label", UNSCALED)]
    )
    class_names = enumerate((census.LOW_INCOME, census.HIGH_INCOME))
    Outputs(spark, output_dir).write_all(
        feature_catalog=encoder.catalog,
        class_names=create_small_dataframe(
            spark, class_names, "label int, class_name string"
        ),
    )
    vectors = encoder.with_vector(spread(binned_df), "encoded").select(
        "row_id", "encoded"
    )
    integer_casts = {name: F.expr(f"bigint({name})") for name in BANDED_NUMBERS}
    integer_casts["label"] = F.expr("int(label)")
    decoded = encoder.decode(vectors, "encoded").withColumns(integer_casts)
    return decoded.select("row_id", "encoded", *BANDED_ATTRIBUTES, "label")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the labelled records 60/20/20, with exact counts in each class."""
    records = read_table(spark, tables_dir, "census_records")
    labels = records.select("row_id", census.income_label().alias("label"))
    return assign_splits(labels.filter("label IS NOT NULL"), "row_id", "label")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split all records 60/20/20, with exact sizes and no stratification."""
    return assign_splits(
        read_table(spark, tables_dir, "census_records").select("row_id"), "row_id"
    )


def split_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the size and class distribution of each stratified split."""
    return class_distribution(stratified_split(spark, tables_dir))
