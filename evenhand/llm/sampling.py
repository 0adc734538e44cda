"""Size-limited stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.columns import literal_col, text_or_empty
from evenhand.runtime import collect_at_most, materialize, create_small_dataframe

CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts, with labels encoded as indices into the sorted ``classes``.

    ``class_rows`` holds the class counts for the full table. ``calibrating`` marks every third text
    of each class; these are held out from training and used to calibrate the scores.
    """

    classes: list
    class_rows: np.ndarray
    texts: pa.Array
    labels: np.ndarray
    calibrating: np.ndarray

    def calibration_weights(self) -> np.ndarray:
        """Return calibration weights (mean about 1) that restore the table's class distribution."""
        labels = self.labels[self.calibrating]
        class_priors = self.class_rows[labels] / max(self.class_rows.sum(), 1)
        return class_priors * len(labels) / np.bincount(labels)[labels]


def draw_labelled_sample(
    df: DataFrame, text_col: str, label_col: str, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Draw a class-balanced sample of up to ``max_rows`` distinct texts and ``max_bytes`` in total.

    Rows with a null label and texts that exceed the remaining byte budget are skipped. Sampling
    hashes the text and label, so it is independent of ids and partitioning, and duplicates count
    once.
    """
    spark = df.sparkSession
    labelled_df = (
        df.select(
            text_or_empty(text_col).cast("binary").alias("text"),
            literal_col(label_col).alias("label"),
        )
        .filter(F.isnotnull("label"))
        .withColumn("draw", F.xxhash64("text", "label"))
    )
    candidates = materialize(
        labelled_df.select("draw", "label", F.length("text").alias("size")).distinct()
    )
    class_sizes = candidates.groupBy("label").agg(F.count("*").alias("n"))
    classes = sorted(collect_at_most(class_sizes, max_rows, "classes"))
    # Scale the hash by class size so that classes are evenly represented in the top rows.
    top_candidates = (
        candidates.join(
            F.broadcast(create_small_dataframe(spark, classes, class_sizes.schema)),
            "label",
        )
        .orderBy(F.abs(F.col("draw").cast("double")) * F.col("n"), "draw")
        .limit(max_rows)
    )
    selected_hashes, remaining_bytes = [], max_bytes
    for candidate in top_candidates.collect():
        if candidate.size <= remaining_bytes:
            selected_hashes.append((candidate.draw,))
            remaining_bytes -= candidate.size
    sample_df = labelled_df.join(
        F.broadcast(create_small_dataframe(spark, selected_hashes, "draw bigint")),
        "draw",
    )
    sample_rows = sorted(sample_df.select("label", "draw", "text").distinct().collect())

    label_to_index = {row.label: index for index, row in enumerate(classes)}
    labels = np.array([label_to_index[row.label] for row in sample_rows], np.int64)
    rank_in_class = np.arange(len(labels)) - np.searchsorted(labels, labels)
    return LabelledSample(
        classes=list(label_to_index),
        class_rows=np.array([row.n for row in classes], np.int64),
        texts=pa.array([row.text for row in sample_rows], pa.large_binary()),
        labels=labels,
        calibrating=rank_in_class % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1,
    )
