"""Compression-based text quality scoring, using zstandard dictionaries of good and bad text.

A text scores higher if the good dictionary compresses it better. The main feature is the difference
between its two compressed sizes, normalised by text size. Platt scaling on held-out texts converts
this to a probability. Highly repetitive text compresses almost completely under either dictionary,
leaving no measurable difference, so the compression ratio is included as a second feature.

Texts are compressed in small chunks and the sizes are summed. Without chunking, a long text would
soon act as its own dictionary, and only its beginning would contribute to the difference.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.batches import with_computed_columns
from evenhand.llm.calibration import fit_logistic_regression, sigmoid
from evenhand.llm.columns import literal_col, text_or_empty
from evenhand.llm.sampling import draw_labelled_sample

CHUNK_BYTES = 1024
# Smoothing: treat each text as having this many extra bytes that both dictionaries compress by
# half, so a difference of one or two bytes has little effect on the score of a very short text.
_DAMPING_BYTES = 64


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality model. Scoring always uses the full text.

    At most ``max_labels`` labels are joined to the corpus. The matching texts are sampled up to
    ``max_rows`` rows and ``max_bytes`` total bytes, with balanced classes where possible.
    """

    max_labels: int = 50_000
    max_rows: int = 4_500
    max_bytes: int = 24 * 2**20
    dictionary_bytes: int = 2**18
    level: int = 3


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, with logistic calibration coefficients."""

    dictionaries: tuple[bytes, bytes]
    level: int
    slopes: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        return sigmoid(self.evidence(texts) @ self.slopes + self.intercept)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's normalised compressed-size difference and compression ratio."""
        contents = texts.cast(pa.large_binary()).to_pylist()
        sizes = np.array([len(content) + _DAMPING_BYTES for content in contents])
        bad_sizes, good_sizes = (
            self._compressed_sizes(contents, d) for d in self.dictionaries
        )
        return np.column_stack(
            [
                (bad_sizes - good_sizes) / sizes,
                (good_sizes + _DAMPING_BYTES / 2) / sizes,
            ]
        )

    def _compressed_sizes(self, contents: list[bytes], dictionary: bytes) -> np.ndarray:
        compressor = zstandard.ZstdCompressor(
            level=self.level,
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
            write_dict_id=False,
        )
        compressed = (
            map(compressor.compress, _split_chunks(content)) for content in contents
        )
        return np.array([sum(map(len, chunks)) for chunks in compressed])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train both dictionaries on two thirds of a bounded sample, and calibrate on the rest.

    ``labels`` marks keys of ``docs`` as good (1) or bad (0). Other labels, null keys and unmatched
    keys are ignored. Null texts are treated as empty, and duplicates count once. If either class
    has too few texts to calibrate, every score falls back to the smoothed fraction of good labels,
    which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.select(
            literal_col(key).alias("id"), literal_col(label).cast("int").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("id"), "label")
        .limit(settings.max_labels)
    )
    texts = docs.select(literal_col(key).alias("id"), literal_col(text).alias("text"))
    sample = draw_labelled_sample(
        texts.join(F.broadcast(valid_labels), "id"),
        "text",
        "label",
        settings.max_rows,
        settings.max_bytes,
    )
    is_good = np.array(sample.classes, bool)[sample.labels]
    n_bad, n_good = np.bincount(
        np.array(sample.classes, int), sample.class_rows, minlength=2
    )
    dictionaries = tuple(
        _train_dictionary(
            sample.texts.filter(in_class & ~sample.calibrating).to_pylist(), settings
        )
        for in_class in (~is_good, is_good)
    )
    prior_log_odds = np.log1p(n_good) - np.log1p(n_bad)
    model = QualityModel(dictionaries, settings.level, np.zeros(2), prior_log_odds)
    targets = is_good[sample.calibrating]
    if targets.all() or not targets.any():
        return model

    raw_features = model.evidence(sample.texts.filter(sample.calibrating))
    means = raw_features.mean(axis=0)
    stds = raw_features.std(axis=0) + 1e-9
    features = np.column_stack([(raw_features - means) / stds, np.ones(len(targets))])
    coefs = fit_logistic_regression(
        features, targets, sample.calibration_weights(), penalty=0.1
    )
    slopes = coefs[:-1] / stds
    return replace(model, slopes=slopes, intercept=coefs[-1] - means @ slopes)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Null texts are scored as empty strings. Each row is scored independently on its full text, so
    identical texts get the same score, duplicate rows are preserved and empty input gives empty
    output. Existing columns pass through unless an output column replaces them.
    """
    scored = with_computed_columns(
        docs, text_or_empty(text), model.score, "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _split_chunks(content: bytes) -> list[bytes]:
    return [
        content[start : start + CHUNK_BYTES]
        for start in range(0, len(content), CHUNK_BYTES)
    ]


def _train_dictionary(contents: list[bytes], settings: QualitySettings) -> bytes:
    """Train a zstandard dictionary, falling back to the raw text if there is too little data."""
    chunks = [chunk for content in contents for chunk in _split_chunks(content)]
    try:
        return zstandard.train_dictionary(
            settings.dictionary_bytes, chunks, k=256, d=8, level=settings.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(b"\n" + content for content in contents)[
            : settings.dictionary_bytes
        ]
