"""Language identification using averaged subword embeddings (Joulin et al. 2016).

The character n-grams of each word are hashed into an embedding table. A text is represented by the
mean of its n-gram embeddings, which a linear softmax classifier maps to language probabilities.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from evenhand.llm.batches import value_sizes, with_computed_columns
from evenhand.llm.columns import text_or_empty
from evenhand.llm.sampling import LabelledSample, draw_labelled_sample
from evenhand.llm.words import WHITESPACE_RULE, Words, concat_with_spaces

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
MAX_EXCERPT_WORDS = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_BATCH = 2**14
_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings for the language classifier.

    ``max_rows`` and ``max_bytes`` limit the labelled sample; prediction always uses the full text.
    ``precision`` is the target fraction of accepted predictions that are correct.
    """

    max_rows: int = 6_000
    max_bytes: int = 12 * 2**20
    buckets: int = 2**17
    dimensions: int = 16
    steps: int = 1_500
    batch_size: int = 32
    learning_rate: float = 0.5
    precision: float = 0.99
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``familiar`` is 1 for subword buckets seen in training."""

    languages: list[str]
    embeddings: np.ndarray
    familiar: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0
    least_familiarity: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability and a rejection flag."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        words = Words.of(texts, WHITESPACE_RULE)
        logits, coverage = self.read(words)
        probabilities = _softmax(logits / self.temperature + self.log_priors)
        is_empty = words.lengths == 0
        scores = np.where(is_empty, 0.0, probabilities.max(axis=1))
        language_ids = np.where(
            is_empty, len(self.languages), probabilities.argmax(axis=1)
        )
        rejected = (
            is_empty | (scores < self.least_score) | (coverage < self.least_familiarity)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(language_ids),
            scores,
            rejected,
        )

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and coverage, the fraction of its subwords seen in training.

        Each distinct word is embedded only once.
        """
        buckets, offsets = subword_buckets(words.terms, len(self.embeddings))
        term_sums = np.column_stack(
            [
                _gather_segment_sums(self.embeddings, buckets, offsets),
                segment_sums(self.familiar[buckets], offsets),
                np.diff(offsets).astype(np.float32),
            ]
        )
        text_sums = _gather_segment_sums(
            term_sums.astype(np.float64), words.codes, words.offsets
        )
        means = text_sums[:, :-1] / np.maximum(text_sums[:, -1:], 1)
        return means[:, :-1] @ self.weights, means[:, -1]


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Train with SGD on a bounded sample, holding out a third of it for calibration.

    Rows with no language label or no letters are ignored, and duplicates count once. If no rows
    remain, the model has no languages and predicts every text as undetermined.
    """
    sample = draw_labelled_sample(
        labelled.filter(_has_letter(text)),
        text,
        language,
        settings.max_rows,
        settings.max_bytes,
    )
    if not len(sample.labels):
        return LanguageModel([], *np.zeros((4, 0)))
    words = Words.of(sample.texts, WHITESPACE_RULE)
    rng = np.random.default_rng(settings.seed)
    model = _train_sgd(sample, words, settings, rng)
    if not sample.calibrating.any():
        return model
    return _calibrate(model, sample, words, settings.precision, rng)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A prediction is rejected if its score is too low for the model's target precision, or if too few
    of the text's subwords were seen in training, as with an unseen language. Null texts and texts
    without letters get ``und``, score 0 and are rejected. Ties go to the language that sorts first.

    Each row is scored independently on its full text, so duplicate rows are preserved and empty
    input gives empty output. Existing columns pass through unless an output column replaces them.
    """
    valid_text = F.when(_has_letter(text), text_or_empty(text))
    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(docs, valid_text, model.predict, schema, _BATCH_BYTES)


def subword_buckets(terms: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets of lowercased, space-padded terms, with per-term offsets."""
    batches = (
        bounded_slices(value_sizes(terms), _ROWS_PER_BATCH)
        if len(terms)
        else [slice(0)]
    )
    buckets, sizes = zip(
        *(_hash_subwords(terms[batch], n_buckets) for batch in batches)
    )
    return np.concatenate(buckets), lengths_to_offsets(np.concatenate(sizes))


def _hash_subwords(terms: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    padded = (
        " "
        + concat_with_spaces(terms)[0].decode(errors="replace").lower()
        + " " * MAX_SUBWORD_LENGTH
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    space_positions = np.flatnonzero(code_points == ord(" "))[: len(terms) + 1]
    n_starts = space_positions[-1]
    remaining = np.repeat(
        space_positions[1:] + 1, np.diff(space_positions)
    ) - np.arange(n_starts)
    hashes = np.zeros(n_starts, np.uint64)
    buckets = np.empty((n_starts, MAX_SUBWORD_LENGTH), np.int32)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (hashes + code_points[offset : offset + n_starts]) * _GOLDEN_RATIO
        buckets[:, offset] = (hashes >> 32) * np.uint64(n_buckets) >> 32
    valid = np.arange(MAX_SUBWORD_LENGTH) < remaining[:, None]
    return buckets[valid], segment_sums(
        np.minimum(remaining, MAX_SUBWORD_LENGTH), space_positions
    )


def _train_sgd(
    sample: LabelledSample,
    words: Words,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> LanguageModel:
    """Train on class-balanced random excerpts with linear learning rate decay."""
    n_languages = len(sample.classes)
    buckets, term_offsets = subword_buckets(words.terms, settings.buckets)
    term_sizes = np.diff(term_offsets)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    seen_mask = np.zeros(settings.buckets, np.float32)
    weights = rng.normal(size=(settings.dimensions, n_languages)).astype(np.float32)

    train_ids = np.flatnonzero(~sample.calibrating)
    inv_freq = 1 / np.bincount(sample.labels[train_ids])[sample.labels[train_ids]]
    shape = (settings.steps, settings.batch_size)
    for step, text_ids in enumerate(
        rng.choice(train_ids, shape, p=inv_freq / inv_freq.sum())
    ):
        positions, offsets = _sample_excerpts(words, text_ids, rng)
        terms = words.codes[positions]
        sizes = term_sizes[terms]
        subwords = buckets[concat_ranges(term_offsets[terms], sizes)]
        bucket_ids, columns = np.unique(subwords, return_inverse=True)
        flat_ids = (
            np.repeat(segment_ids(np.diff(offsets)), sizes) * len(bucket_ids) + columns
        )
        freqs = np.bincount(flat_ids, minlength=len(text_ids) * len(bucket_ids)).astype(
            np.float32
        )
        freqs = freqs.reshape(len(text_ids), -1)
        freqs /= freqs.sum(axis=1, keepdims=True)

        hidden = freqs @ embeddings[bucket_ids]
        errors = _softmax(hidden @ weights)
        errors[np.arange(len(text_ids)), sample.labels[text_ids]] -= 1
        errors *= settings.learning_rate * (1 - step / settings.steps)
        embeddings[bucket_ids] -= freqs.T @ (errors @ weights.T)
        weights -= hidden.T @ errors
        seen_mask[bucket_ids] = 1
    log_priors = np.log(sample.class_rows / sample.class_rows.sum())
    return LanguageModel(
        list(map(str, sample.classes)), embeddings, seen_mask, weights, log_priors
    )


def _calibrate(
    model: LanguageModel,
    sample: LabelledSample,
    words: Words,
    target_precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Tune the temperature and both rejection thresholds on held-out texts.

    The score threshold uses full texts only, to match inference. The temperature and coverage
    threshold also use an excerpt of each text, since long texts alone may produce no errors to
    calibrate on.
    """
    text_ids = np.flatnonzero(sample.calibrating)
    excerpts = words.joined(*_sample_excerpts(words, text_ids, rng))
    examples = pa.concat_arrays([sample.texts.take(text_ids), excerpts])
    batches = bounded_slices(value_sizes(examples), _BATCH_BYTES)
    outputs = (
        model.read(Words.of(examples[batch], WHITESPACE_RULE)) for batch in batches
    )
    logits, coverage = map(np.concatenate, zip(*outputs))
    labels = np.tile(sample.labels[text_ids], 2)
    weights = np.tile(sample.calibration_weights(), 2)

    def log_loss(temperature: float) -> float:
        p_true = _softmax(logits / temperature + model.log_priors)[
            np.arange(len(labels)), labels
        ]
        return -weights @ np.log(p_true + 1e-12)

    temperature = min(np.geomspace(0.25, 8, 41), key=log_loss)
    probabilities = _softmax(logits / temperature + model.log_priors)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    score_order = np.argsort(-scores[: len(text_ids)], kind="stable")
    precisions = np.cumsum((weights * is_correct)[score_order]) / np.cumsum(
        weights[score_order]
    )
    n_accepted = np.flatnonzero(precisions >= target_precision).max(initial=-1) + 1
    max_rejected_score = np.append(scores[score_order], 0.0)[n_accepted]
    return replace(
        model,
        temperature=float(temperature),
        least_score=max(0.5, float(np.nextafter(max_rejected_score, 2))),
        least_familiarity=0.9 * float(np.quantile(coverage, 1 - target_precision)),
    )


def _sample_excerpts(
    words: Words, text_ids: np.ndarray, rng: np.random.Generator
) -> tuple:
    """Return word positions and offsets of one random excerpt per text, favouring short ones."""
    n_words = words.offsets[text_ids + 1] - words.offsets[text_ids]
    lengths = np.minimum(
        n_words, (MAX_EXCERPT_WORDS ** rng.random(len(text_ids))).astype(int) + 1
    )
    starts = words.offsets[text_ids] + rng.integers(n_words - lengths + 1)
    return concat_ranges(starts, lengths), lengths_to_offsets(lengths)


def _gather_segment_sums(
    table: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute ``segment_sums(table[rows], offsets)`` in float64, gathering rows in batches."""
    totals = np.zeros((len(offsets) - 1, table.shape[1]))
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch = table.take(rows[start : start + _ROWS_PER_BATCH], axis=0).astype(
            float, copy=False
        )
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, start + len(batch))
        totals[first:last] += segment_sums(
            batch, np.clip(offsets[first : last + 1] - start, 0, len(batch))
        )
    return totals


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _has_letter(text: str) -> Column:
    return text_or_empty(text).rlike(r"\p{L}")
