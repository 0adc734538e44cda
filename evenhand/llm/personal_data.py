"""PII detection and redaction using weak supervision (Ratner et al. 2016), without Python UDFs.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
Spark counts the distinct vote patterns across the corpus; their number is bounded regardless of
corpus size. Expectation-maximisation estimates each labeler's reliability from those counts, and
the resulting soft labels train a logistic span classifier, which runs as a column expression. Text
is never shuffled.
"""

from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.array_functions import let, prefix_scan
from evenhand.llm.calibration import fit_logistic_regression
from evenhand.llm.columns import literal_col, text_or_empty
from evenhand.llm.label_model import aggregate_votes
from evenhand.llm.recognizers import (
    KINDS,
    RECOGNIZERS,
    follows_cue,
    candidate_features,
    labeler_votes,
)

CONTEXT_CHARACTERS = 32
# The soft label of a candidate on which every labeler abstains.
ABSTAIN_PRIOR = 0.25


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model over a candidate's votes and features, with one intercept per recognizer."""

    reliabilities: dict[str, float]
    intercepts: list[float]
    weights: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        features = labeler_votes(candidate) | candidate_features(candidate)
        terms = (features[name] * weight for name, weight in self.weights.items())
        return 1 / (
            1 + F.exp(-sum(terms, F.lit(self.intercepts)[candidate.recognizer]))
        )


def fit_span_classifier(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Fit a span classifier on labeler votes for all candidates; no ground truth is needed.

    Candidates on which all labelers abstain are treated as unlikely to be PII. As a prior, each
    recognizer gets pseudo-counts for the all-abstain pattern and for every single-vote pattern, so
    even an empty DataFrame produces a model.
    """
    candidate = F.col("candidate")
    vote_cols = labeler_votes(candidate)
    feature_cols = candidate_features(candidate)
    patterns = (
        docs.select(F.explode(_candidates(text_or_empty(text))).alias("candidate"))
        .select(
            candidate.recognizer,
            *(c.alias(name) for name, c in (vote_cols | feature_cols).items())
        )
        .toDF("recognizer", *vote_cols, *feature_cols)
    )
    pattern_counts = sorted(patterns.groupBy(*patterns.columns).count().collect())
    table = np.vstack(
        [_prior_patterns(len(vote_cols), len(feature_cols)), *pattern_counts]
    )
    recognizer_ids = table[:, 0]
    features = table[:, 1:-1]
    counts = table[:, -1]

    votes = features[:, : len(vote_cols)]
    reliabilities, probabilities = aggregate_votes(votes, counts)
    design_matrix = np.column_stack(
        [np.eye(len(RECOGNIZERS))[recognizer_ids], features]
    )
    soft_labels = np.where(votes.any(axis=1), probabilities, ABSTAIN_PRIOR)
    coefs = fit_logistic_regression(
        design_matrix, soft_labels, counts, penalty=1.0
    ).tolist()
    return SpanClassifier(
        reliabilities=dict(zip(vote_cols, reliabilities.tolist())),
        intercepts=coefs[: len(RECOGNIZERS)],
        weights=dict(zip(vote_cols | feature_cols, coefs[len(RECOGNIZERS) :])),
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    text: str = "text",
    threshold: float = 0.6,
) -> DataFrame:
    """Add ``spans``: structs of ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by kind, in
    ``KINDS`` order, and then by start. Base spans (strictly valid email addresses, IP addresses,
    card numbers and phone numbers) are always kept, even if they overlap. The classifier adds
    candidates that reach ``threshold``, unless they are contained in another span. For identical
    ranges, the kind listed first takes precedence.

    A null or empty text has no spans. Each row is scanned independently on its full text, so
    duplicate rows are preserved and empty input gives empty output. Existing columns pass through,
    except ``spans``, which is replaced.
    """

    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            candidate.start.alias("start"),
            (-candidate.end).alias("longest_first"),
            (~candidate.base).alias("added"),
            F.lit([KINDS.index(r.kind) for r in RECOGNIZERS])[
                candidate.recognizer
            ].alias("kind"),
            candidate.end.alias("end"),
            classifier.probability(candidate).alias("probability"),
        )

    def drop_nested(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: ~span.added | (span.end > max_ends[i])
            ),
        )

    def to_output_span(span: Column) -> Column:
        fields = (span.kind, span.start, span.end, ~span.added, span.probability)
        names = ("kind", "start", "end", "base", "probability")
        return F.struct(*(field.alias(name) for field, name in zip(fields, names)))

    accepted = F.filter(
        F.transform(_candidates(text_or_empty(text)), score_candidate),
        lambda span: ~span.added | (span.probability >= threshold),
    )
    by_kind = F.sort_array(
        F.transform(let(F.sort_array(accepted), drop_nested), to_output_span)
    )
    kind_names = F.lit(list(KINDS))
    return docs.withColumn(
        "spans",
        F.transform(
            by_kind, lambda span: span.withField("kind", kind_names[span.kind])
        ),
    )


def redact(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace each span in ``text`` with a mask naming its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's mask. Texts without spans, including null
    texts, are left unchanged.
    """

    def mask_spans(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def mask_segment(span: Column, i: Column) -> Column:
            mask = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), mask),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, mask_segment), ""), suffix
        )

    spans_col = literal_col(spans)
    by_start = F.sort_array(
        F.transform(
            spans_col,
            lambda s: F.struct(*(s[f].alias(f) for f in ("start", "end", "kind"))),
        )
    )
    # Slicing an array takes constant time per character, whereas substring rescans the text.
    masked = let(
        by_start,
        lambda sorted_spans: let(
            _running_max_end(sorted_spans),
            lambda max_ends: let(
                F.split(literal_col(text), ""),
                lambda c: mask_spans(sorted_spans, max_ends, c),
            ),
        ),
    )
    return docs.withColumn(
        text, F.when(F.size(spans_col) > 0, masked).otherwise(literal_col(text))
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum.

    ``spans`` must be sorted by start offset.
    """
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _candidates(text: Column) -> Column:
    """Return the matches of all recognizers in a text, with the fields the labelers need."""
    prechecks = F.struct(
        text.rlike("[0-9]").alias("digit"), text.contains("@").alias("at_sign")
    )

    def run_recognizer(index: int, flags: Column) -> Column:
        recognizer = RECOGNIZERS[index]
        candidates = let(
            F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
            lambda matches: F.when(
                F.size(matches) > 0,
                let(
                    F.split(text, recognizer.pattern),
                    lambda gaps: _locate_candidates(index, matches, gaps),
                ),
            ),
        )
        return (
            F.when(flags[recognizer.needs], candidates)
            if recognizer.needs
            else candidates
        )

    indices = range(len(RECOGNIZERS))
    by_recognizer = let(
        prechecks, lambda flags: F.array([run_recognizer(i, flags) for i in indices])
    )
    return F.flatten(F.array_compact(by_recognizer))


def _locate_candidates(recognizer_id: int, matches: Column, gaps: Column) -> Column:
    """Build candidate structs, deriving offsets from the lengths of matches and their gaps."""
    recognizer = RECOGNIZERS[recognizer_id]
    null_flag = F.lit(None).cast("boolean")

    def build_candidate(end: Column, i: Column) -> Column:
        value = matches[i]
        left_context = F.right(gaps[i], F.lit(CONTEXT_CHARACTERS))
        fields = {
            "recognizer": F.lit(recognizer_id),
            "start": end - F.length(value),
            "end": end,
            "value": value,
            "before": left_context,
            "after": F.left(gaps[i + 1], F.lit(2)),
            "base": recognizer.base(value) if recognizer.base else F.lit(False),
            "well_formed": (
                recognizer.well_formed(value) if recognizer.well_formed else null_flag
            ),
            "listed": (
                value.rlike(recognizer.listed) if recognizer.listed else null_flag
            ),
            "cued": follows_cue(left_context, recognizer.cues),
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    segment_lengths = F.transform(
        matches, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(prefix_scan(segment_lengths, add), build_candidate)


def _prior_patterns(n_labelers: int, n_features: int) -> np.ndarray:
    """Build pseudo-count rows of (recognizer, votes, features, count).

    Each single-vote pattern has a count of 1, and the all-abstain pattern has ``n_labelers``.
    """
    one_hot = np.eye(n_labelers, n_labelers + n_features, dtype=np.int64)
    patterns = [
        *((row, 1) for row in (*one_hot, *-one_hot)),
        (0 * one_hot[0], n_labelers),
    ]
    return np.array(
        [[r, *row, n] for r in range(len(RECOGNIZERS)) for row, n in patterns]
    )
