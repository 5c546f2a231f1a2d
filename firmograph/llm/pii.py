"""PII detection with weak supervision, requiring no hand-labelled spans.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts each vote pattern
across the corpus, and expectation-maximisation estimates each labeler's reliability from their
agreement. The resulting soft labels train a span classifier, which also uses shape and context
features and therefore generalises to spans on which every labeler abstains.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.llm.pii_labelers import (
    BASE_KINDS,
    LABELERS,
    Candidate,
    vote_bitmask,
    find_candidate_spans,
)
from firmograph.llm.rows import sample_per_label, unpack_rows
from firmograph.llm.texts import apply_text_udf
from firmograph.sources.scratch import materialize, scratch_scope

_NUM_FEATURES = 1 << 18
_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"

# The prior treats each labeler as correct in 40 of 50 votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 50
_NO_VOTE_PROBABILITY = 0.1


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler reliabilities and span classifier weights."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return the base spans and the spans the classifier accepts, sorted by start offset."""
        return [
            (span.kind, span.start, span.end)
            for span in find_candidate_spans(text)
            if span.kind in BASE_KINDS
            or self.weights[_extract_features(span)].sum() > 0
        ]


def _extract_features(span: Candidate) -> list[int]:
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", span.value))
    kind_features = [
        f"shape {shape}",
        *(f"word {word}" for word in dict.fromkeys(span.words)),
        *(f"before {word}" for word in span.before),
        *(f"after {word}" for word in span.after),
    ]
    votes = (labeler.name for labeler in LABELERS if labeler.applies(span))
    feature_names = (*(f"{span.kind} {feature}" for feature in kind_features), *votes)
    return [zlib.crc32(feature.encode()) % _NUM_FEATURES for feature in feature_names]


def _decode_votes(bitmasks: np.ndarray) -> np.ndarray:
    has_voted = (bitmasks[:, None] >> np.arange(len(LABELERS))) & 1
    return has_voted * [labeler.vote for labeler in LABELERS]


def _compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    odds = np.exp(votes @ np.log(reliabilities / (1 - reliabilities)))
    return np.where(votes.any(axis=1), odds / (1 + odds), _NO_VOTE_PROBABILITY)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, steps: int = 200
) -> np.ndarray:
    """Estimate labeler reliabilities from rows of votes (1, -1 or 0) weighted by ``counts``.

    Assumes that labelers make independent errors (Dawid and Skene, 1979) and are better than
    chance. Rows with a single vote are ignored because they carry no evidence of agreement.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    totals = counts @ np.abs(votes) + _PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(steps):
        soft_labels = _compute_soft_labels(votes, reliabilities)[:, None]
        correct = counts @ ((votes > 0) * soft_labels + (votes < 0) * (1 - soft_labels))
        reliabilities = np.clip(
            (correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / totals, 0.55, 0.99
        )
    return reliabilities


def _train_classifier(
    features: pa.ListArray, labels: np.ndarray, steps: int = 300
) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels using full-batch AdaGrad."""
    rows = features.value_parent_indices().to_numpy()
    feature_ids, columns = np.unique(features.flatten().to_numpy(), return_inverse=True)
    coefs = np.zeros(len(feature_ids))
    squared_grad_sum = np.ones(len(feature_ids))
    for _ in range(steps):
        predicted = (
            1 + np.tanh(np.bincount(rows, coefs[columns], len(labels)) / 2)
        ) / 2
        gradient = (
            np.bincount(columns, (predicted - labels)[rows], len(feature_ids)) + coefs
        )
        squared_grad_sum += gradient**2
        coefs -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    weights = np.zeros(_NUM_FEATURES, np.float32)
    weights[feature_ids] = coefs
    return weights


@scratch_scope()
def fit_pii_model(docs: DataFrame, per_ballot: int = 2000) -> PiiModel:
    """Fit a PII model on the unlabelled ``text`` column.

    Reliabilities are estimated from the votes on all candidates. The classifier is trained on at
    most ``per_ballot`` distinct candidates per vote pattern. If the corpus has no candidates, the
    model detects only base spans.
    """

    def build_examples(texts: list[str]) -> pa.Array:
        batch = [
            [
                (vote_bitmask(span), _extract_features(span))
                for span in find_candidate_spans(text)
            ]
            for text in texts
        ]
        example_type = pa.struct(
            [("label", pa.int32()), ("features", pa.list_(pa.int32()))]
        )
        return pa.array(batch, pa.list_(example_type))

    votes = apply_text_udf(
        build_examples, "array<struct<label:int,features:array<int>>>"
    )
    examples = materialize(
        docs.select(votes.alias("voted")).selectExpr("inline(voted)"), "votes"
    )
    pattern_counts = examples.groupBy("label").count().toArrow().sort_by("label")
    reliabilities = estimate_reliabilities(
        _decode_votes(pattern_counts["label"].to_numpy()),
        pattern_counts["count"].to_numpy(),
    )

    sample = sample_per_label(examples.distinct(), per_ballot).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    soft_labels = _compute_soft_labels(
        _decode_votes(sample["label"].to_numpy()), reliabilities
    )
    weights = _train_classifier(sample["features"].combine_chunks(), soft_labels)
    names = (labeler.name for labeler in LABELERS)
    return PiiModel(dict(zip(names, reliabilities.tolist())), weights)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Scan each text in full and add a ``pii`` column of (``kind``, ``start``, ``end``) spans.

    Offsets are zero-based code points with an exclusive end. ``BASE_KINDS`` spans are detected by
    pattern alone and may overlap if their kinds differ. The classifier adds names, addresses,
    accounts, social security numbers, birth dates, national phone numbers (``tel``) and obfuscated
    email addresses (``mailbox``), which never overlap another span. Spans are sorted by start,
    then in ``BASE_KINDS`` order. Null and empty texts have no spans. All rows are preserved,
    including duplicates, as are all columns except an existing ``pii``, which is replaced.
    """

    def detect(texts: list[str]) -> pa.Array:
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        )
        return pa.array([model.spans(text) for text in texts], pa.list_(span_type))

    with_spans = docs.select(
        F.struct("*").alias("row"), apply_text_udf(detect, _SPANS_TYPE).alias("spans")
    )
    return unpack_rows(with_spans, pii="spans")


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each ``find_pii`` span with its kind, such as ``<EMAIL>``. Null texts stay null."""

    def redact(text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in model.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    redacted = apply_text_udf(
        lambda texts: pa.array(map(redact, texts), pa.string()), "string"
    )
    redacted_docs = docs.select(F.struct("*").alias("row"), redacted.alias("clean"))
    return unpack_rows(redacted_docs, text="IF(row.text IS NULL, NULL, clean)")
