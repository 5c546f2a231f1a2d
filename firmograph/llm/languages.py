"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one voting. Every pairwise classifier is a linear SVM trained on only its
two classes, so it can focus on the few n-grams that distinguish closely related languages. The
features are hashed character n-grams of length 1 to 4, taken from every word in the text.
"""

import itertools
import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.functions.sql import map_lookup, is_in
from firmograph.llm.rows import sample_per_label, unpack_rows
from firmograph.llm.texts import encode_characters, apply_text_udf, iter_text_batches
from firmograph.session import get_shuffle_partitions
from firmograph.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "as bn gu hi mr ne or pa sd si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
}

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_MODEL_BYTES = 256 << 20
_EXCERPT_WORDS = (1, 2, 3, 5, 8, 13)


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, sorted by text index."""

    texts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class ClassPair(NamedTuple):
    """A pair of languages within ``family``, or a pair of families if ``family`` is None."""

    family: str | None
    one: str
    other: str


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family, and per-pair weights giving the log-odds of class ``one``."""

    families: dict[str, list[str]]
    weights: dict[ClassPair, np.ndarray]

    def _round(
        self, family: str | None, features: SparseFeatures, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class and that class's lowest pairwise probability."""
        classes = list(self.families) if family is None else self.families[family]
        votes = np.zeros((len(classes), num_texts))
        min_probs = np.ones((len(classes), num_texts))
        for i, j in itertools.combinations(range(len(classes)), 2):
            weights = self.weights[ClassPair(family, classes[i], classes[j])]
            log_odds = np.bincount(
                features.texts, weights[features.columns] * features.values, num_texts
            )
            probs = (1 + np.tanh(log_odds / 2)) / 2
            votes[[i, j]] += log_odds >= 0, log_odds < 0
            min_probs[[i, j]] = np.minimum(min_probs[[i, j]], [probs, 1 - probs])
        best_indices = (votes + min_probs / 2).argmax(axis=0)
        return (
            np.array(classes, object)[best_indices],
            min_probs[best_indices, np.arange(num_texts)],
        )

    def predict(self, texts: list[str]) -> pa.StructArray:
        """Predict the ``language`` and ``score`` of each text in a batch."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            families, family_probs = self._round(None, features, len(texts))
            for family in set(families[has_letter]):
                in_family = has_letter & (families == family)
                family_features = SparseFeatures(
                    *(values[in_family[features.texts]] for values in features)
                )
                predictions, language_probs = self._round(
                    family, family_features, len(texts)
                )
                languages[in_family] = predictions[in_family]
                scores[in_family] = (family_probs * language_probs)[in_family]
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["language", "score"])


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _extract_features(texts: list[str]) -> SparseFeatures:
    """Compute the square roots of relative n-gram frequencies, giving each text unit L2 norm."""
    codes, bounds = encode_characters(texts, _normalize_char)
    positions = np.flatnonzero(codes != 0)
    letter_counts = np.diff(np.searchsorted(positions, bounds))
    text_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, letter_counts
    )

    # Build n-grams incrementally: start at each letter, then add offsets -1, +1 and +2.
    next_codes = codes[positions + 1]
    ngram_steps = (
        codes[positions],
        codes[positions - 1],
        next_codes,
        codes[positions + 2] * (next_codes != 0),
    )
    keys = np.empty((len(ngram_steps), len(positions)), np.uint32)
    hashes = np.zeros(len(positions), np.uint32)
    for step, step_codes in enumerate(ngram_steps):
        hashes = ((hashes ^ (hashes >> 15)) + step_codes + 1) * 0x9E3779B1
        keys[step] = text_bits | (hashes >> (32 - _FEATURE_BITS))
    keys, counts = np.unique(keys, return_counts=True)
    rows = (keys >> _FEATURE_BITS).astype(np.intp)
    columns = (keys % _NUM_FEATURES).astype(np.intp)
    return SparseFeatures(
        rows, columns, np.sqrt(counts / (len(ngram_steps) * letter_counts[rows]))
    )


def _build_training_examples(
    texts: pa.ChunkedArray, rng: np.random.Generator
) -> list[tuple]:
    """Featurize each text, augmenting with random excerpts to improve accuracy on short inputs."""
    examples = []
    for batch in iter_text_batches(texts):
        excerpts = [
            " ".join(words[start : start + size])
            for words in map(str.split, batch)
            for size, start in zip(
                _EXCERPT_WORDS,
                rng.integers(max(len(words), 1), size=len(_EXCERPT_WORDS)),
            )
        ]
        rows, columns, values = _extract_features(batch + excerpts)
        split_indices = np.flatnonzero(np.diff(rows)) + 1
        downcast_arrays = columns.astype(np.uint16), values.astype(np.float32)
        examples += zip(*(np.split(array, split_indices) for array in downcast_arrays))
    return examples


def _train_pairwise_svm(sample: pa.Table, cost: float, epochs: int) -> np.ndarray:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Uses balanced class weights. The fitted weights are scaled so that margins approximate log-odds.
    """
    rng = np.random.default_rng(0)
    sorted_sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    is_positive = sorted_sample["is_one"].to_numpy()
    positives, negatives = (
        _build_training_examples(sorted_sample["text"].filter(mask), rng)
        for mask in (is_positive, ~is_positive)
    )
    examples = positives + negatives
    sizes = np.array([len(positives), len(negatives)])
    labels = np.repeat([1.0, -1.0], sizes)
    sample_weights = np.repeat(sizes.mean() / sizes, sizes)

    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(examples))
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            columns, values = examples[i]
            margin_violation = 1 - labels[i] * (weights.take(columns) @ values)
            new_dual = min(
                max(duals[i] + margin_violation, 0), cost * sample_weights[i]
            )
            if new_dual != duals[i]:
                weights[columns] += (new_dual - duals[i]) * labels[i] * values
                duals[i] = new_dual

    margins = labels * [weights.take(columns) @ values for columns, values in examples]
    scale = min(
        np.geomspace(1, 8, 16),
        key=lambda s: sample_weights @ np.logaddexp(0, -s * margins),
    )
    return (scale * weights).astype(np.float32)


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, str]
) -> dict[str, list[str]]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(languages):
        code = re.split("[-_]", language.lower())[0]
        languages_by_family.setdefault(family_by_code.get(code, code), []).append(
            language
        )
    return languages_by_family


@scratch_scope()
def fit_languages(
    docs: DataFrame,
    per_language: int = 2000,
    families: Mapping[str, str] = FAMILIES,
    cost: float = 1.0,
    epochs: int = 6,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Each pairwise classifier is trained in its own task, on at most ``per_language`` distinct full
    texts per class. Variants such as ``pt-BR`` belong to the family of their base language. The
    model is broadcast, so models over 256 MiB (about a thousand classifiers) are rejected.
    """
    labeled_docs = docs.filter(r"text RLIKE '\\p{L}'").selectExpr(
        "string(lang) AS label", "text"
    )
    sample = materialize(
        sample_per_label(labeled_docs, per_language), "language-sample"
    )
    languages = [row.label for row in sample.select("label").distinct().collect()]
    languages_by_family = _group_by_family(languages, families)
    class_pairs = [
        ClassPair(family, *labels)
        for family, classes in [
            (None, list(languages_by_family)),
            *languages_by_family.items(),
        ]
        for labels in itertools.combinations(classes, 2)
    ]
    if not class_pairs:
        return LanguageModel(languages_by_family, {})
    if len(class_pairs) * _NUM_FEATURES * 4 > _MAX_MODEL_BYTES:
        raise ValueError(
            f"{len(class_pairs)} duels are too many; group more languages into families"
        )

    assignments: dict[str, list[str]] = {}
    for pair_index, pair in enumerate(class_pairs):
        for label in (pair.one, pair.other):
            class_languages = (
                languages_by_family[label] if pair.family is None else [label]
            )
            quota = max(1, per_language // len(class_languages))
            for language in class_languages:
                assignments.setdefault(language, []).append(
                    f"({pair_index}, {label == pair.one}, {quota})"
                )
    assignments_expr = map_lookup(
        "label",
        {lang: f"array({', '.join(structs)})" for lang, structs in assignments.items()},
    )
    training_rows = sample.selectExpr(
        "*", f"inline({assignments_expr}) AS (duel, is_one, quota)"
    )
    training_rows = training_rows.filter("draw <= quota").repartition(
        get_shuffle_partitions(docs.sparkSession), "duel"
    )

    def train(examples: pa.Table) -> pa.Table:
        weights = _train_pairwise_svm(examples, cost, epochs)
        return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})

    weight_rows = (
        training_rows.groupBy("duel")
        .applyInArrow(train, "duel int, weights binary")
        .collect()
    )
    weights = {
        class_pairs[row.duel]: np.frombuffer(row.weights, np.float32)
        for row in weight_rows
    }
    return LanguageModel(languages_by_family, weights)


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    prediction = apply_text_udf(model.predict, "language string, score double")
    return docs.select(F.struct("*").alias("row"), prediction.alias("guess"))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full text.

    Text that is null or has no letters is labeled ``und`` with score 0, as is all text if the
    model has no trained languages. Ties go to the language that sorts first. All rows are
    preserved, including duplicates, as are all columns not overwritten by an output column.
    """
    return unpack_rows(
        _with_prediction(docs, model), lang_pred="guess.language", score="guess.score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. If the model has no trained languages, only rows whose text has no
    letters are dropped.
    """
    if not model.families:
        return docs.filter(r"text RLIKE '\\p{L}'")
    allowed_languages = (
        itertools.chain(*model.families.values()) if languages is None else languages
    )
    predicate = (
        f"{is_in('guess.language', allowed_languages)} AND guess.score >= {min_score}"
    )
    return unpack_rows(_with_prediction(docs, model).filter(predicate))
