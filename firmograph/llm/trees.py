"""Tree ensembles trained with MLlib on a bounded sample and compiled to Spark SQL for inference."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from firmograph.llm.rows import sample_per_label
from firmograph.sources.scratch import materialize, scratch_scope

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class TreeEnsemble:
    """A SQL formula for the positive-class probability, over an array ``x`` of ``features``."""

    features: tuple[str, ...]
    formula: str

    def chance(self, features: Mapping[str, str]) -> str:
        """Return SQL for the positive-class probability, evaluating each feature only once."""
        vector = _feature_vector({name: features[name] for name in self.features})
        return f"transform(array({vector}), x -> double({self.formula}))[0]"


def entropy(text: str) -> str:
    """Return SQL for the Shannon entropy of ``text`` in bits per character, or 0 if it is empty."""
    frequency = f"1 - length(replace({text}, symbol)) / length({text})"
    freqs = f"transform(array_distinct(split({text}, '')), symbol -> {frequency})"
    bits = f"aggregate({freqs}, 0D, (bits, share) -> bits - coalesce(share * log2(share), 0))"
    return f"IF({text} = '', 0D, {bits})"


def match_ratio(text: str, pattern: str) -> str:
    """Return SQL for the fraction of characters in ``text`` matched by a SQL regex ``pattern``."""
    matched_chars = f"length({text}) - length(regexp_replace({text}, {pattern}, ''))"
    return f"({matched_chars}) / greatest(length({text}), 1)"


def _feature_vector(features: Mapping[str, str]) -> str:
    return f"array({', '.join(f'double({expr})' for expr in features.values())})"


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in a tree's debug string to a SQL expression."""
    line = next(lines)
    if not (split := _SPLIT.search(line)):
        return line.rpartition("Predict: ")[2] + "D"
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return (
        left if left == right else f"IF(x[{split[1]}] <= {split[2]}D, {left}, {right})"
    )


@scratch_scope()
def _fit(
    classifier: GBTClassifier | RandomForestClassifier,
    examples: DataFrame,
    features: Mapping[str, str],
    per_class: int,
) -> TreeEnsemble:
    sample = sample_per_label(examples, per_class).selectExpr(
        "double(label) AS label", "draw", f"{_feature_vector(features)} AS x"
    )
    # A single sorted partition makes training deterministic, and the sample is small enough for it.
    sample = materialize(
        sample.repartition(1).sortWithinPartitions("draw", "label"), "examples"
    )
    classes = [row.label for row in sample.filter("draw = 1").select("label").collect()]
    if len(classes) < 2:
        return TreeEnsemble(tuple(features), str(sum(classes)))

    model = classifier.fit(
        sample.select("label", array_to_vector("x").alias("features"))
    )
    votes = " + ".join(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    is_boosted = isinstance(classifier, GBTClassifier)
    formula = (
        f"1 / (1 + exp(-2 * ({votes})))"
        if is_boosted
        else f"({votes}) / {len(model.trees)}"
    )
    return TreeEnsemble(tuple(features), formula)


def fit_boosted_trees(
    examples: DataFrame,
    features: Mapping[str, str],
    per_class: int,
    num_trees: int,
    max_depth: int,
) -> TreeEnsemble:
    """Fit gradient-boosted trees on up to ``per_class`` distinct examples per boolean ``label``.

    With only one class, the model always predicts that class. With no examples, it predicts 0.
    """
    # Subsample features at each split so that the trees do not all rely on the same feature.
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        featureSubsetStrategy="onethird",
        seed=0,
    )
    return _fit(classifier, examples, features, per_class)


def fit_random_forest(
    examples: DataFrame,
    features: Mapping[str, str],
    per_class: int,
    num_trees: int,
    max_depth: int,
) -> TreeEnsemble:
    """Like ``fit_boosted_trees``, but fit a random forest scored by its positive vote fraction."""
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxMemoryInMB=32, seed=0
    )
    return _fit(classifier, examples, features, per_class)
