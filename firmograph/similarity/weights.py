"""Fit the similarity score weights with pairwise learning to rank, so true peers rank first.

Each example compares a company with one peer and one non-peer from its own sector, since companies
are only ever compared within a sector. Logistic regression on the differences between their score
terms finds the weights that most often rank the peer first. *Peer* labels come from manual reviews,
or otherwise from declared industries, which are not an input to the score: peers declare the same
division, the level below the sector.
"""

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame

from firmograph.functions.sql import literal
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.similarity.cosines import COMMON_HAN
from firmograph.similarity.scoring import HAND_SET_WEIGHTS, TERMS, paired_terms
from firmograph.sources.scratch import materialize

_SHARD_ROWS = 20_000

# Prior assumption: a ten-point margin multiplies the odds of being a peer by about e.
_LOG_ODDS_PER_POINT = 0.1


def build_ranking_examples(
    features: DataFrame, examples_per_company: int = 4, alphabet: str = COMMON_HAN
) -> DataFrame:
    """Build examples whose ``lead`` array holds the peer's margin over the non-peer for each term.

    Companies are hashed into shards of bounded size, and each is paired with the companies that
    follow it in a pseudo-random ordering of its shard, so the example count grows linearly with
    the company count. A fifth of the companies are excluded from training: any example involving
    one of them is marked ``held_out``.
    """
    labelled = materialize(features.filter("declared_industry IS NOT NULL"), "labelled")
    num_shards = max(1, math.ceil(labelled.count() / _SHARD_ROWS))
    division_expr = "substring_index(declared_industry, ',', 2) AS division"
    held_out_expr = "pmod(xxhash64('held out', ent_id), 5) = 0 AS held_out"
    sharded = labelled.selectExpr(
        "ent_id",
        "sector",
        division_expr,
        f"pmod(xxhash64(ent_id), {num_shards}) AS shard",
        f"struct({division_expr}, {held_out_expr}, {', '.join(TERMS)}) AS company",
    ).repartition("shard")

    def lead_expr(offset: int, *group_cols: str) -> str:
        partition_keys = ", ".join(("shard", *group_cols))
        sort_key = f"xxhash64({literal(partition_keys)}, ent_id)"
        return f"lead(company, {offset}) OVER (PARTITION BY {partition_keys} ORDER BY {sort_key})"

    candidate_exprs = ", ".join(
        f"struct({lead_expr(n, 'division')} AS peer, {lead_expr(n, 'sector')} AS other)"
        for n in range(1, examples_per_company + 1)
    )
    triplets = (
        sharded.selectExpr("company", f"array({candidate_exprs}) AS partners")
        .selectExpr("company", "inline(partners)")
        .filter("peer IS NOT NULL AND other.division != company.division")
        .selectExpr(
            "*", "company.held_out OR peer.held_out OR other.held_out AS held_out"
        )
    )
    return _compute_term_margins(triplets, alphabet)


def build_reviewed_examples(
    features: DataFrame,
    reviews: DataFrame,
    examples_per_pair: int = 4,
    alphabet: str = COMMON_HAN,
) -> DataFrame:
    """Build ranking examples from reviews with ``ent_id``, ``other_id`` and ``verdict`` columns.

    The output schema matches ``build_ranking_examples``. Each unordered pair of candidates in the
    same sector is labelled by majority vote of its ``peer`` and ``not_peer`` verdicts; ties are
    dropped. Each positive pair is compared with any negative pairs among the next
    ``examples_per_pair`` pairs in a pseudo-randomly ordered shard of its sector. A fifth of the
    pairs are ``held_out`` and are only compared with each other.
    """
    votes = aggregate(
        reviews.filter("ent_id != other_id"),
        ["least(ent_id, other_id) AS one_id", "greatest(ent_id, other_id) AS two_id"],
        majority="count_if(verdict = 'peer') - count_if(verdict = 'not_peer')",
    )
    terms = features.selectExpr(
        "ent_id", "sector", f"struct({', '.join(TERMS)}) AS terms"
    )
    terms = materialize(terms, "terms")
    left = terms.toDF("one_id", "sector", "one")
    right = terms.toDF("two_id", "sector", "two")
    pairs = join_skewed(votes.filter("majority != 0"), left, ["one_id"], "inner")
    pairs = materialize(
        join_skewed(pairs, right, ["two_id", "sector"], "inner"), "reviewed"
    )

    num_shards = max(1, math.ceil(pairs.count() / _SHARD_ROWS))
    hashed = pairs.selectExpr(
        "*", "xxhash64(one_id, two_id) AS lot", "lot % 5 = 0 AS held_out"
    )
    window_spec = (
        f"PARTITION BY sector, held_out, pmod(lot DIV 5, {num_shards}) ORDER BY lot"
    )
    candidate_exprs = ", ".join(
        f"lead(struct(majority, one, two), {n}) OVER ({window_spec})"
        for n in range(1, examples_per_pair + 1)
    )
    positives = hashed.selectExpr("*", f"array({candidate_exprs}) AS rivals").filter(
        "majority > 0"
    )
    examples = positives.selectExpr("*", "explode(rivals) AS rival").filter(
        "rival.majority < 0"
    )
    alias_exprs = (
        "one AS company",
        "two AS peer",
        "rival.one AS stranger",
        "rival.two AS other",
    )
    return _compute_term_margins(
        examples.selectExpr("held_out", *alias_exprs), alphabet
    )


def _compute_term_margins(examples: DataFrame, alphabet: str) -> DataFrame:
    """Subtract the negative pair's score terms from the positive pair's.

    The positive pair is ``company`` and ``peer``. The negative pair is ``stranger`` and ``other``,
    falling back to ``company`` and ``other`` if there is no ``stranger`` column.
    """
    negative_anchor_col = "stranger" if "stranger" in examples.columns else "company"

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, positive, negative_anchor, negative = (
                pa.RecordBatch.from_struct_array(batch[name])
                for name in ("company", "peer", negative_anchor_col, "other")
            )
            margins = paired_terms(anchor, positive, alphabet) - paired_terms(
                negative_anchor, negative, alphabet
            )
            margin_array = pa.ListArray.from_arrays(
                range(0, margins.size + 1, margins.shape[1]), margins.ravel()
            )
            yield pa.record_batch({"held_out": batch["held_out"], "lead": margin_array})

    return materialize(
        examples.mapInArrow(compute_margins, "held_out boolean, lead array<double>"),
        "examples",
    )


def fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit non-negative weights, scaled to the same sum as the hand-set weights.

    Falls back to the hand-set weights if there is no training data or all coefficients are zero.

    Each weight has a normal prior scaled by its hand-set value. With few examples, this keeps a
    rare flag from dominating by chance; with many, the prior has little effect.
    """
    train_df = examples.filter("NOT held_out")
    if not (example_count := train_df.count()):
        return dict(HAND_SET_WEIGHTS)
    prior_scales = [HAND_SET_WEIGHTS[name] * _LOG_ODDS_PER_POINT for name in TERMS]
    feature_exprs = ", ".join(
        f"sign * lead[{i}] * {scale}" for i, scale in enumerate(prior_scales)
    )
    symmetric_df = train_df.selectExpr(
        "lead", "explode(array(1, -1)) AS sign"
    ).selectExpr("int(sign > 0) AS label", f"array({feature_exprs}) AS lead")
    regression = LogisticRegression(
        fitIntercept=False,
        standardization=False,
        regParam=1 / example_count,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(TERMS), [0.0] * len(TERMS)),
    )
    model = regression.fit(symmetric_df.withColumn("features", array_to_vector("lead")))
    raw_weights = model.coefficients.toArray() * prior_scales
    if not raw_weights.any():
        return dict(HAND_SET_WEIGHTS)
    scaled_weights = raw_weights * sum(HAND_SET_WEIGHTS.values()) / raw_weights.sum()
    return dict(zip(TERMS, scaled_weights.round(4).tolist(), strict=True))


def build_weight_report(
    examples: DataFrame, learned_weights: Mapping[str, float]
) -> DataFrame:
    """Report the hand-set and learned weight per term, with each set's held-out accuracy."""

    def accuracy_expr(weights: Mapping[str, float]) -> str:
        margin_expr = " + ".join(
            f"lead[{i}] * {weights[name]}" for i, name in enumerate(TERMS)
        )
        return f"avg((sign({margin_expr}) + 1) / 2)"

    metrics = aggregate(
        examples.filter("held_out"),
        [],
        held_out_examples="count(*)",
        hand_set_accuracy=accuracy_expr(HAND_SET_WEIGHTS),
        learned_accuracy=accuracy_expr(learned_weights),
    )
    stack_args = ", ".join(
        f"{literal(name)}, double({HAND_SET_WEIGHTS[name]}), double({learned_weights[name]})"
        for name in TERMS
    )
    return metrics.selectExpr(
        f"stack({len(TERMS)}, {stack_args}) AS (term, hand_set_weight, learned_weight)",
        "*",
    )
