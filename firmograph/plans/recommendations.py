"""Jobs that recommend similar companies and train models on company data."""

import json
import logging

from pyspark.sql import DataFrame

from firmograph.plans.ingest import ingest
from firmograph.similarity import sector_model, weights
from firmograph.similarity.candidates import (
    BUCKET_SIZE,
    SCORED_CHILD_FIELDS,
    SCORED_COLLECTIONS,
    features,
    with_buckets,
)
from firmograph.similarity.neighbours import (
    NEIGHBOUR_LIMIT,
    neighbour_lists,
    peer_clusters,
    served_lists,
)
from firmograph.similarity.scoring import Scoring
from firmograph.similarity.whole_sector import SectorSearch
from firmograph.sources.folders import Folder, StagedOutput
from firmograph.sources.scratch import materialize, scratch_scope
from firmograph.sources.writers import publish_table

log = logging.getLogger(__name__)


@scratch_scope()
def similar_companies_job(
    feed: DataFrame,
    tree: DataFrame,
    scoring: Scoring,
    output: Folder,
    limit: int = NEIGHBOUR_LIMIT,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Write each candidate's ``neighbours`` list, even if empty, to ``output/similar_companies``."""
    lines = ingest(
        feed, f"{output}/quarantine", SCORED_COLLECTIONS, SCORED_CHILD_FIELDS
    )
    recommendations = neighbour_lists(
        with_buckets(features(lines, tree), bucket_size), scoring, limit
    )
    return publish_table(recommendations, output, "similar_companies")


@scratch_scope()
def refresh_recommendations_job(
    lines: DataFrame,
    touched: DataFrame,
    tree: DataFrame,
    scoring: Scoring,
    output: Folder,
    limit: int = NEIGHBOUR_LIMIT,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Recompute neighbours for the ``touched`` companies only, using all companies' current data.

    If one of these companies is no longer a candidate, its stored neighbour list is removed.
    """
    touched = materialize(touched.select("ent_id").distinct(), "touched")
    bucketed = with_buckets(features(lines, tree), bucket_size)
    existing = lines.sparkSession.read.parquet(f"{output}/similar_companies")
    refreshed = neighbour_lists(bucketed, scoring, limit, only=touched)
    recommendations = existing.join(touched, "ent_id", "left_anti").unionByName(
        refreshed
    )
    return publish_table(recommendations, output, "similar_companies")


@scratch_scope()
def similar_in_province_job(
    lines: DataFrame,
    tree: DataFrame,
    province: str,
    scoring: Scoring,
    output: Folder,
    limit: int = NEIGHBOUR_LIMIT,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Write one province's recommendations in serving format to ``output/similar_in_province``."""
    bucketed = with_buckets(features(lines, tree, province), bucket_size)
    recommendations = served_lists(neighbour_lists(bucketed, scoring, limit))
    return publish_table(recommendations, output, "similar_in_province")


@scratch_scope()
def whole_sector_job(
    lines: DataFrame,
    tree: DataFrame,
    scoring: Scoring,
    output: Folder,
    limit: int = NEIGHBOUR_LIMIT,
) -> DataFrame:
    """Write ``neighbours`` from each company's whole sector to ``output/similar_in_sector``."""
    recommendations = SectorSearch(scoring, limit).neighbour_lists(
        features(lines, tree)
    )
    return publish_table(recommendations, output, "similar_in_sector")


@scratch_scope()
def peer_clusters_job(
    lines: DataFrame, tree: DataFrame, scoring: Scoring, output: Folder
) -> DataFrame:
    """Write each candidate's cluster of similar companies to ``output/peer_clusters``."""
    clusters = peer_clusters(with_buckets(features(lines, tree)), scoring)
    return publish_table(clusters, output, "peer_clusters")


@scratch_scope()
def learn_sectors_job(lines: DataFrame, tree: DataFrame, output: Folder) -> DataFrame:
    """Train and save the sector model, and write predictions for companies with a business scope.

    Load the model from ``output/sector_model/model`` with ``PipelineModel.load``. Its test set
    accuracy is saved next to it in ``accuracy.json``.
    """
    scopes = materialize(sector_model.build_labelled_scopes(lines, tree), "scopes")
    model = sector_model.train_sector_model(scopes)
    predictions = sector_model.with_predicted_sector(scopes, model).drop("op_scope")
    predictions = publish_table(predictions, output, "predicted_sectors")
    if model is not None:
        accuracy = sector_model.held_out_accuracy(predictions)
        staged_output = StagedOutput(lines.sparkSession, output)
        model.save((staged_output.draft / "model").path)
        (staged_output.draft / "accuracy.json").write_text(
            json.dumps({"test_accuracy": accuracy})
        )
        log.info(
            "stored %s; accuracy on test rows: %s",
            staged_output.publish("sector_model"),
            accuracy,
        )
    return predictions


@scratch_scope()
def learn_weights_job(
    lines: DataFrame, tree: DataFrame, output: Folder, reviews: DataFrame | None = None
) -> DataFrame:
    """Fit the similarity score weights and write them to ``output/similarity_weights``.

    Training examples come from ``reviews`` if provided, otherwise from the declared industries.
    """
    company_features = features(lines, tree)
    if reviews is None:
        examples = weights.build_ranking_examples(company_features)
    else:
        examples = weights.build_reviewed_examples(company_features, reviews)
    report = weights.build_weight_report(examples, weights.fit_weights(examples))
    return publish_table(report, output, "similarity_weights")
