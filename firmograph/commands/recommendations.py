"""Commands that recommend similar companies and train models on company data."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from firmograph.commands.shared import Dates, command, ingest_feed, read_optional_table
from firmograph.operators.masters import typed_masters
from firmograph.operators.parsing import clean_lines
from firmograph.operators.records import MASTER_COLLECTION
from firmograph.plans import recommendations
from firmograph.similarity.candidates import BUCKET_SIZE, SCORED_COLLECTIONS
from firmograph.similarity.neighbours import NEIGHBOUR_LIMIT
from firmograph.similarity.scoring import TERMS, Scoring
from firmograph.similarity.sector_model import with_predicted_sector
from firmograph.sources.feed_files import read_feed
from firmograph.sources.writers import publish_table


def _load_scoring(
    spark: SparkSession, threshold: float, weights: str | None
) -> Scoring:
    if weights is None:
        return Scoring(threshold)
    weight_rows = (
        spark.read.parquet(weights).select("term", "learned_weight").head(len(TERMS))
    )
    return Scoring(threshold, dict(weight_rows))


@command
def recommend(
    spark: SparkSession,
    feed: str,
    tree: str,
    threshold: float,
    output: str,
    province: str | None = None,
    weights: str | None = None,
    limit: int = NEIGHBOUR_LIMIT,
    bucket_size: int = BUCKET_SIZE,
) -> None:
    """Write the most similar companies for each active company, optionally filtered by province."""
    scoring = _load_scoring(spark, threshold, weights)
    industries = read_optional_table(spark, tree)
    if province is None:
        lines = read_feed(spark, feed, SCORED_COLLECTIONS)
        recommendations.similar_companies_job(
            lines, industries, scoring, output, limit, bucket_size
        )
    else:
        lines = ingest_feed(spark, feed, output, None, SCORED_COLLECTIONS)
        recommendations.similar_in_province_job(
            lines, industries, province, scoring, output, limit, bucket_size
        )


@command
def refresh_recommendations(
    spark: SparkSession,
    feed: str,
    dates: Sequence[date],
    tree: str,
    threshold: float,
    output: str,
    weights: str | None = None,
    limit: int = NEIGHBOUR_LIMIT,
    bucket_size: int = BUCKET_SIZE,
) -> None:
    """Refresh the output of recommend for the companies affected by the given loads."""
    lines = ingest_feed(spark, feed, output, None, SCORED_COLLECTIONS)
    delta_lines = clean_lines(read_feed(spark, feed, load_dates=dates))
    scoring = _load_scoring(spark, threshold, weights)
    industries = read_optional_table(spark, tree)
    recommendations.refresh_recommendations_job(
        lines, delta_lines, industries, scoring, output, limit, bucket_size
    )


@command
def recommend_across_sector(
    spark: SparkSession,
    feed: str,
    tree: str,
    threshold: float,
    output: str,
    weights: str | None = None,
    limit: int = NEIGHBOUR_LIMIT,
) -> None:
    """Write each company's approximate nearest neighbours across its sector; a few may be missed."""
    lines = ingest_feed(spark, feed, output, None, SCORED_COLLECTIONS)
    scoring = _load_scoring(spark, threshold, weights)
    recommendations.whole_sector_job(
        lines, read_optional_table(spark, tree), scoring, output, limit
    )


@command
def cluster_peers(
    spark: SparkSession,
    feed: str,
    tree: str,
    threshold: float,
    output: str,
    weights: str | None = None,
) -> None:
    """Cluster companies into the connected components of the similarity graph."""
    lines = ingest_feed(spark, feed, output, None, SCORED_COLLECTIONS)
    scoring = _load_scoring(spark, threshold, weights)
    recommendations.peer_clusters_job(
        lines, read_optional_table(spark, tree), scoring, output
    )


@command
def learn_weights(
    spark: SparkSession, feed: str, tree: str, output: str, reviews: str | None = None
) -> None:
    """Fit the similarity score weights to review labels, falling back to declared industries."""
    lines = ingest_feed(spark, feed, output, None, SCORED_COLLECTIONS)
    industries = read_optional_table(spark, tree)
    review_labels = read_optional_table(spark, reviews)
    recommendations.learn_weights_job(lines, industries, output, review_labels).show()


@command
def learn_sectors(spark: SparkSession, feed: str, tree: str, output: str) -> None:
    """Train and save a model that predicts a company's sector from its business scope."""
    lines = ingest_feed(spark, feed, output, None, [MASTER_COLLECTION])
    recommendations.learn_sectors_job(lines, read_optional_table(spark, tree), output)


@command
def predict_sectors(
    spark: SparkSession, feed: str, model: str, output: str, dates: Dates = None
) -> None:
    """Apply a saved sector model to the master records in the given loads."""
    masters = typed_masters(
        ingest_feed(spark, feed, output, dates, [MASTER_COLLECTION]), ["op_scope"]
    )
    masters_with_scope = masters.filter("op_scope IS NOT NULL")
    publish_table(
        with_predicted_sector(masters_with_scope, PipelineModel.load(model)),
        output,
        "predicted_sectors",
    )
