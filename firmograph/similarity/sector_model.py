"""Predict the sector from the business scope for companies the dictionary cannot classify.

The model is multinomial naive Bayes over hashed character features. It trains in a single pass,
and its size depends only on the number of sectors.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from firmograph.operators.industries import SECTOR, with_industry
from firmograph.operators.masters import typed_masters

_NUM_FEATURES = 2**14
_CHARACTERS = r"regexp_extract_all(op_scope, '\\p{L}', 0) AS characters"


def build_labelled_scopes(lines: DataFrame, industry_tree: DataFrame) -> DataFrame:
    """Return each ``op_scope`` with its ``known_sector`` label and dataset split (``role``).

    Labels come from the declared category. Sectors matched in the scope text are not used, since
    the model would only learn the dictionary. A quarter of the labelled companies, selected by ID
    hash, are held out for testing.
    """
    masters = typed_masters(lines, ["op_scope", "category"]).filter(
        "op_scope IS NOT NULL"
    )
    scopes = with_industry(masters, industry_tree).selectExpr(
        "ent_id",
        "op_scope",
        f"IF(matched_by = 'category', {SECTOR}, NULL) AS known_sector",
    )
    return scopes.selectExpr(
        "*",
        "CASE WHEN known_sector IS NULL THEN 'unlabelled' "
        "WHEN right(md5(ent_id), 1) <= '3' THEN 'test' ELSE 'train' END AS role",
    )


def train_sector_model(scopes: DataFrame) -> PipelineModel | None:
    """Fit a model on the training split of ``build_labelled_scopes``, or return None if empty."""
    train_df = scopes.filter("role = 'train'").selectExpr("known_sector", _CHARACTERS)
    label_indexer = StringIndexer(
        inputCol="known_sector", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if not label_indexer.labels:
        return None
    hashing_tf = HashingTF(
        inputCol="characters",
        outputCol="features",
        numFeatures=_NUM_FEATURES,
        binary=True,
    )
    classifier = NaiveBayes(smoothing=0.02).fit(
        hashing_tf.transform(label_indexer.transform(train_df))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_sector", labels=label_indexer.labels
    )
    return PipelineModel([hashing_tf, classifier, label_decoder])


def with_predicted_sector(scopes: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_sector`` and the model's ``confidence`` for each ``op_scope``."""
    if model is None:
        return scopes.selectExpr(
            "*", "string(NULL) predicted_sector", "double(NULL) confidence"
        )
    predictions = model.transform(scopes.selectExpr("*", _CHARACTERS))
    return predictions.withColumn("chances", vector_to_array("probability")).selectExpr(
        *scopes.columns,
        "predicted_sector",
        "least(array_max(chances), 1) AS confidence",
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on the test split, or None if it is empty."""
    test_df = predictions.filter("role = 'test'")
    return test_df.selectExpr("avg(int(predicted_sector = known_sector))").first()[0]
