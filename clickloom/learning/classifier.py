"""Binary classification using logistic regression on numeric and categorical features."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources.files import Folder

_MANIFEST_FILE = "published.json"


def fit_classifier(
    examples: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    penalty: float,
) -> PipelineModel:
    """Fit a logistic regression whose L2 regularisation strength is `penalty` divided by the training row count.

    String features are hashed, so no vocabulary is collected and unseen values need no special handling.
    One null-feature row per class is added so that training also works on single-class or empty input.
    """
    labelled_df = examples.select(
        *feature_columns, F.col(label_column).cast("double").alias("label")
    )
    placeholder_df = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    training_df = labelled_df.unionByName(placeholder_df, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=list(feature_columns), outputCol="features", numFeatures=2**12
    )
    regression = LogisticRegression(
        regParam=penalty / training_df.count(),
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def load_or_train_classifier(
    spark: SparkSession, path: str, train_fn: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load the model saved under `path`, or train and save one if none exists.

    The manifest pointing to the model directory is written last, so a partially saved model is never loaded.
    """
    folder = Folder(spark, path)
    if _MANIFEST_FILE in folder.names():
        return PipelineModel.load(f"{path}/{folder.read_json(_MANIFEST_FILE)['model']}")
    model = train_fn()
    model_name = f"model-{uuid.uuid4().hex}"
    model.save(f"{path}/{model_name}")
    folder.create_json(_MANIFEST_FILE, {"model": model_name})
    return model


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a `score` column with the predicted probability of the positive class."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
