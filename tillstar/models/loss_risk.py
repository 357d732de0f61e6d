"""Predict the probability that a sale loses money, using features known at the time of sale."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.lines import is_loss
from tillstar.functions.rows import make_struct
from tillstar.operators.frames import constant_rows
from tillstar.star import Star

FEATURES = ("discount", "discount_level", "category", "sub_category")

# Feature hashing needs no vocabulary, so null and unseen values need no special handling.
_NUM_HASH_FEATURES = 4096
_REG_PARAM = 0.001
_MAX_ITERATIONS = 30


def _labelled_examples(star: Star) -> DataFrame:
    """Return the features and label of every fact row, including rows with no matching product."""
    return star.lines(
        "row_id", "discount", "profit", "category", "sub_category", how="left"
    ).withColumns(
        {
            "discount": F.col("discount").cast("double"),
            "discount_level": F.col("discount").cast("string"),
            "is_loss": is_loss(),
        }
    )


def train(star: Star, path: str) -> None:
    """Fit a logistic regression on all lines of `star` and save it to `path`, which must not already exist.

    Lines with identical features and label are aggregated into one weighted row, so the fact table is scanned
    once and training iterates over a few thousand rows.
    """
    label = F.col("is_loss").cast("double").alias("label")
    weighted_examples = _labelled_examples(star).groupBy(*FEATURES, label).count()
    # Add one synthetic row per class so that a model can be fitted even when the data contains no losses.
    prior = constant_rows(
        weighted_examples.sparkSession,
        (make_struct(label=value, count=1) for value in (0.0, 1.0)),
    )
    training_df = storage.checkpoint(
        weighted_examples.unionByName(prior, allowMissingColumns=True)
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        LogisticRegression(
            weightCol="count", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS
        ),
    ]
    Pipeline(stages=stages).fit(training_df).save(path)


def score(star: Star, path: str) -> DataFrame:
    """Return each line's `loss_probability` from the model saved at `path`, along with its actual `is_loss` label."""
    scored = PipelineModel.load(path).transform(_labelled_examples(star))
    return scored.select(
        "row_id",
        "is_loss",
        vector_to_array(F.col("probability"))[1].alias("loss_probability"),
    )
