"""Binary classifier shared by the no-show, return and denial models.

Each example has a ``traits`` array of categorical feature tokens such as ``weekday=4``. Numeric
features are bucketed. Missing and unseen values therefore need no special handling, and identical
examples are aggregated into one weighted row, so training cost does not grow with the raw data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.numbers import as_column
from tallyward.operators.ordered import before_current_row
from tallyward.sources.files import join_path
from tallyward.sources.tables import write_table
from tallyward.sources.workspace import materialize

HASHED_FEATURES = 2**14
MAX_ITERATIONS = 50
TOLERANCE = 1e-4

# Precision of the Gaussian prior on each coefficient (L2). Shrinks rare features towards zero.
PRIOR_PRECISION = 4.0

# Number of probability buckets used to rank predictions for the ROC curve.
ROC_STEPS = 10_000


def traits(**features: Column | str) -> Column:
    """Build an array of ``name=value`` feature tokens. Null is treated as its own category."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), as_column(value).cast("string"))
            for name, value in features.items()
        )
    )


def fit(examples: DataFrame, label_col: str) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean ``label_col`` from ``traits``."""
    # Add one pseudo-example per class so that training succeeds even if a class is missing.
    pseudo_examples = examples.sparkSession.range(0, 2, 1, 1).select(
        F.array().cast("array<string>"), F.col("id").cast("double")
    )
    weighted_examples = materialize(
        examples.select("traits", F.col(label_col).cast("double").alias("label"))
        .union(pseudo_examples)
        .groupBy("traits", "label")
        .count()
    )
    (example_count,) = weighted_examples.agg(F.sum("count")).first()
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / example_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(weighted_examples)


def load(spark: SparkSession, target: str) -> PipelineModel:
    """Load the model that ``train_and_test`` saved under ``target``."""
    return PipelineModel.read().session(spark).load(join_path(target, "model"))


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score the examples, replacing ``traits`` with the predicted ``probability``."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(examples).select(
        *examples.drop("traits").columns, probability
    )


def quality(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row of ranking and calibration metrics, including ROC AUC and Brier score."""
    label = F.col(label_col).cast("int")
    probability = F.col("probability")
    positives = F.col("positives")
    negatives = F.col("negatives")
    example_count = F.sum("cases")
    lower_negatives = F.zeroifnull(
        F.sum(negatives).over(before_current_row(Window.orderBy("step")))
    )
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        predictions.groupBy(F.floor(probability * ROC_STEPS).alias("step"))
        .agg(
            F.count("*").alias("cases"),
            F.sum(label).alias("positives"),
            F.sum(1 - label).alias("negatives"),
            F.sum(probability).alias("expected"),
            F.sum(F.pow(probability - label, 2)).alias("squared_error"),
        )
        .withColumn("ordered_pairs", positives * (lower_negatives + negatives / 2))
        .agg(
            F.zeroifnull(example_count).alias("cases"),
            F.try_divide(F.sum(positives), example_count).alias("actual_share"),
            F.try_divide(F.sum("expected"), example_count).alias("mean_probability"),
            F.try_divide(F.sum("ordered_pairs"), total_pairs).alias("area_under_roc"),
            F.try_divide(F.sum("squared_error"), example_count).alias("brier_score"),
        )
    )


def train_and_test(examples: DataFrame, label_col: str, target: str) -> DataFrame:
    """Train on the examples that are not ``held_out`` and return predictions for the holdout set.

    Writes ``model``, ``predictions`` and ``quality`` under ``target``. Predictions are made with
    the model reloaded from storage.
    """
    examples = materialize(examples)
    fit(examples.filter(~F.col("held_out")), label_col).write().overwrite().save(
        join_path(target, "model")
    )
    holdout = examples.filter("held_out").drop("held_out")
    model = load(examples.sparkSession, target)
    predictions = write_table(score(model, holdout), target, "predictions")
    write_table(quality(predictions, label_col), target, "quality")
    return predictions
