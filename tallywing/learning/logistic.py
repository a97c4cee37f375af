"""Logistic regression on categorical features, saved as a Spark ML model."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.sources.scratch import materialize

_NUM_HASH_FEATURES = 1 << 14


def _terms(feature_cols: Sequence[str]) -> Column:
    """Encode each feature as `name=value`. Null is its own category, and unseen categories have no weight."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
            for name in feature_cols
        )
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=_NUM_HASH_FEATURES
    ).transform(df)


def fit_classifier(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    path: str,
    penalty: float,
) -> None:
    """Fit a logistic regression for the boolean `label_col` and save it to `path`, which must not exist.

    Identical rows are aggregated into weighted examples first, so the optimizer iterates over distinct combinations
    of features and label rather than the full dataset.
    """
    examples = (
        df.groupBy(*feature_cols, label_col)
        .count()
        .select(
            _terms(feature_cols).alias("_terms"),
            F.col(label_col).cast("long").alias("label"),
            "count",
        )
    )
    # Add one featureless example per class so the fit is defined even if the training data lacks a class.
    prior = df.sparkSession.range(0, 2, 1, 1).select(
        F.array().cast("array<string>"), "id", F.lit(1)
    )
    estimator = LogisticRegression(
        featuresCol="_features",
        probabilityCol="_chances",
        rawPredictionCol="",
        predictionCol="",
        weightCol="count",
        regParam=penalty,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    sorted_examples = materialize(
        examples.union(prior).sortWithinPartitions("_terms", "label"), "training-cases"
    )
    estimator.fit(_hash_features(sorted_examples)).save(path)


def predict_probability(
    df: DataFrame, feature_cols: Sequence[str], path: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the positive-class probability predicted by the model saved at `path`."""
    scored = LogisticRegressionModel.load(path).transform(
        _hash_features(df.withColumn("_terms", _terms(feature_cols)))
    )
    return scored.select(*df.columns, vector_to_array("_chances")[1].alias(output_col))
