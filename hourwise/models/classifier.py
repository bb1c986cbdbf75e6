"""Train, save and apply a binary classifier."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from hourwise.sources.folders import reliable_checkpoint

DEFAULT_PROBABILITY = 0.5


def assemble_predictors(columns: Sequence[Column]) -> Column:
    """Assemble feature columns into a ``predictors`` array, filling nulls with 0."""
    return array(
        *(coalesce(column.cast("double"), lit(0.0)) for column in columns)
    ).alias("predictors")


def train(examples: DataFrame, label_col: str, model_path: str) -> bool:
    """Fit a logistic regression and save it to a new path. Return False if either class is missing."""
    if examples.select(label_col).distinct().count() < 2:
        return False
    train_df = examples.select(
        array_to_vector("predictors"), col(label_col).cast("double")
    ).toDF("features", "label")
    LogisticRegression(regParam=1e-4, maxIter=40, tol=1e-4).fit(train_df).save(
        model_path
    )
    return True


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the positive-class ``probability`` predicted by the saved model."""
    model = LogisticRegressionModel.load(model_path).setProbabilityCol("chances")
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("predictors"))
    )
    return predictions.select(
        *examples.columns, vector_to_array("chances")[1].alias("probability")
    )


def train_and_apply(
    train_df: DataFrame, test_df: DataFrame, label_col: str, model_path: str
) -> DataFrame:
    """Train on a materialized ``train_df`` and score ``test_df``, defaulting to 0.5 if no model can be trained."""
    if train(train_df, label_col, model_path):
        return score(test_df, model_path).drop("predictors")
    return test_df.drop("predictors").withColumn(
        "probability", lit(DEFAULT_PROBABILITY)
    )


def train_and_score(examples: DataFrame, label_col: str, model_path: str) -> DataFrame:
    """Train on the examples before the held-out week and score that week."""
    checkpointed = reliable_checkpoint(examples)
    is_test = col("is_test")
    return train_and_apply(
        checkpointed.filter(~is_test),
        checkpointed.filter(is_test).drop("is_test"),
        label_col,
        model_path,
    )
