"""Ridge regression on the standardised profile features, used as a baseline for the tree model."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.features import FEATURES, build_z_score_columns
from starcast.plans.scratch import materialize


def fit_ridge(feature_rows: DataFrame, penalty: float = 0.01) -> Column:
    """Fit a ridge regression and return its prediction expression, which is null if there are no ratings.

    It minimises the mean squared error plus ``penalty`` times the squared coefficients, excluding the intercept.
    """
    examples = materialize(feature_rows.select("stars", *FEATURES))
    label_mean, label_stddev = examples.agg(
        F.avg("stars"), F.stddev_pop("stars")
    ).first()
    z_scores = [
        z_score
        for z_score in build_z_score_columns(
            examples, [F.col(name) for name in FEATURES]
        )
        if z_score is not None
    ]
    if not z_scores or not label_stddev:
        return F.lit(label_mean).cast("double")
    # Compensate for Spark dividing the penalty by the label's standard deviation.
    ridge = LinearRegression(
        labelCol="stars",
        regParam=penalty * label_stddev,
        standardization=False,
        solver="normal",
    )
    model = ridge.fit(
        examples.select("stars", array_to_vector(F.array(*z_scores)).alias("features"))
    )
    terms = (
        float(coefficient) * z_score
        for coefficient, z_score in zip(model.coefficients, z_scores, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
