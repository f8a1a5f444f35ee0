"""Helpers to fit a logistic regression as a column expression and log evaluation metrics."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName

log = logging.getLogger(__name__)


def log_scale(column: ColumnOrName) -> Column:
    """Return ``log1p`` of a count, treating null and negative values as 0."""
    return F.log1p(F.greatest(column, F.lit(0)))


def fit_logistic_regression(
    examples: DataFrame,
    label: str,
    features: Sequence[Column],
    l2_penalty: float,
    weight: str | None = None,
    per: tuple[str, Sequence[str]] | None = None,
) -> Column:
    """Fit a binary logistic regression and return its predicted probability as a column expression.

    ``l2_penalty`` is the regularization strength; its effect decreases as the training set grows.
    ``per`` gives a categorical column and its values, each of which gets its own coefficients in a
    single fit. Unless both classes are present, the result is a constant Laplace-smoothed rate.
    """
    features = [feature.cast("double") for feature in (F.lit(1), *features)]
    group_index, num_groups = _encode_category(*per) if per else (F.lit(0), 1)
    training_data = examples.select(
        array_to_vector(_build_block_features(features, group_index, num_groups)).alias(
            "features"
        ),
        F.col(label).cast("double").alias("label"),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
    )
    weight_by_label = dict(training_data.groupBy("label").sum("weight").collect())
    total_weight = sum(weight_by_label.values())
    if len(weight_by_label) < 2:
        return F.lit((weight_by_label.get(1.0, 0) + 1) / (total_weight + 2))

    model = LogisticRegression(
        weightCol="weight", regParam=l2_penalty / total_weight, tol=1e-4
    ).fit(training_data)
    coefs_by_feature = model.coefficients.toArray().reshape(num_groups, len(features)).T
    terms = (
        F.lit(coefs)[group_index] * feature
        for coefs, feature in zip(coefs_by_feature, features)
    )
    return 1 / (1 + F.exp(-sum(terms, start=F.lit(model.intercept))))


def log_report(title: str, report: DataFrame) -> None:
    """Collect and log a report. It should have only a few rows regardless of input size."""
    for row in report.collect():
        log.info("%s: %s", title, row.asDict())


def _encode_category(column: str, categories: Sequence[str]) -> tuple[Column, int]:
    """Return the column's zero-based category index and the number of categories."""
    return F.array_position(F.lit(list(categories)), F.col(column)).cast(
        "int"
    ) - 1, len(categories)


def _build_block_features(
    features: Sequence[Column], block_index: Column, num_blocks: int
) -> Column:
    """Build an array with the features in block ``block_index`` and zeros in all other blocks."""
    left_padding = F.array_repeat(F.lit(0.0), block_index * len(features))
    right_padding = F.array_repeat(
        F.lit(0.0), (num_blocks - 1 - block_index) * len(features)
    )
    return F.concat(left_padding, F.array(*features), right_padding)
