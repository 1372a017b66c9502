"""Linear models fitted with MLlib, saved as readable JSON, and applied as a single native Spark expression."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.sources.files import Location

# A small L2 penalty keeps the fit well defined when features are collinear, as for sensors that report once an hour.
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear model's intercept, weights by feature column, and evaluation metrics on held-out data."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)
    quality: dict[str, float | None] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        Location(spark, path).write_text(json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Read a saved model."""
        return cls(**json.loads(Location(spark, path).read_text()))


def _fit_model(
    estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> LinearModel:
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            train_df
        )
    )
    return LinearModel(
        float(model.intercept),
        dict(zip(feature_cols, model.coefficients.toArray().tolist())),
    )


def fit_least_squares(train_df: DataFrame, feature_cols: Sequence[str]) -> LinearModel:
    """Fit a linear regression for ``label`` in one pass. Return a zero model if the training set is empty."""
    if train_df.isEmpty():
        return LinearModel(0.0)
    return _fit_model(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
        train_df,
        feature_cols,
    )


def fit_logistic(train_df: DataFrame, feature_cols: Sequence[str]) -> LinearModel:
    """Fit a logistic regression for ``label``. Fall back to the smoothed base rate if either class is missing."""
    negatives, positives = train_df.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    if not (negatives and positives):
        return LinearModel(math.log((positives + 1) / (negatives + 1)))
    return _fit_model(
        LogisticRegression(regParam=RIDGE_PENALTY, maxIter=30, tol=1e-4),
        train_df,
        feature_cols,
    )
