"""Common interface for fitted models: scoring encoded applications and reporting feature importance."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.ml.encoding import Encoding
from loanloom.ml.evaluation import PREDICTION_COL
from loanloom.ml.training import TrainingData
from loanloom.names import CUSTOMER_KEY, LABEL_COL, PROBABILITY_COL
from loanloom.sources.files import Location

DECISION_THRESHOLD = 0.5
SCORE_COLUMNS = (PREDICTION_COL, PROBABILITY_COL, "risk_level")


class RiskModel(ABC):
    """A fitted model that predicts the probability of default from an encoded `features` vector."""

    @abstractmethod
    def with_probability(
        self, encoded_df: DataFrame, into: str = PROBABILITY_COL
    ) -> DataFrame:
        """Add each row's probability of default. Uses no Python UDFs and supports streaming DataFrames."""

    @abstractmethod
    def importances(self) -> Sequence[float]:
        """Return the importance of each element of the feature vector."""

    @abstractmethod
    def refit(self, training: TrainingData) -> RiskModel:
        """Fit a model with the same type and hyperparameters on new training data."""

    @abstractmethod
    def save(self, folder: Location) -> None:
        """Save the model to `folder`, which must not already exist."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: Location) -> RiskModel:
        """Load a model written by `save`."""

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add the probability, the predicted class and the risk level."""
        prediction = (F.col(PROBABILITY_COL) > DECISION_THRESHOLD).cast("int")
        return risk_level(
            self.with_probability(encoded_df).withColumn(PREDICTION_COL, prediction)
        )


def risk_level(scored_df: DataFrame) -> DataFrame:
    """Label the predicted class as HIGH_RISK or LOW_RISK for business users. There are no finer risk bands."""
    level = F.when(F.col(PREDICTION_COL) == 1, "HIGH_RISK").otherwise("LOW_RISK")
    return scored_df.withColumn("risk_level", level)


def score_applications(model: RiskModel, encoded_df: DataFrame) -> DataFrame:
    """Build the predictions table, with the actual and predicted outcome of each labelled application."""
    return model.score(encoded_df).select(
        CUSTOMER_KEY, F.col(LABEL_COL).alias("actual_target"), *SCORE_COLUMNS
    )


def feature_importance(model: RiskModel, encoder: Encoding, k: int = 20) -> DataFrame:
    """Return the top `k` encoded features by importance."""
    importance_df = encoder.name_values(model.importances(), "importance")
    return importance_df.orderBy(F.desc("importance"), "feature_name").limit(k)
