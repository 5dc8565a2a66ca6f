"""Logistic regression pipeline shared by both flight classifiers: train, save, load, score and evaluate."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.models.quality import EvaluationResult, Quality, report_quality
from skymart.sources.tables import write_table
from skymart.workspace import checkpoint_and_measure

FIRST_SCORED_DAY = datetime.date(2021, 1, 1)

_NUM_HASH_FEATURES = 2**14
# The L2 penalty equals a Gaussian prior with this variance on each weight, so rare categories shrink towards 0.
_PRIOR_VARIANCE = 0.1
_CURVE_STEPS = 10_000


@dataclass(frozen=True)
class FlightClassifier:
    """Predicts a flight's boolean ``label`` from categorical (``categories``) and numeric (``numbers``) features.

    Feature hashing avoids collecting a vocabulary, and null or unseen categories need no special handling.
    """

    label: str
    categories: Sequence[str]
    numbers: Sequence[str]

    def train_and_score(
        self, flights: DataFrame, path: str, first_scored_day: datetime.date
    ) -> EvaluationResult:
        """Train on flights before ``first_scored_day``, then score the rest with the saved and reloaded model.

        Writes ``model``, ``scores`` and ``quality.json`` under ``path``.
        """
        is_train = F.col("fl_date") < first_scored_day
        self.fit(flights.where(is_train)).save(f"{path}/model")
        scores = write_table(
            self.score(PipelineModel.load(f"{path}/model"), flights.where(~is_train)),
            f"{path}/scores",
        )
        return EvaluationResult(
            scores, report_quality(flights.sparkSession, path, self.evaluate(scores))
        )

    def fit(self, flights: DataFrame) -> PipelineModel:
        """Fit the pipeline, aggregating identical examples into weighted rows so each optimiser pass reads less data.

        One example per class with all-null features is added, as in Laplace smoothing. This keeps the fit well
        defined when the training set is empty or contains only one class.
        """
        feature_cols = [*self.categories, *self.numbers]
        pseudo_examples = flights.sparkSession.range(0, 2, 1, 1).select(
            (F.col("id") == 1).alias(self.label)
        )
        examples, flight_count = checkpoint_and_measure(
            flights.select(*feature_cols, self.label)
            .unionByName(pseudo_examples, allowMissingColumns=True)
            .groupBy(*feature_cols, F.col(self.label).cast("double").alias("label"))
            .count(),
            F.sum("count"),
        )
        hasher = FeatureHasher(
            inputCols=feature_cols,
            categoricalCols=list(self.categories),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        regression = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=1 / (_PRIOR_VARIANCE * flight_count),
            standardization=False,
            tol=1e-4,
        )
        return Pipeline(stages=[hasher, regression]).fit(examples)

    def score(self, model: PipelineModel, flights: DataFrame) -> DataFrame:
        probability = vector_to_array(F.col("probability"))[1]
        return model.transform(flights).select(
            "record_id", self.label, probability.alias("probability")
        )

    def evaluate(self, scores: DataFrame) -> Quality:
        """Compute ROC AUC and calibration metrics from a 10,000-bin histogram of predicted probabilities."""
        bins = (
            scores.groupBy(F.floor(F.col("probability") * _CURVE_STEPS))
            .agg(
                F.count_if(self.label),
                F.count_if(~F.col(self.label)),
                F.sum("probability"),
            )
            .collect()
        )
        positives = negatives = 0
        concordant_pairs = expected = 0.0
        for _, bin_positives, bin_negatives, probability_sum in sorted(bins):
            concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
            positives = positives + bin_positives
            negatives = negatives + bin_negatives
            expected = expected + probability_sum
        flight_count = positives + negatives
        return {
            "flights": flight_count,
            "area_under_roc": (
                concordant_pairs / (positives * negatives)
                if positives and negatives
                else None
            ),
            "observed_share": positives / flight_count if flight_count else None,
            "mean_probability": expected / flight_count if flight_count else None,
        }
