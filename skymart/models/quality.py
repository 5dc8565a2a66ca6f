"""Model evaluation metrics and reporting."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.sources.files import Folder

log = logging.getLogger(__name__)

Quality = dict[str, float | None]


class EvaluationResult(NamedTuple):
    """A model's stored output and its evaluation metrics on held-out data."""

    rows: DataFrame
    quality: Quality


def sum_absolute_errors(*prediction_cols: str) -> list[Column]:
    """Return aggregate expressions for each prediction column's total absolute error against ``actual``."""
    return [
        F.sum(F.abs(F.col(column) - F.col("actual"))).alias(f"{column}_error")
        for column in prediction_cols
    ]


def report_quality(spark: SparkSession, path: str, metrics: Quality) -> Quality:
    """Log the figures and keep them as ``quality.json`` beside the model's other output in ``path``."""
    metrics_json = json.dumps(metrics)
    Folder(spark, path).create_text("quality.json", metrics_json)
    log.info("Quality of the model in %s: %s", path, metrics_json)
    return metrics
