"""Storage of evaluation metrics alongside a model."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rookery.sources import files

log = logging.getLogger(__name__)


def report_metrics(metrics: DataFrame, folder: str) -> None:
    """Log the single row of ``metrics`` and save it as ``quality.json`` in the model's folder."""
    metrics_json = json.dumps(metrics.first().asDict())
    files.create_text(metrics.sparkSession, f"{folder}/quality.json", metrics_json)
    log.info("quality of the model in %s: %s", folder, metrics_json)


def read_metrics(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metrics saved by ``report_metrics``."""
    return json.loads(files.read_text(spark, f"{folder}/quality.json"))
