"""Thresholds for sizing tasks and choosing between cheaper and skew-resistant plans. None affects results."""

from pyspark.sql import SparkSession

# Maximum size of a broadcast lookup table, measured as serialized JSON.
BROADCAST_BYTES = "spark.skymart.broadcastBytes"
# Maximum number of rows per key sent to a single task.
GROUP_ROWS = "spark.skymart.groupRows"
# Target rows per task when rows are wide or fan out, which makes size on disk a poor estimate of the workload.
TASK_ROWS = "spark.skymart.taskRows"

_DEFAULTS = {
    BROADCAST_BYTES: 64 * 1024 * 1024,
    GROUP_ROWS: 500_000,
    TASK_ROWS: 250_000,
}


def limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's value for one of the config keys above, or its default if unset."""
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))
