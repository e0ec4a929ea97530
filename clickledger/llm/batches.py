"""Arrow batch size configuration for text sent to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 1024**2

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default suits short rows. With documents, the JVM and each worker would hold several
    copies of a large batch off-heap. The setting does not affect results, and must remain set
    because Spark reads it at execution time.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)
