"""Size limits on data that every executor must hold in memory. Each is set by a Spark config key."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A size limit above which a job fails fast instead of running its executors out of memory."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


MAX_COEFFICIENTS = Limit("spark.labelmill.maxCoefficients", 10_000_000)
MAX_VOCABULARY_SIZE = Limit("spark.labelmill.maxVocabularySize", 1_000_000)
MAX_SUBWORD_PIECES = Limit("spark.labelmill.maxSubwordPieces", 1_000_000)
MAX_CHECKPOINT_BYTES = Limit("spark.labelmill.maxCheckpointBytes", 1_000_000_000)
