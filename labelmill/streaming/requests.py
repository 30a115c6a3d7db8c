"""Streaming jobs that process text classification requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.names import TEXT
from labelmill.operators.cleaning import OK, Cleaner
from labelmill.operators.linear_model import TextClassifier
from labelmill.runtime import cached
from labelmill.streaming.job import BATCH_ID_COL, BatchPartitionedTable, StreamJob
from labelmill.streaming.keyed_table import KeyedTable

REQUEST_ID_COL = "request_id"
LATENESS_THRESHOLD = "INTERVAL 10 MINUTES"


class RequestValidationJob(StreamJob):
    """Clean and validate each request, then route it by status to the ``accepted`` or ``rejected`` table."""

    def __init__(self, folder: str, cleaner: Cleaner = Cleaner()):
        super().__init__(folder)
        schema = f"{REQUEST_ID_COL} long, source_id long, clean_text string, clean_length long, status string"
        self.accepted = BatchPartitionedTable(f"{folder}/accepted", schema)
        self.rejected = BatchPartitionedTable(f"{folder}/rejected", schema)
        self._cleaner = cleaner

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        validated = self._cleaner.validate(
            batch.select(REQUEST_ID_COL, "source_id", TEXT)
        ).drop(TEXT)
        with cached(validated):
            self.accepted.write(validated.where(F.col("status") == OK), batch_id)
            self.rejected.write(validated.where(F.col("status") != OK), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return (
            self.accepted.read(spark)
            .unionByName(self.rejected.read(spark))
            .drop(BATCH_ID_COL)
        )


class RejectionCountJob(StreamJob):
    """Count distinct requests by event-time hour and status in the ``hours`` table.

    Requests and their duplicates can arrive arbitrarily late, so no watermark could safely expire
    streaming state. The ``requests`` table tracks the ids already counted instead. Each batch
    upserts totals only for the hours it affects.
    """

    _HOUR = ("event_date", "event_hour", "status")

    def __init__(self, folder: str, cleaner: Cleaner = Cleaner()):
        super().__init__(folder)
        key_schema = "event_date date, event_hour long, status string"
        self.requests = KeyedTable(
            f"{folder}/requests", f"{REQUEST_ID_COL} long", [REQUEST_ID_COL]
        )
        self.hours = KeyedTable(
            f"{folder}/hours", f"{key_schema}, n_requests long, n_late long", self._HOUR
        )
        self._cleaner = cleaner

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        event_time = F.coalesce("sent_at", "received_at")
        events = self._cleaner.validate(batch).select(
            REQUEST_ID_COL,
            event_time.cast("date").alias("event_date"),
            F.hour(event_time).cast("long").alias("event_hour"),
            "status",
            (
                F.col("received_at") > F.col("sent_at") + F.expr(LATENESS_THRESHOLD)
            ).alias("late"),
        )
        with cached(
            _deduplicate_requests(events, batch, self.requests, batch_id)
        ) as new_events:
            self.requests.upsert(new_events.select(REQUEST_ID_COL), batch_id)
            deltas = new_events.groupBy(*self._HOUR).agg(
                F.count("*").alias("n_requests"), F.count_if("late").alias("n_late")
            )
            existing = self.hours.lookup(deltas.select(*self._HOUR), batch_id)
            totals = [F.sum(name).alias(name) for name in ("n_requests", "n_late")]
            self.hours.upsert(
                deltas.unionByName(existing).groupBy(*self._HOUR).agg(*totals), batch_id
            )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.hours.read(spark)


class RequestClassificationJob(StreamJob):
    """Classify valid requests and write one prediction per request id to the ``answers`` table.

    The ``answered`` table tracks the ids already scored, so the job needs no streaming state and
    duplicate deliveries are never rescored, however late they arrive.
    """

    def __init__(
        self, folder: str, classifier: TextClassifier, cleaner: Cleaner = Cleaner()
    ):
        super().__init__(folder)
        schema = f"{REQUEST_ID_COL} long, source_id long, predicted string, probability double"
        self.answers = BatchPartitionedTable(f"{folder}/answers", schema)
        self.answered = KeyedTable(
            f"{folder}/answered", f"{REQUEST_ID_COL} long", [REQUEST_ID_COL]
        )
        self._classifier = classifier
        self._cleaner = cleaner

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        valid_requests = self._cleaner.clean(
            batch.select(REQUEST_ID_COL, "source_id", TEXT)
        )
        new_requests = _deduplicate_requests(
            valid_requests, batch, self.answered, batch_id
        )
        predictions = self.answers.write(
            self._classifier.predict(new_requests).drop(TEXT), batch_id
        )
        self.answered.upsert(predictions.select(REQUEST_ID_COL), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.answers.read(spark).drop(BATCH_ID_COL)


def _deduplicate_requests(
    df: DataFrame, batch: DataFrame, state_table: KeyedTable, batch_id: int
) -> DataFrame:
    """Deduplicate ``df``, derived from ``batch``, by request id and drop ids already in ``state_table``.

    Unlike streaming deduplication, this drops duplicates within each task before the shuffle, so a
    heavily duplicated request does not cause skew on one reducer.
    """
    seen_ids = state_table.lookup(batch.select(REQUEST_ID_COL).distinct(), batch_id)
    return df.dropDuplicates([REQUEST_ID_COL]).join(
        seen_ids, REQUEST_ID_COL, "left_anti"
    )
