"""Incrementally update model metrics from a stream of predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.expressions import explode_records
from labelmill.names import KEY, LABEL, SPLIT
from labelmill.operators import evaluation
from labelmill.operators.evaluation import RECENCY_COLS, RUN
from labelmill.operators.filters import filter_labelled
from labelmill.runtime import cached
from labelmill.streaming.job import BatchPartitionedTable, StreamJob
from labelmill.streaming.keyed_table import KeyedTable


class MetricsTrackingJob(StreamJob):
    """Track accuracy and macro-F1 per run and split, writing a new ``metrics`` snapshot for each batch.

    Each batch upserts the predictions that are newer than the stored ones into ``predictions``.
    Each upsert increments the ``confusion`` count for the new prediction and decrements the count
    for the one it replaces, so earlier predictions are never re-aggregated. The first batch stores
    the ground-truth labels by key; later batches do not read ``examples``.
    """

    def __init__(self, folder: str, examples: DataFrame):
        super().__init__(folder)
        self.truth = KeyedTable(
            f"{folder}/truth", f"{KEY} long, {SPLIT} string, {LABEL} string", [KEY]
        )
        self.predictions = KeyedTable(
            f"{folder}/predictions",
            f"{RUN} long, {KEY} long, scored_at timestamp_ntz, prediction_id long, predicted string",
            [RUN, KEY],
        )
        self.confusion = BatchPartitionedTable(
            f"{folder}/confusion",
            f"{RUN} long, {SPLIT} string, {LABEL} string, predicted string, n_rows long",
        )
        self.metrics = BatchPartitionedTable(
            f"{folder}/metrics",
            f"{RUN} long, {SPLIT} string, n_scored long, accuracy double, macro_f1 double",
        )
        self._examples = examples

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self.truth.upsert(
                filter_labelled(self._examples).select(KEY, SPLIT, LABEL), batch_id
            )
        latest = evaluation.latest_predictions(
            batch.select(RUN, KEY, *RECENCY_COLS, "predicted")
        )
        with cached(latest) as incoming, cached(
            self._winners(incoming, batch_id)
        ) as updates:
            self.predictions.upsert(updates, batch_id)
            counts = self.confusion.write(
                self._confusion_after(updates, batch_id), batch_id
            )
        self.metrics.write(evaluation.overall_metrics(counts), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.metrics.latest(spark)

    def _winners(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return predictions that are new or newer than the stored ones, with the previous value in ``replaced``."""
        existing = self.predictions.lookup(incoming.select(RUN, KEY), batch_id).select(
            RUN,
            KEY,
            F.struct(*RECENCY_COLS).alias("since"),
            F.col("predicted").alias("replaced"),
        )
        is_newer = F.col("since").isNull() | (F.struct(*RECENCY_COLS) > F.col("since"))
        return incoming.join(existing, [RUN, KEY], "left").where(is_newer).drop("since")

    def _confusion_after(self, updates: DataFrame, batch_id: int) -> DataFrame:
        deltas = explode_records(
            [
                {"predicted": F.col("predicted"), "n_rows": 1},
                {"predicted": F.col("replaced"), "n_rows": -1},
            ]
        )
        ground_truth = self.truth.lookup(updates.select(KEY).distinct(), before_batch=1)
        return (
            evaluation.join_ground_truth(updates.select(RUN, KEY, deltas), ground_truth)
            .drop(KEY)
            .unionByName(self.confusion.previous_batch(updates.sparkSession, batch_id))
            .groupBy(RUN, SPLIT, LABEL, "predicted")
            .agg(F.sum("n_rows").alias("n_rows"))
            .where(F.col("n_rows") != 0)
        )
