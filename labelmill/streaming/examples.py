"""Streaming jobs over labelled examples that arrive as rows or as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.names import LABEL, SPLIT, TEXT
from labelmill.operators.cleaning import OK, Cleaner
from labelmill.runtime import cached
from labelmill.sources.csv_delivery import (
    select_loadable_examples,
    parse_files,
    select_quarantined_records,
    read_arrived_files,
)
from labelmill.streaming.job import BATCH_ID_COL, BatchPartitionedTable, StreamJob


class CsvCleaningJob(StreamJob):
    """Append the cleaned records of each new CSV file to the ``cleaned`` table, partitioned by split.

    Files without a text column and records with too many fields go to ``quarantine`` without failing the
    job. The input stream comes from ``watch_csv_files`` or, with ``packed``, has one whole file per row.
    """

    def __init__(self, folder: str, cleaner: Cleaner = Cleaner(), packed: bool = False):
        super().__init__(folder)
        self._parse = parse_files if packed else read_arrived_files
        file_key_schema = f"file_id {'long' if packed else 'string'}, {SPLIT} string"
        self.cleaned = BatchPartitionedTable(
            f"{folder}/cleaned",
            f"{file_key_schema}, {TEXT} string, {LABEL} string",
            [SPLIT],
        )
        self.quarantine = BatchPartitionedTable(
            f"{folder}/quarantine",
            f"{file_key_schema}, position long, is_header boolean, problem string, header array<string>, "
            "record string",
        )
        self._cleaner = cleaner

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._parse(batch_df)) as records:
            examples = select_loadable_examples(records).drop("position")
            self.cleaned.write(self._cleaner.clean(examples), batch_id)
            self.quarantine.write(select_quarantined_records(records), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.cleaned.read(spark).drop(BATCH_ID_COL)


class ClassProfileJob(StreamJob):
    """Maintain the ``profile`` table: total and valid row counts and cleaned length statistics per class.

    Each batch merges its aggregates with the previous batch's and publishes a new snapshot with one row
    per split and class. Readers use the highest ``batch_id`` and never see a partial write.
    """

    def __init__(self, folder: str, cleaner: Cleaner = Cleaner()):
        super().__init__(folder)
        self.profile = BatchPartitionedTable(
            f"{folder}/profile",
            f"{SPLIT} string, {LABEL} string, n_seen long, n_kept long, "
            "mean_len double, min_len long, max_len long, total_len long",
        )
        self._cleaner = cleaner

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status") == OK
        valid_length = F.when(is_valid, F.col("clean_length"))
        row_metrics = self._cleaner.validate(batch_df).select(
            SPLIT,
            LABEL,
            F.lit(1).alias("n_seen"),
            is_valid.cast("long").alias("n_kept"),
            *[valid_length.alias(name) for name in ("min_len", "max_len", "total_len")],
        )
        previous_profile = self.profile.previous_batch(
            batch_df.sparkSession, batch_id
        ).drop("mean_len")
        aggregations = [
            *[F.sum(name).alias(name) for name in ("n_seen", "n_kept", "total_len")],
            F.try_divide(F.sum("total_len"), F.sum("n_kept")).alias("mean_len"),
            F.min("min_len").alias("min_len"),
            F.max("max_len").alias("max_len"),
        ]
        self.profile.write(
            row_metrics.unionByName(previous_profile)
            .groupBy(SPLIT, LABEL)
            .agg(*aggregations),
            batch_id,
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.profile.latest(spark).drop("total_len")
