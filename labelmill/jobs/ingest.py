"""Ingest a published dataset or raw CSV files, quarantining invalid records."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from labelmill.functions.expressions import column_named
from labelmill.names import LABEL, SPLIT, SPLITS, TEXT
from labelmill.operators.filters import filter_splits
from labelmill.operators.labels import DECODED, decode_labels
from labelmill.sources.csv_delivery import (
    select_loadable_examples,
    select_quarantined_records,
    rejected_files,
)
from labelmill.sources.csv_export import (
    QuarantineSpec,
    read_exported_splits,
    write_splits,
)
from labelmill.sources.datasets import store
from labelmill.sources.outputs import require_outputs_exclude_inputs
from labelmill.sources.paths import split_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Per-split row counts and output tables from ``ingest_splits``."""

    rows_read: dict[str, int]
    rows_saved: dict[str, int]
    examples: DataFrame
    bad_labels: DataFrame


def ingest_splits(
    encoded_df: DataFrame, label_names: DataFrame, output_dir: str
) -> IngestResult:
    """Decode the label ids of the three splits and write each to ``<output_dir>/<split>.csv``.

    Rows with a missing or unknown label id are quarantined in ``<output_dir>/bad_labels``. The input is
    scanned once, and row counts are collected in the same pass.
    """
    require_outputs_exclude_inputs([output_dir], encoded_df, label_names)
    spark = encoded_df.sparkSession
    observation = Observation()
    is_decoded = F.col("status") == DECODED
    decoded_df = decode_labels(filter_splits(encoded_df, *SPLITS), label_names).observe(
        observation,
        *[F.count_if(F.col(SPLIT) == split).alias(f"{split}_read") for split in SPLITS],
        *[
            F.count_if(is_decoded & (F.col(SPLIT) == split)).alias(f"{split}_saved")
            for split in SPLITS
        ],
    )
    invalid_row = F.when(
        ~is_decoded, F.struct(*map(column_named, decoded_df.drop(LABEL).columns))
    )
    quarantine = QuarantineSpec(
        invalid_row, lambda df: store(df, f"{output_dir}/bad_labels")
    )
    write_splits(
        decoded_df,
        partial(split_path, output_dir),
        SPLITS,
        {TEXT: F.col(TEXT), LABEL: F.col(LABEL)},
        quarantine,
    )
    counts = observation.get
    return IngestResult(
        {split: counts.get(f"{split}_read", 0) for split in SPLITS},
        {split: counts.get(f"{split}_saved", 0) for split in SPLITS},
        read_exported_splits(
            spark, output_dir, SPLITS, f"{TEXT} string, {LABEL} string"
        ),
        spark.read.schema(decoded_df.drop(LABEL).schema).parquet(
            f"{output_dir}/bad_labels"
        ),
    )


def load_csv_examples(records: DataFrame, report_dir: str) -> DataFrame:
    """Write the ``quarantine`` and ``rejected_files`` reports, and return the loadable CSV examples."""
    require_outputs_exclude_inputs([report_dir], records)
    quarantine_df = store(
        select_quarantined_records(records), f"{report_dir}/quarantine"
    )
    store(rejected_files(quarantine_df), f"{report_dir}/rejected_files")
    logger.info("Rejected files and overlong records are listed in %s", report_dir)
    return select_loadable_examples(records)
