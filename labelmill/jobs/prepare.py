"""Build and refresh the cleaned dataset."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from labelmill.bounded import create_local_df
from labelmill.functions.expressions import sum_or_zero
from labelmill.jobs.clean_files import (
    clean_and_validate_records,
    write_validated_records,
)
from labelmill.jobs.ingest import ingest_splits
from labelmill.names import LABEL, SPLIT, SPLITS, TEXT
from labelmill.operators.cleaning import REJECTION_STATUSES, Cleaner
from labelmill.operators.filters import filter_labelled, select_examples
from labelmill.operators.labels import decode_labels
from labelmill.sources.csv_delivery import is_loadable, read_csv_files
from labelmill.sources.datasets import replace_split, store
from labelmill.sources.outputs import require_outputs_exclude_inputs
from labelmill.sources.paths import cleaned_csv_path, split_path

CLEANED_SCHEMA = f"{SPLIT} string, {TEXT} string, {LABEL} string"


def prepare_dataset(
    encoded_df: DataFrame,
    label_names: DataFrame,
    output_dir: str,
    cleaner: Cleaner = Cleaner(),
) -> DataFrame:
    """Write ``<split>.csv``, clean it into ``<split>_clean.csv``, and return a row count reconciliation.

    Each stage is a single pass that counts its own rows, so rows lost or duplicated between stages show
    up in the reconciliation, which is written to ``<output_dir>/row_account``. Every write overwrites its
    target, so an interrupted job can safely be rerun.
    """
    spark = encoded_df.sparkSession
    observation = Observation()
    ingest_result = ingest_splits(encoded_df, label_names, output_dir)
    paths = {split: split_path(output_dir, split) for split in SPLITS}
    outcome_aggs = [
        agg.alias(f"{split}_{name}")
        for split in SPLITS
        for name, agg in _row_outcome_aggs(split).items()
    ]
    validated_df = clean_and_validate_records(
        read_csv_files(spark, paths), cleaner
    ).observe(observation, *outcome_aggs)
    write_validated_records(
        validated_df,
        (TEXT, LABEL),
        {split: cleaned_csv_path(path) for split, path in paths.items()},
    )

    counts = observation.get
    report = {
        "n_input": [ingest_result.rows_read[split] for split in SPLITS],
        "n_bad_label": [
            ingest_result.rows_read[split] - ingest_result.rows_saved[split]
            for split in SPLITS
        ],
        **{
            name: [counts.get(f"{split}_{name}", 0) for split in SPLITS]
            for name in _row_outcome_aggs(SPLITS[0])
        },
    }
    schema = ", ".join([f"{SPLIT} string", *(f"{name} long" for name in report)])
    return store(
        create_local_df(spark, {SPLIT: SPLITS, **report}, schema).coalesce(1),
        f"{output_dir}/row_account",
    )


def _row_outcome_aggs(split: str) -> dict[str, Column]:
    """Build aggregates for one split's validated records: row counts by outcome and total cleaned length."""
    in_split = F.col(SPLIT) == split
    return {
        **{
            f"n_{status}": F.count_if(in_split & (F.col("problem") == status))
            for status in REJECTION_STATUSES
        },
        "n_clean": F.count_if(in_split & is_loadable()),
        "clean_chars": sum_or_zero(
            F.when(in_split & is_loadable(), F.col("clean_length"))
        ),
    }


def write_cleaned_examples(
    examples: DataFrame, path: str, cleaner: Cleaner = Cleaner()
) -> DataFrame:
    """Write the cleaned examples to a Parquet table partitioned by split, and return it."""
    require_outputs_exclude_inputs([path], examples)
    return store(cleaner.clean(examples.select(SPLIT, TEXT, LABEL)), path, SPLIT)


def overwrite_split(
    batch_df: DataFrame,
    label_names: DataFrame,
    path: str,
    split: str,
    cleaner: Cleaner = Cleaner(),
) -> DataFrame:
    """Overwrite one split's partition of the cleaned table with a new batch of texts and label ids.

    Rows with an invalid label are dropped. Other partitions are not touched, and the operation is
    idempotent. Returns the updated table.
    """
    require_outputs_exclude_inputs([path], batch_df, label_names)
    decoded_df = filter_labelled(decode_labels(batch_df, label_names))
    replace_split(cleaner.clean(select_examples(decoded_df)), path, split)
    return (
        batch_df.sparkSession.read.schema(CLEANED_SCHEMA)
        .parquet(path)
        .select(SPLIT, TEXT, LABEL)
    )
