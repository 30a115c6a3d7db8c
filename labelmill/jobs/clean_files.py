"""Clean the text column of CSV files and write the results as CSV."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.names import SPLIT, TEXT
from labelmill.operators.cleaning import OK, Cleaner
from labelmill.sources.csv_delivery import (
    QUARANTINE_COLUMNS,
    CsvDataset,
    column_value,
    columns_by_split,
    is_loadable,
    open_csv_dataset,
    build_string_schema,
)
from labelmill.sources.csv_export import QuarantineSpec, read_export, write_splits
from labelmill.sources.datasets import store_splits
from labelmill.sources.outputs import require_outputs_exclude_inputs
from labelmill.sources.paths import (
    sibling_path,
    cleaned_csv_path,
    require_disjoint_paths,
)


@dataclass(frozen=True)
class CleanedCsv:
    """The cleaned CSV's path and rows, and the quarantined records with their ``problem``."""

    path: str
    rows: DataFrame
    set_aside: DataFrame


def clean_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    cleaner: Cleaner = Cleaner(),
) -> CleanedCsv:
    """Clean the ``text`` column of a CSV file or folder. All other columns pass through.

    The output is ``<stem>_clean<suffix>`` next to the input, or ``output_path`` with the suffix
    ``.csv``. Rejected records are quarantined in a sibling Parquet table ending in ``_set_aside``.
    """
    target = cleaned_csv_path(input_path, output_path)
    for write_path in (target, _quarantine_path(target)):
        require_disjoint_paths(input_path, write_path)
    (column_names,) = clean_csv_splits(
        open_csv_dataset(spark, {"": input_path}), {"": target}, cleaner
    )
    cleaned_df = read_export(spark, target, build_string_schema(column_names))
    return CleanedCsv(target, cleaned_df, spark.read.parquet(_quarantine_path(target)))


def clean_csv_splits(
    dataset: CsvDataset, targets: Mapping[str, str], cleaner: Cleaner = Cleaner()
) -> dict[tuple[str, ...], list[str]]:
    """Clean any number of splits as ``clean_csv`` does. ``targets`` maps each split to its output path.

    Splits with the same schema are cleaned in one pass. Returns the splits grouped by column names.
    """
    require_outputs_exclude_inputs(
        [*targets.values(), *map(_quarantine_path, targets.values())], dataset.records
    )
    split_columns = columns_by_split(dataset.headers)
    splits_by_schema = defaultdict(list)
    for split in targets:
        splits_by_schema[split_columns.get(split, (TEXT,))].append(split)
    for column_names, splits in splits_by_schema.items():
        validated_df = clean_and_validate_records(
            dataset.records.where(F.col(SPLIT).isin(splits)), cleaner
        )
        write_validated_records(
            validated_df, column_names, {split: targets[split] for split in splits}
        )
    return dict(splits_by_schema)


def clean_and_validate_records(records: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Add ``clean_text`` and ``clean_length``, and set ``problem`` to the rejection status for invalid text."""
    text_df = records.withColumn(TEXT, F.when(is_loadable(), column_value(TEXT)))
    rejection = F.when(is_loadable() & (F.col("status") != OK), F.col("status"))
    return (
        cleaner.validate(text_df)
        .withColumn("problem", F.coalesce("problem", rejection))
        .drop(TEXT, "status")
    )


def write_validated_records(
    validated_df: DataFrame, names: Sequence[str], targets: Mapping[str, str]
) -> None:
    """Write each split's valid records as CSV with the columns in ``names``, and quarantine invalid ones."""
    splits = list(targets)

    def write_quarantine(df: DataFrame) -> None:
        store_splits(df, lambda split: _quarantine_path(targets[split]), splits)

    has_problem = F.col("problem").isNotNull()
    columns = {
        name: F.col("clean_text") if name == TEXT else column_value(name)
        for name in names
    }
    quarantine_spec = QuarantineSpec(
        F.when(has_problem, F.struct(*QUARANTINE_COLUMNS)), write_quarantine
    )
    write_splits(
        validated_df.where(is_loadable() | has_problem),
        targets.__getitem__,
        splits,
        columns,
        quarantine_spec,
    )


def _quarantine_path(target: str) -> str:
    return sibling_path(target, "_set_aside")
