"""Exploratory profiling of raw splits, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.names import LABEL, SPLIT, TRAIN
from labelmill.operators import deliveries, lengths, profiling
from labelmill.operators.filters import filter_splits, filter_labelled
from labelmill.operators.sampling import sample_per_class
from labelmill.runtime import checkpoint_dataframe
from labelmill.sources.csv_delivery import CsvDataset, select_loadable_examples
from labelmill.sources.datasets import write_tables
from labelmill.sources.outputs import require_outputs_exclude_inputs


def explore_splits(dataset: CsvDataset, output_dir: str) -> dict[str, DataFrame]:
    """Profile a raw CSV dataset, write the reports to ``output_dir`` and return them.

    One table of counts by split, class and length feeds ``summary`` (one row per split),
    ``class_counts``, ``length_histogram`` and ``length_density``. Only ``schema`` and ``samples`` rescan
    the records, and no corpus-sized data is cached.
    """
    headers, records = dataset
    require_outputs_exclude_inputs([output_dir], records)
    examples = select_loadable_examples(records)
    counts = checkpoint_dataframe(lengths.length_counts(examples, [SPLIT, LABEL]))
    length_counts = counts.groupBy(SPLIT, "length").agg(F.sum("n").alias("n"))
    class_counts = (
        filter_labelled(counts).groupBy(SPLIT, LABEL).agg(F.sum("n").alias("n_rows"))
    )
    profile = profiling.group_profile(counts)
    reports = {
        "summary": profile.join(deliveries.column_counts(headers), SPLIT).select(
            SPLIT, "n_rows", "n_columns", *profile.drop(SPLIT, "n_rows").columns
        ),
        "schema": deliveries.schema_report(records),
        "samples": sample_per_class(
            filter_splits(examples, TRAIN), key_cols=["file_id", "position"]
        ),
        "class_counts": profiling.with_label_order(class_counts),
        "length_histogram": lengths.length_histogram(length_counts).withColumnRenamed(
            "n", "n_rows"
        ),
        "length_density": lengths.length_density(length_counts),
    }
    return write_tables(reports, output_dir)
