"""Queries that sample, split and rebalance the examples. All are deterministic."""

from pyspark.sql import DataFrame, SparkSession

from labelmill.names import KEY, LABEL, SPLIT, TEXT
from labelmill.operators import rebalancing, sampling, synthesis
from labelmill.operators.filters import training_rows
from labelmill.runtime import unique_folder_path
from labelmill.sources.datasets import store
from labelmill.sources.outputs import require_outputs_exclude_inputs
from labelmill.sources.tables import read_table


def _read_training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return training_rows(read_table(spark, sf_dir, "examples")).select(KEY, TEXT, LABEL)


def _resolve_output_folder(
    spark: SparkSession, sf_dir: str, output: str | None, purpose: str
) -> str:
    folder = output or unique_folder_path(spark, purpose)
    require_outputs_exclude_inputs([folder], read_table(spark, sf_dir, "examples"))
    return folder


def sample_per_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample three training examples per emotion for a spot check."""
    sampled_df = sampling.sample_per_class(_read_training_rows(spark, sf_dir))
    return sampled_df.select(LABEL, "pick", "heading", KEY, TEXT)


def stratified_split(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Split each emotion 8:1:1, write the examples partitioned by new split and return the assignments."""
    assigned_df = sampling.stratified_split(
        read_table(spark, sf_dir, "examples").drop(SPLIT)
    )
    stored_df = store(
        assigned_df,
        _resolve_output_folder(spark, sf_dir, output, "stratified"),
        "new_split",
    )
    return stored_df.select(KEY, LABEL, "new_split")


def approx_stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the examples approximately 8:1:1. Assignments are stable as the corpus grows."""
    assigned_df = sampling.approx_stratified_split(
        read_table(spark, sf_dir, "examples")
    )
    return assigned_df.select(KEY, LABEL, "new_split")


def oversample(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a training set oversampled to the largest class size and return each row's copy count."""
    copy_counts_df = rebalancing.oversample(_read_training_rows(spark, sf_dir))
    store(
        rebalancing.repeat_rows(copy_counts_df),
        _resolve_output_folder(spark, sf_dir, output, "oversampled"),
    )
    return copy_counts_df.select(KEY, LABEL, "copies")


def undersample(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a training set undersampled to the smallest class size and return each row's ``kept`` flag."""
    flagged_df = rebalancing.undersample(_read_training_rows(spark, sf_dir))
    store(
        flagged_df.where("kept").drop("kept"),
        _resolve_output_folder(spark, sf_dir, output, "undersampled"),
    )
    return flagged_df.select(KEY, LABEL, "kept")


def approx_undersample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the training rows to keep when undersampling to approximately the smallest class size."""
    return rebalancing.approx_undersample(_read_training_rows(spark, sf_dir)).drop(TEXT)


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight each training row by inverse class frequency so that all emotions contribute equally."""
    return rebalancing.class_weights(_read_training_rows(spark, sf_dir)).drop(TEXT)


def synthesize_minority_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balance the training set with synthetic texts, each spliced from two texts of the same emotion."""
    return synthesis.with_synthetic_rows(_read_training_rows(spark, sf_dir))
