"""Queries that run a streaming job over all available data in a table and return its stored output.

Rerunning a query with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from labelmill.jobs.inference import publish_naive_bayes
from labelmill.plans.side_tables import load_default_cleaner
from labelmill.runtime import unique_folder_path
from labelmill.sources.model_store import load_classifier, load_cleaner
from labelmill.sources.tables import read_table, read_texts, stream_table
from labelmill.streaming.examples import CsvCleaningJob, ClassProfileJob
from labelmill.streaming.job import has_started
from labelmill.streaming.predictions import MetricsTrackingJob
from labelmill.streaming.requests import (
    RequestClassificationJob,
    RejectionCountJob,
    RequestValidationJob,
)


def stream_validate_text(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming texts and write valid and rejected records to separate tables."""
    job = RequestValidationJob(
        output or unique_folder_path(spark, "validated"),
        load_default_cleaner(spark, sf_dir),
    )
    return job.catch_up(stream_table(spark, sf_dir, "text_requests"))


def stream_clean_csv(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each incoming CSV file and append its records to the cleaned dataset exactly once."""
    folder = output or unique_folder_path(spark, "cleaned-files")
    job = CsvCleaningJob(folder, load_default_cleaner(spark, sf_dir), packed=True)
    return job.catch_up(stream_table(spark, sf_dir, "csv_files"))


def stream_class_profile(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each class's total and retained row counts and cleaned length statistics."""
    job = ClassProfileJob(
        output or unique_folder_path(spark, "profile"),
        load_default_cleaner(spark, sf_dir),
    )
    return job.catch_up(stream_table(spark, sf_dir, "examples"))


def stream_rejection_counts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Count accepted and rejected requests per hour, handling late and duplicate events."""
    job = RejectionCountJob(
        output or unique_folder_path(spark, "rejections"),
        load_default_cleaner(spark, sf_dir),
    )
    return job.catch_up(stream_table(spark, sf_dir, "text_requests"))


def stream_classify(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each valid request exactly once, using a naive Bayes model saved before the first run."""
    folder = output or unique_folder_path(spark, "answers")
    model_path = f"{folder}/model"
    if not has_started(spark, folder):
        publish_naive_bayes(
            read_texts(spark, sf_dir, "examples"),
            model_path,
            load_default_cleaner(spark, sf_dir),
        )
    job = RequestClassificationJob(
        folder, load_classifier(spark, model_path), load_cleaner(spark, model_path)
    )
    return job.catch_up(stream_table(spark, sf_dir, "text_requests"))


def stream_model_metrics(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each run's accuracy and macro-F1, with newer predictions replacing older ones."""
    job = MetricsTrackingJob(
        output or unique_folder_path(spark, "metrics"),
        read_table(spark, sf_dir, "examples"),
    )
    return job.catch_up(stream_table(spark, sf_dir, "predictions"))
