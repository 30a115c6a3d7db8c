"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from labelmill.cli import main
from labelmill.jobs.inference import publish_naive_bayes
from labelmill.plans import streams_sql
from labelmill.plans.side_tables import load_default_cleaner
from labelmill.sources.model_store import load_classifier
from labelmill.sources.tables import read_table, stream_table
from labelmill.streaming import keyed_table
from labelmill.streaming.examples import CsvCleaningJob, ClassProfileJob
from labelmill.streaming.predictions import MetricsTrackingJob
from labelmill.streaming.requests import (
    RequestClassificationJob,
    RejectionCountJob,
    RequestValidationJob,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_tuples,
    write_table,
)


def backdate_file(path, years):
    """Backdate a file's access and modification times to simulate a file restored from an archive."""
    timestamp = time.time() - years * 366 * 24 * 3_600
    os.utime(path, (timestamp, timestamp))


@pytest.fixture
def cleaner(spark, awkward_tables):
    return load_default_cleaner(spark, awkward_tables)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def check(spark, awkward_tables, tmp_path, monkeypatch):
    """Return a helper that streams a table through a job and compares the result with reference SQL.

    The rows are shuffled into three files, each dated a year before the previous one. The job
    fails after writing the second batch but before committing it, and is then restarted.
    """
    monkeypatch.setattr(keyed_table, "ROWS_PER_RANGE", 100)

    def assert_stream_matches_sql(job, table_name, sql):
        table = pq.read_table(f"{awkward_tables}/{table_name}.parquet")
        shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()

        def ingest_part(part):
            pq.write_table(
                table.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
            )
            backdate_file(input_dir / f"{part}.parquet", part)
            return job.catch_up(stream_table(spark, str(tmp_path), table_name))

        def write_then_crash(batch_df, batch_id):
            type(job).write_batch(job, batch_df, batch_id)
            raise InterruptedError("stopped before the commit")

        ingest_part(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(job, "write_batch", write_then_crash)
            ingest_part(1)
        assert_matches_sql(ingest_part(2), sql, awkward_tables)

    return assert_stream_matches_sql


def test_validation_separates_accepted_from_rejected(spark, check, folder, cleaner):
    job = RequestValidationJob(folder, cleaner)
    assert job.result(spark).isEmpty()
    check(job, "text_requests", streams_sql.STREAM_VALIDATE_TEXT)
    assert job.accepted.read(spark).where("status != 'ok'").isEmpty()
    assert job.rejected.read(spark).where("status = 'ok'").isEmpty()


def test_late_and_duplicate_requests_are_counted_once(check, folder, cleaner):
    check(
        RejectionCountJob(folder, cleaner),
        "text_requests",
        streams_sql.STREAM_REJECTION_COUNTS,
    )


def test_requests_are_classified_exactly_once(
    spark, check, folder, cleaner, awkward_tables
):
    publish_naive_bayes(
        read_table(spark, awkward_tables, "examples"), f"{folder}/model", cleaner
    )
    job = RequestClassificationJob(
        folder, load_classifier(spark, f"{folder}/model"), cleaner
    )
    check(job, "text_requests", streams_sql.STREAM_CLASSIFY)


def test_class_profile_updates_incrementally(check, folder, cleaner):
    check(
        ClassProfileJob(folder, cleaner), "examples", streams_sql.STREAM_CLASS_PROFILE
    )


def test_malformed_files_are_quarantined_without_stopping_stream(
    spark, check, folder, cleaner
):
    job = CsvCleaningJob(folder, cleaner, packed=True)
    check(job, "csv_files", streams_sql.STREAM_CLEAN_CSV)
    problems_df = job.quarantine.read(spark).select("problem").distinct()
    assert collect_sorted_tuples(problems_df) == [
        ("no_text_column",),
        ("too_many_fields",),
    ]


def test_newer_predictions_supersede_older_ones(spark, check, folder, awkward_tables):
    job = MetricsTrackingJob(folder, read_table(spark, awkward_tables, "examples"))
    check(job, "predictions", streams_sql.STREAM_MODEL_METRICS)
    keys_df = read_table(spark, awkward_tables, "predictions").select(
        "run_id", "example_id"
    )
    assert job.predictions.read(spark).count() == keys_df.distinct().count()


def test_watch_csv_ingests_each_file_once(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for age_years, name in enumerate(("first", "second")):
        (input_dir / f"{name}.csv").write_text(
            f'emotion,text\njoy,"im the {name}\nfile"\n'
        )
        backdate_file(input_dir / f"{name}.csv", age_years)
        main(["watch-csv", f"--split=train={input_dir}", f"--output={folder}"])
    assert collect_sorted_tuples(
        CsvCleaningJob(folder).result(spark).drop("file_id")
    ) == [
        ("train", "i am the first file", "joy"),
        ("train", "i am the second file", "joy"),
    ]


def test_query_resumes_from_output_with_lexicon_too_large_to_inline(
    spark, tmp_path, folder
):
    tables_dir = tmp_path / "tables"
    (tables_dir / "examples.parquet").mkdir(parents=True)
    write_table(
        tables_dir,
        "contraction_forms",
        [(f"w{i}'s", "a long expansion") for i in range(50_001)],
    )
    for i, text in enumerate(["w7's", "w50000's too"]):
        write_table(tmp_path, "examples", [(i, "train", None, text, "joy")])
        (tmp_path / "examples.parquet").rename(
            tables_dir / f"examples.parquet/{i}.parquet"
        )
        main(
            [
                "query",
                "stream_class_profile",
                f"--tables={tables_dir}",
                f"--output={folder}",
            ]
        )
    job = ClassProfileJob(folder)
    assert collect_sorted_tuples(job.result(spark)) == [
        ("train", "joy", 2, 2, 18.0, 16, 20)
    ]
    assert collect_sorted_tuples(
        job.profile.read(spark).select("batch_id", "n_seen")
    ) == [(0, 1), (1, 2)]


def test_lookup_reads_only_matching_key_ranges(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_RANGE", 50)
    table = keyed_table.KeyedTable(folder, "id long, seen_in long", ["id"])
    for batch_id in range(10):
        new_keys, late_keys = range(30 * batch_id, 30 * batch_id + 30), (
            [3] if batch_id else []
        )
        existing_df = table.lookup(
            create_df(
                spark, [(key * 10**15,) for key in (*late_keys, *new_keys)], "id long"
            ),
            batch_id,
        )
        assert collect_sorted_tuples(existing_df) == [
            (key * 10**15, batch_id - 1) for key in late_keys
        ]
        assert len(existing_df.inputFiles()) <= 2
        table.upsert(
            create_df(
                spark,
                [(key * 10**15, batch_id) for key in (*late_keys, *new_keys)],
                table.schema,
            ),
            batch_id,
        )
    stored_df = table.read(spark)
    assert sorted(collect_sorted_tuples(stored_df)) == [
        (key * 10**15, 9 if key == 3 else key // 30) for key in range(300)
    ]
    rows_per_file = [
        row["count"]
        for row in stored_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert max(rows_per_file) <= 50 and len(rows_per_file) <= 18
