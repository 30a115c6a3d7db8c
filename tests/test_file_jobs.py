"""Tests for file-based jobs, run through the CLI. All text data is synthetic."""

import csv

import pytest
from pyspark.errors import PySparkException

from labelmill.cli import main
from labelmill.jobs import clean_files, prepare
from labelmill.operators.labels import decode_labels
from tests.support import create_df, collect_sorted_tuples

LABEL_NAMES = [(1, "fear"), (0, "joy")]
CODED_ROWS_BY_SPLIT = {
    "train": [
        ("im so GLAD,really!!!", 0),
        ("NA", 1),
        ("short", 1),
        ("x" * 301, 0),
        ("bad", -1),
    ],
    "validation": [("no label on this one", None)],
    "test": [('a "quoted"\r\nline break', 1)],
}


def read_exported_csv(export_dir):
    """Read an export with Python's csv module and return the header followed by the sorted records."""
    headers, rows = set(), []
    for part_file in export_dir.glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as f:
            header, *records = map(tuple, csv.reader(f))
        headers.add(header)
        rows += records
    (header,) = headers
    return [header, *sorted(rows)]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Write a label-encoded Parquet dataset and return the CLI arguments to read it."""
    dataset_dir = tmp_path_factory.mktemp("published")
    create_df(spark, LABEL_NAMES, "label long, emotion string").write.parquet(
        f"{dataset_dir}/names"
    )
    for split, rows in CODED_ROWS_BY_SPLIT.items():
        create_df(spark, rows, "text string, label long").write.parquet(
            f"{dataset_dir}/{split}"
        )
    return [
        f"--label-names={dataset_dir}/names",
        *(f"--split={name}={dataset_dir}/{name}" for name in CODED_ROWS_BY_SPLIT),
    ]


def test_ingest_writes_each_split_and_quarantines_bad_labels(
    spark, published, tmp_path, capsys
):
    main(["ingest", *published, f"--output={tmp_path}/new"])
    assert (
        capsys.readouterr().out == "train: 4 rows\nvalidation: 0 rows\ntest: 1 rows\n"
    )
    assert read_exported_csv(tmp_path / "new/test.csv") == [
        ("text", "emotion"),
        (CODED_ROWS_BY_SPLIT["test"][0][0], "fear"),
    ]
    bad_labels_df = spark.read.parquet(f"{tmp_path}/new/bad_labels").select(
        "label", "status"
    )
    assert collect_sorted_tuples(bad_labels_df) == [(None, "missing"), (-1, "unknown")]


@pytest.mark.parametrize("label", [None, -1, 2])
def test_strict_decoding_fails_on_a_bad_label(spark, label):
    encoded_df = create_df(spark, [(0,), (label,)], "label long")
    with pytest.raises(PySparkException, match="Cannot decode"):
        decode_labels(
            encoded_df,
            create_df(spark, LABEL_NAMES, "label long, emotion string"),
            strict=True,
        ).count()


def test_prepare_rerun_after_interruption_reconciles_row_counts(
    spark, published, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    command = ["prepare", *published, f"--output={tmp_path}"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(clean_files, "store_splits", raise_interrupted)
        main(command)
    main(command)
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/row_account")) == [
        ("test", 1, 0, 0, 0, 0, 1, 21),
        ("train", 5, 1, 1, 1, 1, 1, 21),
        ("validation", 1, 1, 0, 0, 0, 0, 0),
    ]
    assert read_exported_csv(tmp_path / "train_clean.csv")[1:] == [
        ("i am so glad, really!", "joy")
    ]


def test_clean_csv_preserves_other_columns_and_input_file(spark, tmp_path):
    source = tmp_path / "train.csv"
    content = (
        "id,text,note\n007,i dont like it, as is \n8,short,NA\n9,one field,too,many\n"
    )
    source.write_text(content)
    main(["clean-csv", "-i", str(source)])
    main(["clean-csv", "-i", str(source), "-o", f"{tmp_path}/a/b.txt", "--min-len=1"])

    expected = [("id", "text", "note"), ("007", "i do not like it", " as is ")]
    assert read_exported_csv(tmp_path / "train_clean.csv") == expected
    assert read_exported_csv(tmp_path / "a/b.csv") == [*expected, ("8", "short", "")]
    quarantine_df = spark.read.parquet(f"{tmp_path}/train_clean_set_aside").select(
        "problem", "record"
    )
    assert collect_sorted_tuples(quarantine_df) == [
        ("too_many_fields", "9,one field,too,many"),
        ("too_short", "8,short,NA"),
    ]
    with pytest.raises(ValueError, match="overlaps"):
        main(["clean-csv", "-i", str(source), "-o", str(source)])
    assert source.read_text() == content


def test_clean_csv_preserves_columns_differing_by_case_and_reports_empty_files(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "text,split,Text\nim long enough to stay,x,AS IS\n"
    )
    (tmp_path / "in/no bytes.csv").touch()
    result = clean_files.clean_csv(spark, f"{tmp_path}/in")
    assert read_exported_csv(tmp_path / "in_clean") == [
        ("text", "split", "Text"),
        ("i am long enough to stay", "x", "AS IS"),
    ]
    assert (
        collect_sorted_tuples(result.rows)
        == read_exported_csv(tmp_path / "in_clean")[1:]
    )
    (rejected,) = result.set_aside.collect()
    assert (
        rejected.file_id.endswith("in/no%20bytes.csv")
        and rejected.problem == "no_text_column"
    )


@pytest.mark.parametrize(
    "command",
    [
        "ingest --split=train={0} --label-names=names --output={0}",
        "prepare --split=train=raw --label-names={0}/names --output={0}",
        "refresh --split=test={0} --label-names=names --output={0}/inside",
        "load-csv --split=train={0}/*.csv --output=file://{0}",
        "explore --split=train={0} --output={0}",
        "watch-csv --split=train={0} --output={0}/job",
        "baseline --examples=examples --rules={0}/rules --output={0}",
        "classify --requests=requests --model={0} --output={0}",
        "encode --examples={0} --label-names=names --subwords=pieces --output={0}",
        "score --examples=examples --label-names=names --subwords=pieces --checkpoint={0}/m.onnx --output={0}",
        "query oversample --tables={0} --output={0}/examples.parquet",
        "query lowercase --tables={0} --save-as={0}/examples.parquet",
    ],
    ids=lambda command: command.split()[0],
)
def test_commands_reject_overlapping_input_and_output_paths(spark, tmp_path, command):
    with pytest.raises(ValueError, match="overlaps"):
        main(command.format(tmp_path).split())


def test_job_rejects_overwriting_source_directory_of_input_df(spark, tmp_path):
    rows = [("train", "a text that is long enough", "joy")]
    stored_df = prepare.write_cleaned_examples(
        create_df(spark, rows, prepare.CLEANED_SCHEMA), f"{tmp_path}/my table"
    )
    with pytest.raises(ValueError, match="overlaps"):
        prepare.write_cleaned_examples(stored_df, f"{tmp_path}/my table/")
    assert collect_sorted_tuples(stored_df) == rows


def test_failed_refresh_preserves_existing_partition(spark, tmp_path):
    rows = [("test", "an older text of the split", "joy")]
    prepare.write_cleaned_examples(
        create_df(spark, rows, prepare.CLEANED_SCHEMA), str(tmp_path)
    )
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('unreadable')) AS text", "id AS label"
    )
    with pytest.raises(PySparkException, match="unreadable"):
        prepare.overwrite_split(
            failing_df,
            create_df(spark, LABEL_NAMES, "label long, emotion string"),
            str(tmp_path),
            "test",
        )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path)).select("split", "text", "emotion")
        )
        == rows
    )
    assert not list(tmp_path.glob(".staging*"))


def test_refresh_overwrites_only_partitions_of_input_splits(spark, published, tmp_path):
    rows = [
        (split, f"an older text of {split}", "joy")
        for split in (*CODED_ROWS_BY_SPLIT, "other")
    ]
    prepare.write_cleaned_examples(
        create_df(spark, rows, prepare.CLEANED_SCHEMA), str(tmp_path)
    )
    other_partition_files = sorted((tmp_path / "split=other").iterdir())
    for _ in range(2):
        main(["refresh", *published, f"--output={tmp_path}"])
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)).select("split", "text")
    ) == [
        ("other", "an older text of other"),
        ("test", 'a "quoted" line break'),
        ("train", "i am so glad, really!"),
    ]
    assert sorted((tmp_path / "split=other").iterdir()) == other_partition_files


@pytest.fixture
def delivery(tmp_path):
    """Write input CSV files and return the CLI arguments to read them."""
    (tmp_path / "train").mkdir()
    (tmp_path / "train/a.csv").write_text(
        "text,emotion\nx,joy\nxx,joy\nxxx,joy\nxxxx,joy\n"
    )
    (tmp_path / "train/b.csv").write_text("sentence\nlost\n")
    (tmp_path / "test.csv").write_text("emotion,text\nfear,\n")
    return [f"--split=train={tmp_path}/train", f"--split=test={tmp_path}/test.csv"]


def test_explore_writes_all_reports(spark, delivery, tmp_path):
    main(["explore", *delivery, f"--output={tmp_path}/out"])
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/summary")) == [
        ("test", 1, 2, 1, 1, "fear", "fear", None, None, None, None),
        ("train", 4, 2, 0, 1, "joy", "joy", 2.5, 1.75, 2.5, 3.25),
    ]
    expected_counts = {
        "schema": 7,
        "samples": 3,
        "class_counts": 2,
        "length_histogram": 30,
        "length_density": 200,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_load_csv_assigns_unique_ids_and_reports_rejected_files(
    spark, delivery, tmp_path
):
    main(["load-csv", *delivery, f"--output={tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out/examples")
        .select("example_id")
        .distinct()
        .count()
        == 5
    )
    (rejected,) = spark.read.parquet(f"{tmp_path}/out/rejected_files").collect()
    assert rejected.file_id.endswith("train/b.csv")


def test_query_command_runs_named_query(spark, small_tables, tmp_path):
    main(
        [
            "query",
            "distinct_labels",
            f"--tables={small_tables}",
            f"--save-as={tmp_path}/labels",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/labels").count() == 6
