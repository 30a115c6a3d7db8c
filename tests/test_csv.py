"""Tests for CSV ingestion and export. The malformed files are synthetic."""

import csv
import random
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from labelmill.operators.cleaning import Cleaner
from labelmill.operators.deliveries import schema_report, split_shapes
from labelmill.sources import csv_blocks, csv_delivery, csv_export, paths
from labelmill.sources.tables import SCHEMAS
from labelmill.streaming.examples import CsvCleaningJob
from tests.awkward import generate_edge_case_texts, csv_text
from tests.support import create_df, collect_ordered_by_id, texts, collect_sorted_tuples

FILES = [
    (
        1,
        "train",
        'text,emotion\r\n"a, ""b""\r\nc",joy\r\n\r\n x\\ ,"NA"\nshort\nx,y,\n',
    ),
    (2, "train", '\ufeff"emotion",text,note\nfear,5" disk,-12'),
    (3, "train", "sentence,emotion\nlost,joy\n"),
    (4, "test", ""),
]


@pytest.fixture
def records(spark):
    return csv_delivery.parse_files(create_df(spark, FILES, SCHEMAS["csv_files"]))


def test_each_file_is_parsed_with_its_own_header(records):
    assert collect_sorted_tuples(
        csv_delivery.select_loadable_examples(records).drop("split")
    ) == [
        (1, 1, 'a, "b"\r\nc', "joy"),
        (1, 2, " x\\ ", None),
        (1, 3, "short", None),
        (2, 1, '5" disk', "fear"),
    ]


def test_invalid_records_are_quarantined_unchanged(records):
    assert collect_sorted_tuples(
        csv_delivery.select_quarantined_records(records).select(
            "file_id", "problem", "record"
        )
    ) == [
        (1, "too_many_fields", "x,y,"),
        (3, "no_text_column", "lost,joy"),
        (3, "no_text_column", "sentence,emotion"),
        (4, "no_text_column", None),
    ]
    rejected = [(3, "train", ["sentence", "emotion"]), (4, "test", [])]
    assert collect_sorted_tuples(csv_delivery.rejected_files(records)) == rejected
    assert collect_sorted_tuples(split_shapes(records)) == [
        ("test", 1, 1, 0, 0, 0),
        ("train", 3, 1, 4, 1, 3),
    ]


def test_schema_report_flags_missing_extra_and_numeric_columns(records):
    assert collect_sorted_tuples(schema_report(records).where("NOT ok").drop("ok")) == [
        (2, "note", "integer", None),
        (3, "sentence", "string", None),
        (3, "text", None, "string"),
        (4, "emotion", None, "string"),
        (4, "text", None, "string"),
    ]


@pytest.fixture
def tiny_blocks(configure):
    configure({"spark.sql.files.maxPartitionBytes": 2_000})


@pytest.mark.parametrize("whole_file_bytes", [10**9, 100], ids=["whole", "in blocks"])
def test_parsing_matches_python_csv_module(
    spark, tmp_path, tiny_blocks, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_delivery, "WHOLE_FILE_BYTES", whole_file_bytes)
    values = [value or "" for value in generate_edge_case_texts(400)] + [
        'many "lines"\n\n' * 500
    ]
    rows = [["id", "text"], *([str(i), value] for i, value in enumerate(values))]
    rows_by_file = {"lf.csv": rows, "crlf.csv": rows, "small.csv": rows[:3]}
    for name, file_rows in rows_by_file.items():
        line_ending = "\r\n" if name == "crlf.csv" else "\n"
        (tmp_path / name).write_bytes(
            (line_ending + csv_text(file_rows, line_ending)).encode()
        )

    parsed_rows = csv_delivery.read_csv_files(spark, {"train": str(tmp_path)}).collect()
    for name, file_rows in rows_by_file.items():
        file_records = sorted(
            (r.position, r.is_header, r.fields)
            for r in parsed_rows
            if r.file_id.endswith("/" + name)
        )
        assert [fields for _, _, fields in file_records] == file_rows
        assert [fields for _, is_header, fields in file_records if is_header] == [
            rows[0]
        ]
    assert all(row.header == rows[0] and row.problem is None for row in parsed_rows)


def generate_quoting_edge_case_files():
    plain = "a plain line of text,joy\n" * 200
    rng = random.Random(5)
    files = [
        f'text,emotion\na 5" disk and no more,joy\n{plain}',
        f'text,emotion\na 5" disk comes first,joy\n{plain}a 3" disk comes last,fear',
        f'text,emotion\r\n"quoted line breaks\r\n{plain}",joy\r\n{plain}"two short\nlines of text",fear\r',
        f'text,emotion\n{plain}"this is never closed,joy\n{plain}"",doubled "" only\n',
        f'\ufeff"two\nlines",text\n{plain}"closed" then more,"reopened\n{plain}",too many\n',
        "\n\r\n" * 1_500 + f"text\n{plain}",
        "\n" * 3_000,
    ]
    for weights in ([1, 5, 9, 1, 40], [9, 9, 9, 2, 9], [0.05, 5, 9, 1, 40]) * 2:
        files.append(
            "text,emotion\n"
            + "".join(rng.choices(['"', ",", "\n", "\r", "éa"], weights, k=4_000))
        )
    return files


@pytest.mark.parametrize(
    "short_edge_bytes", [64 * 1024, 300], ids=["short edges", "long edges"]
)
def test_dataframe_whole_file_and_block_parsing_match(
    spark, tmp_path, tiny_blocks, monkeypatch, short_edge_bytes
):
    def collect_in_file_order(records_df):
        numeric_id_df = records_df.withColumn(
            "file_id", F.substring_index("file_id", "/", -1).cast("long")
        )
        return numeric_id_df.orderBy("file_id", "position").drop("position").collect()

    files = [*generate_quoting_edge_case_files(), ""]
    for file_id, content in enumerate(files):
        (tmp_path / str(file_id)).write_bytes(content.encode())
    rows = [(file_id, "train", content) for file_id, content in enumerate(files)]
    expected = collect_in_file_order(
        csv_delivery.parse_files(create_df(spark, rows, SCHEMAS["csv_files"]))
    )
    valid_counts = Counter(
        row.file_id for row in expected if not row.is_header and not row.problem
    )
    assert [valid_counts[file_id] for file_id in range(5)] == [201, 202, 202, 402, 200]

    monkeypatch.setattr(csv_blocks, "SHORT_EDGE_BYTES", short_edge_bytes)
    for whole_file_bytes in (10**9, 100):
        monkeypatch.setattr(csv_delivery, "WHOLE_FILE_BYTES", whole_file_bytes)
        assert (
            collect_in_file_order(
                csv_delivery.read_csv_files(spark, {"train": str(tmp_path)})
            )
            == expected
        )


def test_streaming_matches_batch_parsing_for_small_and_large_files(
    spark, tmp_path, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(csv_delivery, "WHOLE_FILE_BYTES", 5_050)
    files = generate_quoting_edge_case_files()[:8]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i, content in enumerate(files):
        (input_dir / f"file [{i}] 100%.csv").write_bytes(content.encode())
    job = CsvCleaningJob(f"{tmp_path}/job")
    cleaned_df = job.catch_up(
        csv_delivery.watch_csv_files(spark, {"train": str(input_dir)})
    )

    batch_df = csv_delivery.parse_files(
        create_df(
            spark, [(0, "train", content) for content in files], SCHEMAS["csv_files"]
        )
    )
    expected_df = Cleaner().clean(csv_delivery.select_loadable_examples(batch_df))
    assert collect_sorted_tuples(
        cleaned_df.select("text", "emotion")
    ) == collect_sorted_tuples(expected_df.select("text", "emotion"))
    columns = ["is_header", "problem", "header", "record"]
    quarantine_df = job.quarantine.read(spark)
    assert collect_sorted_tuples(
        quarantine_df.select(columns)
    ) == collect_sorted_tuples(
        csv_delivery.select_quarantined_records(batch_df).select(columns)
    )


def test_read_csv_merges_columns_and_infers_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,Name,name\n1,1.5,a,NA\n")
    (tmp_path / "b.csv").write_text("n,x\nNULL,2\n")
    df = csv_delivery.read_csv(spark, str(tmp_path), infer_types=True)
    assert df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("Name_", "string"),
        ("name", "string"),
    ]
    assert collect_sorted_tuples(df) == [(None, 2.0, None, None), (1, 1.5, "a", None)]

    (tmp_path / "c.csv").write_text("n\n1,2\n")
    with pytest.raises(PySparkException, match="Too many fields"):
        csv_delivery.read_csv(spark, str(tmp_path)).collect()


def test_export_round_trips_through_spark_and_csv_module(spark, tmp_path):
    values = generate_edge_case_texts(1_000)
    path = tmp_path / "new" / "folder" / "texts.csv"
    csv_export.write_csv(texts(spark, ["an earlier export"]), str(path))
    assert csv_export.write_csv(texts(spark, values).repartition(3), str(path)) == len(
        values
    )

    exported_df = csv_export.read_export(spark, str(path), "id long, text string")
    assert collect_ordered_by_id(exported_df, "text") == [
        value or None for value in values
    ]
    text_by_id = {}
    for part_file in path.glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as f:
            text_by_id |= {int(row["id"]): row["text"] for row in csv.DictReader(f)}
    assert text_by_id == {i: value or "" for i, value in enumerate(values)}


@pytest.mark.parametrize("schema", ["text string", "text string, emotion string"])
def test_export_preserves_all_null_row(spark, tmp_path, schema):
    df = create_df(spark, [(None, None)], schema)
    csv_export.write_csv(df, str(tmp_path))
    assert collect_sorted_tuples(
        csv_export.read_export(spark, str(tmp_path), schema)
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(
        csv_delivery.read_csv(spark, str(tmp_path))
    ) == collect_sorted_tuples(df)


def test_empty_split_is_exported_as_header_only_file(spark, tmp_path):
    df = create_df(
        spark, [("train", "a", "joy")], "split string, text string, emotion string"
    )
    assert csv_export.write_splits(
        df, partial(paths.split_path, tmp_path), ["train", "test"]
    ) == ["test", "train"]
    assert [
        part_file.read_text() for part_file in (tmp_path / "test.csv").glob("*.csv")
    ] == ["text,emotion\n"]


def test_exports_many_splits_with_special_characters_in_one_pass(spark, tmp_path):
    names = [
        "",
        "../x",
        "a b+c%20",
        "[x]{y,z}*",
        "_hidden",
        "k=v",
        "é",
        *map(str, range(1_001)),
    ]
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        return batches

    df = create_df(
        spark, [(name, f"in {name}") for name in names], "split string, text string"
    ).coalesce(1)
    splits = csv_export.write_splits(
        df.mapInArrow(count_scans, df.schema), partial(paths.split_path, tmp_path)
    )
    assert splits == sorted(names) and scan_count.value == 1
    exported_df = csv_export.read_exported_splits(
        spark, str(tmp_path), names[:20], "text string"
    )
    assert collect_sorted_tuples(exported_df) == collect_sorted_tuples(df.limit(20))


@pytest.mark.parametrize(
    ("requested", "resolved"),
    [
        (None, "s3a://b/d.1/train_clean.tsv"),
        ("o.1/x", "o.1/x.csv"),
        ("o/x.txt/", "o/x.csv"),
        ("o/x.CSV", "o/x.CSV"),
    ],
)
def test_output_path_resolution(requested, resolved):
    assert paths.cleaned_csv_path("s3a://b/d.1/train.tsv/", requested) == resolved


def test_split_names_are_escaped_to_prevent_path_traversal():
    assert paths.split_path("out", "../x") == "out/%2E.%2Fx.csv"
    assert paths.partition_path("out", "split", "../x") == "out/split=..%2Fx"


@pytest.mark.parametrize(
    "source", ["/d/x.csv", "file:///d/x.csv/part", "/d", "/d/e/../*.csv"]
)
def test_rejects_overlapping_input_and_output_paths(source):
    paths.require_disjoint_paths(source, "/elsewhere/x.csv")
    with pytest.raises(ValueError, match="overlaps"):
        paths.require_disjoint_paths(source, "/d/x.csv")
